"""Option sensitivities recover the volatility used to price made-up options, and obey parity."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest

from marketlake.operators.greeks import DEFAULT_RATE, black76
from marketlake.plans import derivatives

DAY = dt.date(2024, 3, 1)
EXPIRY = dt.date(2024, 3, 28)
FWD = 100.0
VOL = 0.25


def contract_root(spark) -> str:
    """A contract file: one future and a call and a put at three strikes, priced at VOL."""
    t = (EXPIRY - DAY).days / 365.0
    rows = []
    line = 0

    def add(instrument, strike, option_type, price):
        nonlocal line
        line += 1
        rows.append((
            "f.csv", line, dt.datetime(2024, 3, 1, 18), "FO", DAY.isoformat(), instrument, "IDX", EXPIRY.isoformat(),
            strike, option_type, price, price, price, price, price, price, 10, 1.0, 100, 0,
        ))

    add("FUTIDX", None, None, FWD)
    for k in (90.0, 100.0, 110.0):
        for kind in ("CE", "PE"):
            price = float(black76(np.array([FWD]), np.array([k]), t, DEFAULT_RATE, VOL, np.array([kind == "CE"]))[0])
            add("OPTIDX", k, kind, round(price, 4))
    root = tempfile.mkdtemp(prefix="greeks-")
    spark.createDataFrame(
        rows,
        "src_file string, line_no bigint, landed_at timestamp, segment string, trade_date string, instrument string, "
        "symbol string, expiry string, strike double, option_type string, open double, high double, low double, "
        "close double, settle_price double, prev_close double, contracts bigint, turnover double, "
        "open_interest bigint, change_in_oi bigint",
    ).coalesce(1).write.parquet(os.path.join(root, "contract_eod.parquet"))
    return root


def test_implied_volatility_round_trip_and_parity(spark):
    got = {(float(r.strike), r.option_type): r for r in derivatives.option_greeks(spark, contract_root(spark)).collect()}
    assert len(got) == 6
    for r in got.values():
        assert r.implied_vol == pytest.approx(VOL, abs=2e-3)
        assert r.gamma > 0 and r.vega > 0 and r.theta < 0
    t = (EXPIRY - DAY).days / 365.0
    disc = math.exp(-DEFAULT_RATE * t)
    for k in (90.0, 100.0, 110.0):
        call, put = got[(k, "CE")], got[(k, "PE")]
        assert call.delta - put.delta == pytest.approx(disc, abs=5e-3)
        assert call.gamma == pytest.approx(put.gamma, rel=1e-2)
    assert got[(90.0, "CE")].delta > got[(100.0, "CE")].delta > got[(110.0, "CE")].delta


def test_sensitivities_are_in_range_on_the_test_tables(spark, sf_mid):
    g = derivatives.option_greeks(spark, sf_mid)
    bad = g.filter(
        "implied_vol is not null and not ("
        "  implied_vol > 0 and gamma >= 0 and vega >= 0"
        "  and ((option_type = 'CE' and delta between 0 and 1) or (option_type = 'PE' and delta between -1 and 0)))"
    )
    assert bad.count() == 0
    assert g.filter("implied_vol is not null").count() > 0
    # One row per option contract and day.
    assert g.count() == g.select("trade_date", "symbol", "instrument", "expiry", "strike", "option_type").distinct().count()
