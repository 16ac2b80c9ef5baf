"""Physical plans: filters and column pruning reach the scan, rankings limit before the shuffle,
Python runs only where a payload format needs it and only once per row."""

from __future__ import annotations

import contextlib
import io

from marketlake.plans import derivatives, equities, indices, snapshots


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_rankings_limit_before_the_shuffle_and_prune_columns(spark, sf_small):
    p = plan(equities.top_gainers(spark, sf_small))
    assert p.count("WindowGroupLimit") >= 4
    read = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read and all("isin" not in line and "deliv_qty" not in line for line in read)
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_equity_analytics_stay_in_the_jvm(spark, sf_small):
    for df in (
        equities.week52_high_low(spark, sf_small),
        indices.advances_declines(spark, sf_small),
        derivatives.market_turnover(spark, sf_small),
        derivatives.option_chain_index(spark, sf_small),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "MapInPandas" not in p


def test_contracts_are_read_once(spark, sf_small):
    for df in (derivatives.option_chain_index(spark, sf_small), derivatives.option_greeks(spark, sf_small)):
        assert plan(df).count("ReadSchema") == 1


def test_small_membership_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in plan(indices.index_constituents(spark, sf_small))


def test_capture_filters_reach_the_scan_and_documents_are_checked_once(spark, sf_small):
    p = plan(snapshots.equity_quote(spark, sf_small, symbols=["ABC"], as_of="2024-06-30 15:30:00"))
    scan = next(line for line in p.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(report,equity_quote)" in scan and "ABC" in scan
    assert p.count("ArrowEvalPython (") == 1


def test_whole_captures_are_read_once(spark, sf_small):
    p = plan(snapshots.asm_stocks(spark, sf_small))
    assert p.count("ReadSchema") == 1 and p.count("ArrowEvalPython (") == 1
