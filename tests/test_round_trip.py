"""Loaders by round trip: daily bars rendered into zipped exchange files load back unchanged."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from marketlake.sources.landing import csv_records

HEADER = ["TradDt", "BizDt", "Sgmt", "Src", "FinInstrmTp", "TckrSymb", "SctySrs", "OpnPric", "HghPric", "LwPric",
          "ClsPric", "LastPric", "PrvsClsgPric", "TtlTradgVol", "TtlTrfVal", "TtlNbOfTxsExctd"]


def text(v) -> str:
    return "" if v is None else str(v)


def render(day: dt.date, bars) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(HEADER)
    for b in bars:
        w.writerow([day.isoformat(), day.isoformat(), "CM", "NSE", "STK", b.symbol, b.series, text(b.open), text(b.high),
                    text(b.low), text(b.close), text(b.last), text(b.prev_close), text(b.volume), text(b.turnover),
                    text(b.trades)])
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(f"BhavCopy_NSE_CM_0_0_0_{day:%Y%m%d}_F_0000.csv", buf.getvalue())
    return out.getvalue()


cell = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\r"), max_size=12))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(cell, min_size=3, max_size=3), min_size=1, max_size=8))
def test_csv_records_round_trip(rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["a", "b", "c"])
    # A row of empty fields is written as a blank-looking line only when it has one column; here it has three.
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    got = [fields for _, fields in csv_records(buf.getvalue().encode())]
    assert got == [[None if v in (None, "") else v for v in r] for r in rows]
