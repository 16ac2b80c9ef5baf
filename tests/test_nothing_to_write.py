"""Write jobs whose input is damaged, empty or landed again, on made-up files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from marketlake.operators.archive import backfill
from marketlake.sources.common import append_new, read_written

FILES = "path string, report string, landed_at timestamp, length long, content binary"
HEADER = "TradDt,TckrSymb,SctySrs,ClsPric\n"


def stored_rows(df) -> dict[str, int]:
    return {str(r.trade_date): r.rows_stored for r in df.collect()}


def test_rejects_are_stored_once(spark, tmp_path):
    out = str(tmp_path / "rejects")
    rows = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None)], "record string, message string")
    append_new(rows.limit(0), out)
    assert read_written(rows, out).count() == 0
    for _ in range(2):
        append_new(rows, out)
    assert read_written(rows, out).count() == 3
