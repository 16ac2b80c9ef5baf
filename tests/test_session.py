"""Landed timestamps keep their instant whatever the session time zone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.session import read_table


def test_zone_less_timestamps_are_utc_instants(spark):
    root = tempfile.mkdtemp(prefix="zones-")
    # Written without a zone, as the landed tables are.
    table = pa.table({"seq": [1], "captured_at": pa.array([dt.datetime(2024, 3, 1, 9, 15)], pa.timestamp("us"))})
    pq.write_table(table, os.path.join(root, "snapshots.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        epoch = read_table(spark, root, "snapshots").selectExpr("unix_micros(captured_at)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epoch == int(dt.datetime(2024, 3, 1, 9, 15, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
