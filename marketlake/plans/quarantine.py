"""The ingestion quarantine job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import quarantine as qt
from marketlake.session import read_table, run_dir
from marketlake.sources.landing import landed_files


def ingest_quarantine(spark: SparkSession, root: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Write the reject table to ``out`` and return it; ``strict`` fails on the first reject instead."""
    rejects = qt.ingest_quarantine(
        landed_files(spark, root), read_table(spark, root, "snapshots"), read_table(spark, root, "xbrl_docs")
    )
    if strict:
        qt.fail_on_reject(rejects)
    out = out or run_dir(spark, "ingest_quarantine")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
