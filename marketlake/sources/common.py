"""Shared loader pieces: latest-version selection and partitioned writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import exists, run_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (a list of descending sort columns).

    Planned as a rank-1 window group limit, so each task keeps its local
    winner before the shuffle and only candidates cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_written(written: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` that holds the rows of ``written``; it may be empty."""
    return written.sparkSession.read.schema(written.schema).parquet(path)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder, for results that all need its rows."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return read_written(df, path)


def append_new(rows: DataFrame, path: str) -> None:
    """Append the rows that the table at ``path`` doesn't hold yet, so a rerun stores nothing twice."""
    if not exists(rows.sparkSession, path):
        rows.write.parquet(path)
        return
    rows.exceptAll(read_written(rows, path)).write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet partitioned by ``partition_by``; a rerun replaces only the partitions it writes.

    Rows are gathered by the partition columns first, so that a small partition
    is one file or few. Adaptive execution measures them and splits one that exceeds
    its advisory size over several tasks, a file each. The job commits at the
    end, so a failed run leaves stored partitions as they were.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
