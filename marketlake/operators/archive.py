"""Archiving many days of landed equity bhavcopy files.

Requests are date strings as a caller spells them. A request is a day when
it parses with the exchange date formats; a day succeeds when its bhavcopy
archive has landed (the latest landing of that file name) and yields a first
file. One failed day never stops the others: every day is a row of the same
plan, and failures are simply rows that do not join.
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zipfile
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.dates import parse_date
from marketlake.session import list_folder, move_file, spread
from marketlake.sources.common import latest_per_key, stored_once, write_partitioned
from marketlake.sources.landing import csv_records, file_name, first_entry, unzipped, zip_problem
from marketlake.sources.reports import bhavcopy_lines

# Permission bits of a regular file with mode 0644, as stored in a ZIP entry.
ZIP_ENTRY_ATTR = 0o100644 << 16

# Where the entries of all bundles are listed.
MANIFEST = "entries"


def requests_frame(spark: SparkSession, requests: Iterable[str] | DataFrame) -> DataFrame:
    """The requested date strings with the day each one names (null if it is not a date).

    ``requests`` is a list of strings or a DataFrame with a ``request`` column.
    """
    if isinstance(requests, DataFrame):
        df = requests.select(F.col("request").cast("string"))
    else:
        rows = [(str(r),) for r in requests]
        df = spark.createDataFrame(rows, T.StructType([T.StructField("request", T.StringType())]))
    return df.select("request", parse_date("request").alias("trade_date"))


def bhavcopy_name(day) -> F.Column:
    """The exchange's file name of the equity bhavcopy of a day."""
    return F.concat(F.lit("BhavCopy_NSE_CM_0_0_0_"), F.date_format(day, "yyyyMMdd"), F.lit("_F_0000.csv.zip"))


def archived_days(files: DataFrame, requests: DataFrame, extract: bool = True) -> DataFrame:
    """One row per requested day whose archive landed: trade_date, path, landed_at and,
    with ``extract``, entry_name, payload and problem (null for a day that succeeds);
    without it, the archive ``content`` as landed.
    """
    days = requests.filter(F.col("trade_date").isNotNull()).select("trade_date").distinct()
    wanted = days.withColumn("file_name", bhavcopy_name(F.col("trade_date")))
    # The latest landing of each wanted name is chosen on file metadata only, so
    # archive contents never move through the window's shuffle.
    named = files.select("path", "landed_at", file_name("path").alias("file_name")).join(wanted, "file_name")
    latest = latest_per_key(named, ["file_name"], [F.desc("landed_at"), F.desc("path")]).select("path", "trade_date")
    chosen = files.join(latest, "path")
    if not extract:
        return chosen.select("trade_date", "path", "landed_at", "content")
    return unzipped(chosen, limit=None).select("trade_date", "path", "landed_at", "entry_name", "payload", "problem")


def stored_lines(days: DataFrame) -> DataFrame:
    """Typed data lines of the successful days, keyed by the day the file is named for.

    ``days`` has the archives' content; each is opened once, into a table of
    this run. A day whose file has no data lines gives one row without a line
    number, so that storing it replaces what an earlier landing stored.
    """
    lines = stored_once(bhavcopy_lines(days, outcomes=True), "bhavcopy_lines")
    return (
        lines.filter(F.col("problem").isNull())
        .drop("problem")
        .withColumnRenamed("trade_date", "reported_date")
        .join(days.select("path", "trade_date"), "path")
    )


def backfill(spark: SparkSession, files: DataFrame, requests: Iterable[str] | DataFrame, out: str) -> DataFrame:
    """Store the requested days' lines under ``out`` partitioned by trade_date.

    A rerun overwrites only the days it stores; a failed run commits nothing,
    so partitions already stored stay as they were. Returns (trade_date,
    rows_stored) per successful day (a day whose file has a header only stores
    no lines and counts 0).
    """
    lines = stored_lines(archived_days(files, requests_frame(spark, requests), extract=False))
    write_partitioned(lines, out, ["trade_date"])
    return lines.groupBy("trade_date").agg(F.count("line_no").alias("rows_stored"))


def status(spark: SparkSession, files: DataFrame, requests: Iterable[str] | DataFrame) -> DataFrame:
    """One row: distinct requests, successful days, and failed requests as spelled (sorted)."""
    req = requests_frame(spark, requests).distinct()
    days = spread(archived_days(files, req, extract=False)).select("trade_date", zip_problem("content").alias("problem"))
    good = days.filter(F.col("problem").isNull()).select("trade_date", F.lit(True).alias("ok"))
    classified = req.join(good, "trade_date", "left")
    return classified.agg(
        F.count_distinct("request").alias("requested"),
        F.count_distinct(F.when(F.col("ok"), F.col("trade_date"))).alias("success_count"),
        F.sort_array(F.collect_set(F.when(F.col("ok").isNull(), F.col("request")))).alias("failed_dates"),
    )


EXPORT_TYPE = T.StructType(
    [
        T.StructField("bundle", T.StringType()),
        T.StructField("entry_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("data_lines", T.LongType()),
    ]
)


def safe_entry_name(day: F.Column) -> F.Column:
    """bhav_<yyyy-MM-dd>.csv with any '/' or '\\' turned into '_'."""
    return F.translate(F.concat(F.lit("bhav_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv")), "/\\", "__")


class _Stream(io.BytesIO):
    """What a ZIP writer has written since the last ``drain``; positions count from the archive's start."""

    gone = 0

    def tell(self) -> int:
        return self.gone + super().tell()

    def seek(self, position: int, whence: int = 0) -> int:
        return self.gone + super().seek(position - self.gone, whence)

    def drain(self) -> bytes:
        data = self.getvalue()
        self.gone += len(data)
        super().seek(0)
        self.truncate()
        return data


def _bundle_lines(batches):
    """The bytes of each bundle's ZIP in pieces, and its entries as JSON, from archives sorted by bundle and date.

    Each archive is opened here, so only compressed bytes cross the shuffle; a
    day whose archive yields no first file is skipped. Spark's text writer ends
    every piece with a line feed, so the ZIP is cut behind its own line feeds,
    and its last byte is one too, as the archive's comment.
    """
    bundle, stream, archive, rest = None, None, None, b""

    def close():
        archive.comment = b"\n"
        archive.close()
        return rest + stream.drain()

    for batch in batches:
        lines = []
        for month, name, content in zip(batch["bundle"], batch["entry_name"], batch["content"]):
            entry = first_entry(bytes(content), limit=None)
            if entry["problem"] is not None:
                continue
            if month != bundle:
                if archive is not None:
                    lines.append((bundle, close()[:-1]))
                bundle, stream, rest = month, _Stream(), b""
                archive = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_STORED)
            info = zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0))
            info.external_attr = ZIP_ENTRY_ATTR
            info.compress_type = zipfile.ZIP_STORED
            data = entry["payload"]
            archive.writestr(info, data)
            piece, feed, after = (rest + stream.drain()).rpartition(b"\n")
            rest = after
            if feed:
                lines.append((bundle, piece))
            about = (bundle, name, len(data), sum(1 for _ in csv_records(data)))
            lines.append((MANIFEST, json.dumps(dict(zip(EXPORT_TYPE.fieldNames(), about))).encode()))
        yield pd.DataFrame(lines, columns=["part", "value"])
    if archive is not None:
        yield pd.DataFrame([(bundle, close()[:-1])], columns=["part", "value"])


def zip_export(spark: SparkSession, files: DataFrame, requests: Iterable[str] | DataFrame, out: str) -> DataFrame:
    """One uncompressed ZIP per month of successful days under ``out/bundles``; returns the entry manifest.

    Entries are the days' first archive files, named bhav_<yyyy-MM-dd>.csv,
    in date order, each day once. Archives are grouped by month with one
    shuffle of their compressed bytes. Spark writes the bundles, so ``out`` may
    be any storage that it can write to; they appear under their names when all
    are complete, and a month with no successful day has none.
    """
    days = archived_days(files, requests_frame(spark, requests), extract=False)
    entries = days.select(
        F.date_format("trade_date", "yyyy-MM").alias("bundle"),
        safe_entry_name(F.col("trade_date")).alias("entry_name"),
        "content",
        "trade_date",
    )
    lines = (
        entries.repartition("bundle")
        .sortWithinPartitions("bundle", "trade_date")
        .select("bundle", "entry_name", "content")
        .mapInPandas(_bundle_lines, "part string, value binary")
    )
    written = os.path.join(out, f"_run-{uuid.uuid4().hex[:12]}")
    lines.select("part", F.col("value").cast("string")).write.partitionBy("part").text(written)
    months = [f for f in list_folder(spark, written) if not f.endswith(f"part={MANIFEST}")]
    for folder in months:
        # A month is written by one task, as one file.
        (bundle,) = list_folder(spark, folder)
        move_file(spark, bundle, os.path.join(out, "bundles", folder.rpartition("part=")[2] + ".zip"))
    if not months:
        return spark.createDataFrame([], EXPORT_TYPE)
    return spark.read.schema(EXPORT_TYPE).json(os.path.join(written, f"part={MANIFEST}"))
