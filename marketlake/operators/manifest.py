"""Expected report files per date, and whether each has landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.filters import as_date, as_list

# Exchange file name of each daily report: (report, prefix, date pattern,
# month in upper case, suffix). The date pattern uses Spark's datetime letters.
REPORT_FILES = (
    ("equity_bhavcopy", "BhavCopy_NSE_CM_0_0_0_", "yyyyMMdd", False, "_F_0000.csv.zip"),
    ("fo_ban", "fo_secban_", "ddMMyyyy", False, ".csv"),
    ("participant_volume", "fao_participant_vol_", "ddMMyyyy", False, ".csv"),
    ("oi_limits", "oi_cli_limit_", "dd-MMM-yyyy", True, ".lst"),
    ("span_margins", "nsccl.", "yyyyMMdd", False, ".i1.zip"),
    ("fii_stats", "fii_stats_", "dd-MMM-yyyy", False, ".xls"),
    ("slb_bhavcopy", "SLBM_BC_", "ddMMyyyy", False, ".DAT"),
)


def expected_name(day: Column, prefix: str, pattern: str, upper: bool, suffix: str) -> Column:
    stamp = F.date_format(day, pattern)
    return F.concat(F.lit(prefix), F.upper(stamp) if upper else stamp, F.lit(suffix))


def report_specs(reports=None) -> list[tuple]:
    """The file-name specs of the chosen reports (all seven by default); unknown names are an error."""
    chosen = as_list(reports)
    if chosen is not None:
        unknown = sorted(set(chosen) - {r for r, *_ in REPORT_FILES})
        if unknown:
            raise ValueError(f"unknown reports {unknown}")
    return [s for s in REPORT_FILES if chosen is None or s[0] in chosen]


def report_manifest(spark: SparkSession, files: DataFrame, start=None, end=None, reports=None) -> DataFrame:
    """One row per calendar date in [start, end] and report: file name, landed flag and path.

    Without bounds the range is the span of the landing dates. A file has
    landed when a path ends in '/' plus its exact name; with several such
    paths the latest landing is reported.
    """
    specs = report_specs(reports)
    if start is None or end is None:
        span = files.agg(F.min(F.to_date("landed_at")).alias("lo"), F.max(F.to_date("landed_at")).alias("hi"))
        lo = F.col("lo") if start is None else F.lit(as_date(start))
        hi = F.col("hi") if end is None else F.lit(as_date(end))
        days = span.select(F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("file_date"))
    else:
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("interval 1 day"))).alias("file_date")
        )
    wanted = F.array(
        *[F.struct(F.lit(r).alias("report"), expected_name(F.col("file_date"), *rest).alias("file_name")) for r, *rest in specs]
    )
    expected = days.select("file_date", F.explode(wanted).alias("e")).select("e.report", "file_date", "e.file_name")
    slash = F.col("path").contains("/")
    landed = (
        files.filter(slash)
        .select(F.regexp_extract("path", r"/([^/]*)$", 1).alias("file_name"), "path", "landed_at")
        .groupBy("file_name")
        .agg(F.max_by("path", F.struct("landed_at", "path")).alias("path"))
    )
    return expected.join(landed, "file_name", "left").select(
        "report", "file_date", "file_name", F.col("path").isNotNull().alias("landed"), "path"
    )
