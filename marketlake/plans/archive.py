"""Archive jobs: backfill requested days into a date-partitioned table, report
their outcome, and export monthly ZIP bundles; plus the landing manifest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import archive as ar
from marketlake.operators.manifest import report_manifest as _report_manifest
from marketlake.operators.manifest import report_specs
from marketlake.session import run_dir
from marketlake.sources.landing import landed_files


def report_manifest(spark: SparkSession, root: str, start=None, end=None, reports=None) -> DataFrame:
    """Every expected report file per calendar date in [start, end] (default: the landing span),
    whether it landed and where.
    """
    report_specs(reports)
    return _report_manifest(spark, landed_files(spark, root), start, end, reports)


def archive_backfill(
    spark: SparkSession, root: str, requests: Iterable[str] | DataFrame, out: str | None = None
) -> DataFrame:
    """Store the requested days' bhavcopy lines partitioned by trade_date under ``out``; returns rows
    stored per successful day.
    """
    out = out or run_dir(spark, "archive_backfill")
    return ar.backfill(spark, landed_files(spark, root, "equity_bhavcopy"), requests, out)


def archive_status(spark: SparkSession, root: str, requests: Iterable[str] | DataFrame) -> DataFrame:
    """One row: how many distinct requests, how many days stored, and the failed requests as the caller
    spelled them.
    """
    return ar.status(spark, landed_files(spark, root, "equity_bhavcopy"), requests)


def archive_zip_export(
    spark: SparkSession, root: str, requests: Iterable[str] | DataFrame, out: str | None = None
) -> DataFrame:
    """One uncompressed ZIP per month of the successful requested days under ``out``; returns the entry
    manifest.
    """
    out = out or run_dir(spark, "archive_zip_export")
    return ar.zip_export(spark, landed_files(spark, root, "equity_bhavcopy"), requests, out)


# Expected-result query (DuckDB) stating what report_manifest returns with no bounds given.

REPORT_MANIFEST_SQL = """
WITH span AS (SELECT CAST(min(landed_at) AS DATE) AS lo, CAST(max(landed_at) AS DATE) AS hi FROM landed_files),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS file_date FROM span),
expected AS (
  SELECT 'equity_bhavcopy' AS report, file_date, 'BhavCopy_NSE_CM_0_0_0_' || strftime(file_date, '%Y%m%d') || '_F_0000.csv.zip' AS file_name FROM days
  UNION ALL SELECT 'fo_ban', file_date, 'fo_secban_' || strftime(file_date, '%d%m%Y') || '.csv' FROM days
  UNION ALL SELECT 'participant_volume', file_date, 'fao_participant_vol_' || strftime(file_date, '%d%m%Y') || '.csv' FROM days
  UNION ALL SELECT 'oi_limits', file_date, 'oi_cli_limit_' || upper(strftime(file_date, '%d-%b-%Y')) || '.lst' FROM days
  UNION ALL SELECT 'span_margins', file_date, 'nsccl.' || strftime(file_date, '%Y%m%d') || '.i1.zip' FROM days
  UNION ALL SELECT 'fii_stats', file_date, 'fii_stats_' || strftime(file_date, '%d-%b-%Y') || '.xls' FROM days
  UNION ALL SELECT 'slb_bhavcopy', file_date, 'SLBM_BC_' || strftime(file_date, '%d%m%Y') || '.DAT' FROM days
),
landed AS (
  SELECT file_name, path FROM (
    SELECT regexp_extract(path, '/([^/]*)$', 1) AS file_name, path,
      row_number() OVER (PARTITION BY regexp_extract(path, '/([^/]*)$', 1) ORDER BY landed_at DESC, path DESC) AS rn
    FROM landed_files WHERE contains(path, '/')
  ) WHERE rn = 1
)
SELECT e.report, e.file_date, e.file_name, l.path IS NOT NULL AS landed, l.path
FROM expected e LEFT JOIN landed l ON e.file_name = l.file_name"""
