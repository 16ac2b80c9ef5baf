"""Filing jobs: metadata, link screening, and XBRL facts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.links import DEFAULT_TRUSTED_DOMAINS
from marketlake.operators import filings as fl
from marketlake.plans import sqltext
from marketlake.session import read_table, run_dir
from marketlake.sources import xbrl
from marketlake.sources.common import append_new, stored_once


def xbrl_facts(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Facts of every XBRL document; unreadable documents are appended to ``rejects_out``,
    by default a table in the run's folder. Documents are parsed once, into a table of this run."""
    parsed = stored_once(xbrl.parsed_documents(read_table(spark, root, "xbrl_docs")), "xbrl_facts")
    append_new(xbrl.unreadable(parsed), rejects_out or run_dir(spark, "xbrl_facts") + "/rejects")
    return xbrl.read_facts(parsed)


def xbrl_facts_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each document's facts grouped by tag, in document order with duplicates."""
    return xbrl.facts_by_tag(xbrl.xbrl_facts(read_table(spark, root, "xbrl_docs")))


def financial_results(spark: SparkSession, root: str, symbols=None, start=None, end=None, period=None) -> DataFrame:
    """Filing metadata of chosen symbols, an inclusive filing-date range and a period (any case)."""
    return fl.financial_results(read_table(spark, root, "filings"), symbols, start, end, period)


def trusted_link_filter(spark: SparkSession, root: str, domains=DEFAULT_TRUSTED_DOMAINS) -> DataFrame:
    """Every filing's link with whether it is trusted and the first failing check."""
    return fl.trusted_link_filter(read_table(spark, root, "filings"), domains)


def filing_facts(spark: SparkSession, root: str, symbols=None, start=None, end=None, period=None,
                 domains=DEFAULT_TRUSTED_DOMAINS, out: str | None = None) -> DataFrame:
    """Facts of trusted filings, written to ``out/facts`` with ``out/untrusted`` links
    and ``out/rejects`` (unreadable documents); returns the stored facts."""
    out = out or run_dir(spark, "filing_facts")
    facts, untrusted, rejects, parsed = fl.filing_facts(
        read_table(spark, root, "filings"), read_table(spark, root, "xbrl_docs"), symbols, start, end, period, domains
    )
    # Both writes read the one parse; a lost executor's share is parsed again.
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts.write.mode("overwrite").parquet(f"{out}/facts")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        parsed.unpersist()
    untrusted.write.mode("overwrite").parquet(f"{out}/untrusted")
    return spark.read.parquet(f"{out}/facts")


# Expected-result queries (DuckDB) stating what the jobs above return.

FINANCIAL_RESULTS_SQL = f"""
SELECT doc, symbol, filing_date, period, xbrl FROM (
  SELECT doc, symbol, {sqltext.parse_date("filing_date", ("%d-%b-%Y", "%Y-%m-%d"))} AS filing_date, period, xbrl
  FROM filings) WHERE filing_date IS NOT NULL"""

_HOST = "lower(regexp_extract(xbrl, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1))"
_SCHEME = "lower(regexp_extract(xbrl, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1))"

TRUSTED_LINK_FILTER_SQL = f"""
SELECT doc, xbrl, reason = 'ok' AS trusted, reason FROM (
  SELECT doc, xbrl, CASE
    WHEN xbrl IS NULL THEN 'null'
    WHEN {_SCHEME} = '' OR {_HOST} = '' THEN 'unparseable'
    WHEN {_SCHEME} <> 'https' THEN 'scheme'
    WHEN NOT ({_HOST} = 'exchange.test' OR ends_with({_HOST}, '.exchange.test')) THEN 'host'
    ELSE 'ok' END AS reason
  FROM filings)"""
