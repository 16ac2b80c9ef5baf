"""Filing metadata, link screening and the facts of trusted filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_date
from marketlake.functions.links import DEFAULT_TRUSTED_DOMAINS, link_check
from marketlake.operators.filters import in_range, member_of
from marketlake.sources.xbrl import parsed_documents

# Filing dates are day-month-name-year or ISO.
FILING_DATE_FORMATS = ("d-MMM-yyyy", "yyyy-M-d")


def typed_filings(filings: DataFrame) -> DataFrame:
    """Filings with a parsed filing_date; rows whose date does not parse are dropped."""
    return filings.withColumn("filing_date", parse_date("filing_date", FILING_DATE_FORMATS)).filter(
        F.col("filing_date").isNotNull()
    )


def select_filings(filings: DataFrame, symbols=None, start=None, end=None, period=None) -> DataFrame:
    cond = member_of("symbol", symbols, normalize=True) & in_range("filing_date", start, end)
    if period is not None:
        cond = cond & (F.lower("period") == period.strip().lower())
    return typed_filings(filings).filter(cond)


def financial_results(filings: DataFrame, symbols=None, start=None, end=None, period=None) -> DataFrame:
    """Filing metadata of chosen symbols, dates and period; links are returned unscreened."""
    return select_filings(filings, symbols, start, end, period).select("doc", "symbol", "filing_date", "period", "xbrl")


def trusted_link_filter(filings: DataFrame, domains=DEFAULT_TRUSTED_DOMAINS) -> DataFrame:
    """Every filing's link with its outcome: trusted, and the first failing check as reason."""
    reason = link_check("xbrl", domains)
    return filings.select("doc", "xbrl", (reason == "ok").alias("trusted"), reason.alias("reason"))


def filing_facts(filings: DataFrame, docs: DataFrame, symbols=None, start=None, end=None, period=None,
                 domains=DEFAULT_TRUSTED_DOMAINS) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(facts, untrusted links, unreadable documents, parsed documents) of the qualifying filings.

    Filings are selected and screened before any document is parsed, so only
    the documents of trusted filings reach the XML parser. Facts and rejects
    come from the same parse (``parsed``); persist it when both are used.
    """
    chosen = select_filings(filings, symbols, start, end, period).withColumn("_reason", link_check("xbrl", domains))
    trusted = chosen.filter(F.col("_reason") == "ok").select("doc", "symbol", "filing_date", "period")
    untrusted = chosen.filter(F.col("_reason") != "ok").select("doc", "xbrl", F.col("_reason").alias("reason"))
    parsed = parsed_documents(docs.join(trusted.select("doc"), "doc", "left_semi"))
    facts = trusted.join(parsed.filter("error is null"), "doc").select(
        "doc", "symbol", "filing_date", "period", "ordinal", "tag", "value", "attrs"
    )
    rejects = parsed.filter("error is not null").select(
        F.lit("xbrl_docs").alias("source"),
        F.col("doc").alias("record"),
        F.lit("xml").alias("error_class"),
        F.col("error").alias("message"),
    )
    return facts, untrusted, rejects, parsed
