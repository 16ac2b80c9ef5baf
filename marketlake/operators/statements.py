"""Financial statements: the figures that companies report in their XBRL filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_date
from marketlake.functions.links import DEFAULT_TRUSTED_DOMAINS, link_check
from marketlake.operators.filings import typed_filings
from marketlake.sources.common import latest_per_key
from marketlake.sources.xbrl import parsed_figures

# A plain decimal number with an optional sign: no grouping, no exponent.
FIGURE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PERIOD_DATES = ("yyyy-M-d",)
STATEMENT_KEY = ["symbol", "item", "period_start", "period_end"]


def reported_figures(filings: DataFrame, docs: DataFrame, domains=DEFAULT_TRUSTED_DOMAINS) -> DataFrame:
    """Every number that a filing reports about a period, each document being parsed once.

    Filings are dated and their links trusted. ``reject`` names what is wrong
    with a row: 'xml' for an unreadable document, else why a figure has no
    usable period. Figures of a part of the company only (a segment or
    scenario) are left out.
    """
    chosen = (
        typed_filings(filings)
        .where(link_check("xbrl", domains) == "ok")
        .select("doc", "symbol", "filing_date")
    )
    parsed = parsed_figures(docs.join(chosen.select("doc"), "doc", "left_semi"))
    figures = parsed.where(F.col("error").isNotNull() | F.col("value").rlike(FIGURE)).withColumns(
        {
            "period_start": parse_date("start", PERIOD_DATES),
            "period_end": parse_date("end", PERIOD_DATES),
        }
    )
    reject = (
        F.when(F.col("error").isNotNull(), "xml")
        .when(F.col("breakdown").isNull(), "no such context")
        .when(F.col("period_end").isNull(), "context without a readable end")
    )
    return (
        chosen.join(figures, "doc")
        .withColumn("reject", reject)
        .where("reject is not null or not breakdown")
        .select(
            *STATEMENT_KEY, F.col("value").try_cast("double").alias("value"), "unit", "doc", "filing_date",
            "ordinal", "context", "reject", "error",
        )
    )


def statements(figures: DataFrame) -> DataFrame:
    """One figure per company, item and period: that of the latest filing, which replaces earlier ones.

    Among filings of one day the greatest document name wins, within a
    document the last figure.
    """
    usable = figures.where("reject is null")
    newest = [F.desc("filing_date"), F.desc("doc"), F.desc("ordinal")]
    return latest_per_key(usable, STATEMENT_KEY, newest).select(*STATEMENT_KEY, "value", "unit", "doc", "filing_date")


def statement_rejects(figures: DataFrame) -> DataFrame:
    """Unreadable documents and figures without a usable period, as (source, record, error_class, message)."""
    unreadable = F.col("reject") == "xml"
    return figures.where("reject is not null").select(
        F.lit("xbrl_docs").alias("source"),
        F.when(unreadable, F.col("doc")).otherwise(F.concat_ws("#", "doc", "ordinal")).alias("record"),
        F.when(unreadable, "xml").otherwise("validation").alias("error_class"),
        F.when(unreadable, F.col("error")).otherwise(F.concat_ws(": ", "context", "reject")).alias("message"),
    )
