"""The reject table: every bad landed record, classified by error class.

Good records never appear. Classes: 'zip' (an archive with no usable first
file), 'json' (a capture that is not one valid JSON value), 'validation'
(a valid document that breaks its report's envelope rules) and 'xml' (an
XBRL document that is not UTF-8, not well-formed or has a DTD).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.snapshots import mcx_envelope_error
from marketlake.sources.reports import zip_rejects
from marketlake.sources.snapshots import captures
from marketlake.sources.xbrl import xbrl_rejects

REJECT_COLUMNS = ["source", "record", "error_class", "message"]


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Captures that are not JSON, and valid envelopes that fail their report's rules."""
    caps = captures(snapshots)
    quote_size = F.size(F.try_variant_get("v", "$.equityResponse", "array<variant>"))
    outcome = (
        F.when(~F.col("valid"), F.lit("json"))
        .when(F.col("report") == "mcx_bhavcopy", mcx_envelope_error())
        .when((F.col("report") == "equity_quote") & ~F.coalesce(quote_size > 0, F.lit(False)), F.lit("validation"))
    )
    message = (
        F.when(F.col("error_class") == "json", "not one valid JSON value")
        .when(F.col("report") == "mcx_bhavcopy", "envelope not successful or without Data")
        .otherwise("no quote in equityResponse")
    )
    return (
        caps.withColumn("error_class", outcome)
        .filter(F.col("error_class").isNotNull())
        .select(
            F.lit("snapshots").alias("source"),
            F.col("seq").cast("string").alias("record"),
            "error_class",
            message.alias("message"),
        )
    )


def landed_rejects(files: DataFrame) -> DataFrame:
    """Archives (paths ending in .zip, any case) that yield no usable first file."""
    return zip_rejects(files)


def ingest_quarantine(files: DataFrame, snapshots: DataFrame, docs: DataFrame) -> DataFrame:
    """All rejects of the landing area, the captures and the filings, in one table."""
    return (
        landed_rejects(files)
        .unionByName(snapshot_rejects(snapshots))
        .unionByName(xbrl_rejects(docs))
        .select(*REJECT_COLUMNS)
    )


def fail_on_reject(rejects: DataFrame) -> None:
    """Strict mode: stop the job with an error naming the first reject found, if any."""
    rejects.select(
        F.raise_error(F.concat_ws(" ", F.lit("rejected record:"), "source", "record", "error_class", "message"))
    ).limit(1).collect()
