"""Derivatives end-of-day lines of every segment to the typed contract bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.cleaning import unicode_trim
from marketlake.functions.segments import normalize_segment
from marketlake.sources.common import latest_per_key

PRICE = "decimal(20,4)"

CONTRACT_KEY = ["trade_date", "segment", "symbol", "instrument", "expiry", "strike", "option_type"]

CONTRACT_BAR_COLUMNS = CONTRACT_KEY + [
    "prev_close", "open", "high", "low", "close", "settle_price", "volume", "turnover",
    "open_interest", "change_in_oi",
]


def load_contract_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean contract_eod lines into (contract bars, rejects).

    Segment text becomes FO, CO or CD; other spellings are rejected. Exact
    repeated lines count once; among different lines of one contract and day
    the latest landing wins, then the highest line number. Window keys treat
    null strike and option type (futures) as equal.
    """
    typed = raw.select(
        "src_file",
        "line_no",
        "landed_at",
        F.col("segment").alias("raw_segment"),
        normalize_segment("segment").alias("segment"),
        F.try_to_date("trade_date", "yyyy-MM-dd").alias("trade_date"),
        unicode_trim("symbol").alias("symbol"),
        unicode_trim("instrument").alias("instrument"),
        F.try_to_date("expiry", "yyyy-MM-dd").alias("expiry"),
        F.col("strike").cast(PRICE).alias("strike"),
        F.col("option_type"),
        *[F.col(c).cast(PRICE).alias(c) for c in ["prev_close", "open", "high", "low", "close", "settle_price"]],
        F.col("contracts").alias("volume"),
        F.col("turnover").cast(PRICE).alias("turnover"),
        "open_interest",
        "change_in_oi",
    )
    rejects = typed.filter(F.col("segment").isNull()).select(
        F.col("src_file").alias("path"),
        F.col("line_no").alias("record_no"),
        F.lit("validation").alias("error_class"),
        F.concat(F.lit("unknown segment "), F.coalesce(F.col("raw_segment"), F.lit("null"))).alias("message"),
    )
    bars = latest_per_key(
        typed.filter(F.col("segment").isNotNull()),
        CONTRACT_KEY,
        [F.desc("landed_at"), F.desc("line_no"), F.desc("src_file")],
    ).select(*CONTRACT_BAR_COLUMNS)
    return bars, rejects


def contract_bars(raw: DataFrame) -> DataFrame:
    """Typed contract bars, one row per contract and day."""
    return load_contract_bars(raw)[0]
