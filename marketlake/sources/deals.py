"""Bulk, block and short-selling records to the typed deals table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.cleaning import clean_number, clean_text, unicode_trim, whole_number
from marketlake.functions.dates import parse_date

DEAL_COLUMNS = ["trade_date", "deal_type", "symbol", "client_name", "side", "quantity", "price"]

# Deal dates are day-month-year with a month name or number.
DEAL_DATE_FORMATS = ("d-MMM-yyyy", "d-M-yyyy")


def load_deals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type deal records into (deals, rejects); genuine repeats stay repeated."""
    typed = raw.select(
        F.col("trade_date").alias("raw_date"),
        parse_date("trade_date", DEAL_DATE_FORMATS).alias("trade_date"),
        unicode_trim("deal_type").alias("deal_type"),
        F.upper(unicode_trim("symbol")).alias("symbol"),
        clean_text("client_name").alias("client_name"),
        F.upper(unicode_trim("side")).alias("side"),
        whole_number("quantity").alias("quantity"),
        clean_number("price", 20, 4).alias("price"),
    )
    rejects = typed.filter(F.col("trade_date").isNull()).select(
        F.lit("deals").alias("path"),
        F.lit(None).cast("bigint").alias("record_no"),
        F.lit("validation").alias("error_class"),
        F.concat(F.lit("unreadable date "), F.coalesce(F.col("raw_date"), F.lit("null"))).alias("message"),
    )
    return typed.filter(F.col("trade_date").isNotNull()).select(*DEAL_COLUMNS), rejects


def deals(raw: DataFrame) -> DataFrame:
    return load_deals(raw)[0]
