"""Equity end-of-day lines to the typed daily bar table.

A landed line keeps every field as text. Cleaning is native column
expressions; one shuffle picks the surviving version of each
(trade_date, symbol, series) when a file landed again with corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.cleaning import clean_number, clean_text, lenient_double, unicode_trim, whole_number
from marketlake.functions.dates import parse_date
from marketlake.sources.common import latest_per_key

PRICE = "decimal(20,4)"

# The date spellings of equity lines, '/' counting as '-'.
LINE_DATE_FORMATS = ("d-M-yyyy", "yyyy-M-d", "yyyyMMdd", "d-MMM-yyyy")

# Canonical bar columns, in order.
DAILY_BAR_COLUMNS = [
    "trade_date", "symbol", "series", "prev_close", "open", "high", "low", "last", "close",
    "avg_price", "volume", "turnover", "trades", "deliverable_qty",
]


def _typed_lines(raw: DataFrame) -> DataFrame:
    sym = F.upper(unicode_trim("symbol"))
    return raw.select(
        "src_file",
        "line_no",
        "landed_at",
        parse_date("trad_dt", LINE_DATE_FORMATS).alias("trade_date"),
        F.when(sym != "", sym).alias("symbol"),
        F.upper(unicode_trim("series")).alias("series"),
        *[
            clean_number(c, 20, 4).alias(c)
            for c in ["prev_close", "open", "high", "low", "last", "close", "avg_price"]
        ],
        whole_number("traded_qty").alias("volume"),
        clean_number("turnover", 20, 4).alias("turnover"),
        whole_number("trades").alias("trades"),
        whole_number("deliv_qty").alias("deliverable_qty"),
    )


def load_daily_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean equity_eod lines into (daily bars, rejects).

    Lines with an unreadable date or a blank symbol are rejected with their
    file, line and reason. Among lines of the same day, symbol and series the
    latest landing wins, then the highest line number.
    """
    typed = _typed_lines(raw)
    reason = F.when(F.col("trade_date").isNull(), "date").when(F.col("symbol").isNull(), "symbol")
    flagged = typed.withColumn("reason", reason)
    rejects = flagged.filter("reason is not null").select(
        F.col("src_file").alias("path"),
        F.col("line_no").alias("record_no"),
        F.lit("validation").alias("error_class"),
        F.concat(F.lit("unreadable "), F.col("reason")).alias("message"),
    )
    good = flagged.filter("reason is null")
    bars = latest_per_key(
        good,
        ["trade_date", "symbol", "series"],
        [F.desc("landed_at"), F.desc("line_no"), F.desc("src_file")],
    ).select(*DAILY_BAR_COLUMNS)
    return bars, rejects


def daily_bars(raw: DataFrame) -> DataFrame:
    """Typed daily bars, one row per (trade_date, symbol, series)."""
    return load_daily_bars(raw)[0]


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Every version of each daily bar with the time in which it was the known one.

    At any time the known bar is the one that ``load_daily_bars`` gives from the
    lines landed up to then. A landing that changes no value makes no version;
    values that return after others do. ``known_to`` is null for current bars.
    """
    key = ["trade_date", "symbol", "series"]
    values = DAILY_BAR_COLUMNS[len(key) :]
    lines = _typed_lines(raw).where("trade_date is not null and symbol is not null")
    landings = latest_per_key(lines, [*key, "landed_at"], [F.desc("line_no"), F.desc("src_file")])
    history = Window.partitionBy(*key).orderBy("landed_at")
    before = F.lag(F.struct(*values)).over(history)
    versions = landings.withColumn("_same", before.eqNullSafe(F.struct(*values))).where("not _same")
    return versions.select(
        *key,
        F.row_number().over(history).alias("version"),
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(history).alias("known_to"),
        *values,
    )


# Positional layout of a price-volume line: three text fields, then ten
# lenient numbers, bound by position whatever the header says.
POSITIONAL_TEXT = (("symbol", "symbol"), ("series", "series"), ("trad_dt", "date"))
POSITIONAL_NUMBERS = (
    ("prev_close", "prev_close"),
    ("open", "open"),
    ("high", "high"),
    ("low", "low"),
    ("last", "last"),
    ("close", "close"),
    ("avg_price", "avg_price"),
    ("traded_qty", "total_traded_quantity"),
    ("turnover", "turnover"),
    ("trades", "no_of_trades"),
)


def positional_lines(raw: DataFrame) -> DataFrame:
    """Every landed line, bound by position: text fields trimmed (blank is null,
    a lone '-' kept), numbers lenient doubles with no scaling."""
    return raw.select(
        "src_file",
        "line_no",
        *[clean_text(src).alias(dst) for src, dst in POSITIONAL_TEXT],
        *[lenient_double(src).alias(dst) for src, dst in POSITIONAL_NUMBERS],
    )
