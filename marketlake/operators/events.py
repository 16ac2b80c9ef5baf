"""What happened around the days on which companies filed results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.cleaning import unicode_trim

# Trading days over which a filing's effect is measured, its own day included.
EVENT_DAYS = 5
# Calendar days before a filing in which insider dealing is screened.
SCREENED_DAYS = 30


def _filings(results: DataFrame) -> DataFrame:
    return results.select("doc", F.upper(unicode_trim("symbol")).alias("symbol"), "filing_date")


def results_event_study(results: DataFrame, prices: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Each share's return over the trading days after its company filed results, against an index.

    ``prices`` are adjusted daily prices and ``index_closes`` (trade_date,
    close) one index. A filing is measured from the last bar before it to the
    fifth bar on or after it, for every series of its symbol that has both.

    Each bar answers for the calendar days since the bar before it, so filings
    find their bar by an equality on symbol and day instead of comparing every
    filing with every bar of its symbol.
    """
    by_day = Window.partitionBy("symbol", "series").orderBy("trade_date")
    spans = (
        prices.where("close > 0")
        .select("symbol", "series", "trade_date", "close")
        .withColumn("base", F.lag(F.struct("trade_date", "close")).over(by_day))
        .withColumn("end", F.lead(F.struct("trade_date", "close"), EVENT_DAYS - 1).over(by_day))
        .where("base is not null and end is not null")
        .select(
            "symbol",
            "series",
            F.explode(F.sequence(F.date_add("base.trade_date", 1), F.col("trade_date"))).alias("filing_date"),
            F.col("base.trade_date").alias("base_date"),
            F.col("end.trade_date").alias("end_date"),
            (F.col("end.close") / F.col("base.close") - 1).alias("stock_return"),
        )
    )
    moved = spans.join(_filings(results), ["symbol", "filing_date"])
    return with_index_return(moved, index_closes, "base_date", "end_date").select(
        "doc", "series", "symbol", "filing_date", "base_date", "end_date", "stock_return", "index_return",
        (F.col("stock_return") - F.col("index_return")).alias("abnormal_return"),
    )


def with_index_return(df: DataFrame, index_closes: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``index_return`` between the dates in columns ``start`` and ``end``.

    Null if the index lacks either date or starts from zero. Where the index
    has a date twice, its higher close counts.
    """
    closes = index_closes.groupBy("trade_date").agg(F.max("close").cast("double").alias("close"))
    first = closes.select(F.col("trade_date").alias(start), F.col("close").alias("_first"))
    last = closes.select(F.col("trade_date").alias(end), F.col("close").alias("_last"))
    change = F.when(F.col("_first") != 0, F.col("_last") / F.col("_first") - 1)
    return (
        df.join(first, start, "left").join(last, end, "left").withColumn("index_return", change).drop("_first", "_last")
    )


def insider_trades_before_results(trades: DataFrame, results: DataFrame) -> DataFrame:
    """Insider dealing in the 30 days before each filing of results, for filings with any.

    Disclosures are added up per symbol and day first. Days and filings then
    meet in buckets of 30 days: a filing's 30 days touch two buckets at most,
    so it is compared with the days of those two only.
    """
    bought, sold = F.lower("side") == "buy", F.lower("side") == "sell"

    def total(value: str, counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col(value))), F.lit(0))

    days = (
        trades.where("disclosure_date is not null")
        .groupBy(F.upper(unicode_trim("symbol")).alias("symbol"), "disclosure_date")
        .agg(
            F.count("*").alias("trades"),
            total("quantity", bought).alias("bought_qty"),
            total("quantity", sold).alias("sold_qty"),
            (total("value", bought) - total("value", sold)).alias("net_value"),
        )
        .withColumn("bucket", F.floor(F.unix_date("disclosure_date") / SCREENED_DAYS))
    )
    first, last = (F.floor((F.unix_date("filing_date") - n) / SCREENED_DAYS) for n in (SCREENED_DAYS, 1))
    screened = _filings(results).withColumn("bucket", F.explode(F.array_distinct(F.array(first, last))))
    inside = F.expr(f"disclosure_date < filing_date and disclosure_date >= date_sub(filing_date, {SCREENED_DAYS})")
    return (
        screened.join(days, ["symbol", "bucket"])
        .where(inside)
        .groupBy("doc", "symbol", "filing_date")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("bought_qty").alias("bought_qty"),
            F.sum("sold_qty").alias("sold_qty"),
            F.sum("net_value").cast("decimal(38,4)").alias("net_value"),
        )
    )
