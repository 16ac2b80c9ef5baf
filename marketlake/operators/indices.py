"""Index membership over time, breadth and published index series.

Membership is an interval table (valid_from inclusive, valid_to exclusive,
null while current). It joins bars on symbol with the interval as a join
condition; the planner broadcasts it when its measured size allows, and
otherwise shuffles both sides on symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.filters import in_range, member_of

# The volatility index name in these tables.
DEFAULT_VOLATILITY_INDEX = "QXVOL"


def _during(b: DataFrame, m: DataFrame):
    return (
        (b["symbol"] == m["symbol"])
        & (m["valid_from"] <= b["trade_date"])
        & (m["valid_to"].isNull() | (b["trade_date"] < m["valid_to"]))
    )


# Stands for an open-ended membership while intervals are merged.
_OPEN_END = "9999-12-31"


def merged_intervals(members: DataFrame) -> DataFrame:
    """Membership intervals with overlapping or touching spans of one (index, symbol) merged.

    After this, a bar matches at most one interval per index, so the
    membership join needs no de-duplication shuffle over the bars. The work
    is on the membership table only.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(_OPEN_END).cast("date"))
    order = Window.partitionBy("index_name", "symbol").orderBy("valid_from", "_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = members.select("index_name", "symbol", "valid_from", end.alias("_end")).withColumn(
        "_new", F.coalesce(F.col("valid_from") > F.max("_end").over(before), F.lit(True)).cast("int")
    )
    grouped = starts.withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("index_name", "symbol", "_grp").agg(
        F.min("valid_from").alias("valid_from"), F.max("_end").alias("_end")
    ).select(
        "index_name",
        "symbol",
        "valid_from",
        F.when(F.col("_end") != F.lit(_OPEN_END).cast("date"), F.col("_end")).alias("valid_to"),
    )


def member_bars(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Each bar with every index its symbol belongs to on that day, one row per
    (trade_date, index_name, symbol, series)."""
    b = bars.alias("b")
    m = merged_intervals(members).alias("m")
    return b.join(m, _during(b, m), "inner").select("b.*", F.col("m.index_name").alias("index_name"))


def bars_in_index(bars: DataFrame, members: DataFrame, index: str) -> DataFrame:
    """Bars whose symbol belongs to ``index`` on the bar's day (semi join: no duplicates)."""
    m = members.filter(F.col("index_name") == index).select("symbol", "valid_from", "valid_to").alias("m")
    b = bars.alias("b")
    return b.join(m, _during(b, m), "left_semi")


def index_constituents(bars: DataFrame, members: DataFrame, indices=None, start=None, end=None) -> DataFrame:
    """Members of each index on each trading day, with that day's bar."""
    b = bars.filter(in_range("trade_date", start, end))
    m = members.filter(member_of("index_name", indices))
    return member_bars(b, m).select(
        "trade_date", "index_name", "symbol", "series", "close", "prev_close", "volume", "turnover"
    )


def advances_declines(constituents: DataFrame) -> DataFrame:
    """Per day and index: members closing above, below and at their previous close."""
    return (
        constituents.groupBy("trade_date", "index_name")
        .agg(
            F.count_if(F.col("close") > F.col("prev_close")).alias("advances"),
            F.count_if(F.col("close") < F.col("prev_close")).alias("declines"),
            F.count_if(F.col("close") == F.col("prev_close")).alias("unchanged"),
        )
    )


def index_top_gainers(constituents: DataFrame, k: int = 5) -> DataFrame:
    """The k largest percentage gainers among each index's members per day."""
    moves = constituents.filter("prev_close > 0 and close is not null").withColumn(
        "pct_change",
        (F.col("close") - F.col("prev_close")).cast("double") * 100 / F.col("prev_close").cast("double"),
    ).filter("pct_change > 0")
    w = Window.partitionBy("trade_date", "index_name").orderBy(F.desc("pct_change"), "symbol", "series")
    return (
        moves.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("trade_date", "index_name", "rank", "symbol", "series", "pct_change")
    )


def _levels(index_daily: DataFrame, indices, start, end) -> DataFrame:
    return index_daily.filter(member_of("index_name", indices) & in_range("trade_date", start, end))


def index_history(index_daily: DataFrame, indices=None, start=None, end=None) -> DataFrame:
    """Daily open, high, low, close and volume of chosen indices."""
    return _levels(index_daily, indices, start, end).select(
        "index_name", "trade_date", "open", "high", "low", "close", "volume"
    )


def index_yield(index_daily: DataFrame, indices=None, start=None, end=None) -> DataFrame:
    """Published P/E, P/B and dividend yield, as stored."""
    return _levels(index_daily, indices, start, end).select("index_name", "trade_date", "pe", "pb", "div_yield")


def total_returns_index(index_daily: DataFrame, indices=None, start=None, end=None) -> DataFrame:
    """Published total-return level; a null level is kept."""
    return _levels(index_daily, indices, start, end).select("index_name", "trade_date", "tri")


def vix_history(index_daily: DataFrame, start=None, end=None, index: str = DEFAULT_VOLATILITY_INDEX) -> DataFrame:
    """Daily series of the volatility index."""
    return _levels(index_daily, index, start, end).select("trade_date", "open", "high", "low", "close")
