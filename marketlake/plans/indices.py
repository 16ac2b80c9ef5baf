"""Index jobs: membership over time, breadth, index rankings and published series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import indices as ix
from marketlake.plans import sqltext
from marketlake.plans.equities import daily_bars
from marketlake.session import read_table
from marketlake.sources.masters import index_daily, index_members


def members(spark: SparkSession, root: str) -> DataFrame:
    """Index membership intervals (valid_to exclusive, null while current)."""
    return index_members(read_table(spark, root, "index_membership"))


def index_constituents(spark: SparkSession, root: str, indices=None, start=None, end=None,
                       bars_table: str | None = None) -> DataFrame:
    """Members of each index on each day with that day's bar (``bars_table``: stored daily bars)."""
    return ix.index_constituents(daily_bars(spark, root, bars_table), members(spark, root), indices, start, end)


def advances_declines(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Members closing above, below and at their previous close, per index and day."""
    return ix.advances_declines(index_constituents(spark, root, bars_table=bars_table))


def index_top_gainers(spark: SparkSession, root: str, k: int = 5, bars_table: str | None = None) -> DataFrame:
    """The k largest percentage gainers among each index's members per day."""
    return ix.index_top_gainers(index_constituents(spark, root, bars_table=bars_table), k)


def levels(spark: SparkSession, root: str) -> DataFrame:
    """Published index levels typed (dates parsed, values to four decimals)."""
    return index_daily(read_table(spark, root, "index_levels"))


def index_history(spark: SparkSession, root: str, indices=None, start=None, end=None) -> DataFrame:
    """Daily open, high, low, close and volume of chosen indices over a date range."""
    return ix.index_history(levels(spark, root), indices, start, end)


def index_yield(spark: SparkSession, root: str, indices=None, start=None, end=None) -> DataFrame:
    """Published P/E, P/B and dividend yield of chosen indices over a date range."""
    return ix.index_yield(levels(spark, root), indices, start, end)


def total_returns_index(spark: SparkSession, root: str, indices=None, start=None, end=None) -> DataFrame:
    """Published total-return level of chosen indices over a date range."""
    return ix.total_returns_index(levels(spark, root), indices, start, end)


def vix_history(
    spark: SparkSession, root: str, start=None, end=None, index: str = ix.DEFAULT_VOLATILITY_INDEX
) -> DataFrame:
    """Daily open, high, low and close of the volatility index over a date range."""
    return ix.vix_history(levels(spark, root), start, end, index)


# Expected-result queries (DuckDB) stating what the jobs above return.

INDEX_CONSTITUENTS_SQL = f"""
SELECT DISTINCT b.trade_date, m.index_name, b.symbol, b.series, b.close, b.prev_close, b.volume, b.turnover
FROM ({sqltext.daily_bars()}) b
JOIN index_membership m
  ON b.symbol = m.symbol AND m.valid_from <= b.trade_date AND (m.valid_to IS NULL OR b.trade_date < m.valid_to)"""

ADVANCES_DECLINES_SQL = f"""
SELECT trade_date, index_name,
  count(*) FILTER (WHERE close > prev_close) AS advances,
  count(*) FILTER (WHERE close < prev_close) AS declines,
  count(*) FILTER (WHERE close = prev_close) AS unchanged
FROM ({INDEX_CONSTITUENTS_SQL}) GROUP BY 1, 2"""

INDEX_TOP_GAINERS_SQL = f"""
SELECT trade_date, index_name, rank, symbol, series, pct_change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date, index_name ORDER BY pct_change DESC, symbol, series)
                 AS INTEGER) AS rank
  FROM (SELECT *, (CAST(close - prev_close AS DOUBLE) * 100) / CAST(prev_close AS DOUBLE) AS pct_change
        FROM ({INDEX_CONSTITUENTS_SQL}) WHERE prev_close > 0 AND close IS NOT NULL)
  WHERE pct_change > 0
) WHERE rank <= 5"""

INDEX_LEVELS_SQL = f"""
SELECT index_name, {sqltext.parse_date("trade_date", ("%d-%b-%Y",))} AS trade_date,
  CAST(open AS DECIMAL(20,4)) AS open, CAST(high AS DECIMAL(20,4)) AS high, CAST(low AS DECIMAL(20,4)) AS low,
  CAST(close AS DECIMAL(20,4)) AS close, volume, CAST(pe AS DECIMAL(20,4)) AS pe, CAST(pb AS DECIMAL(20,4)) AS pb,
  CAST(div_yield AS DECIMAL(20,4)) AS div_yield, CAST(tri AS DECIMAL(20,4)) AS tri
FROM index_levels"""

INDEX_HISTORY_SQL = f"SELECT index_name, trade_date, open, high, low, close, volume FROM ({INDEX_LEVELS_SQL})"

INDEX_YIELD_SQL = f"SELECT index_name, trade_date, pe, pb, div_yield FROM ({INDEX_LEVELS_SQL})"

TOTAL_RETURNS_INDEX_SQL = f"SELECT index_name, trade_date, tri FROM ({INDEX_LEVELS_SQL})"

VIX_HISTORY_SQL = f"SELECT trade_date, open, high, low, close FROM ({INDEX_LEVELS_SQL}) WHERE index_name = 'QXVOL'"
