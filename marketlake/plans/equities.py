"""Equity jobs over the landed end-of-day lines and deal records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import equities as eq
from marketlake.operators.filters import in_range
from marketlake.plans import sqltext
from marketlake.session import read_table, run_dir
from marketlake.sources.common import append_new, read_written, write_partitioned
from marketlake.sources.deals import DEAL_COLUMNS, load_deals
from marketlake.sources.equity import DAILY_BAR_COLUMNS, POSITIONAL_NUMBERS, load_daily_bars, positional_lines
from marketlake.sources.masters import securities


def daily_bars(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Clean, deduplicated daily bars.

    With ``bars_table`` (a table written by ``equity_eod_load``), the stored
    bars are read, so date filters prune its trade_date partitions and no
    de-duplication shuffle runs; without it they are derived from the landed
    equity lines.
    """
    if bars_table is not None:
        return spark.read.parquet(bars_table).select(*DAILY_BAR_COLUMNS)
    return load_daily_bars(read_table(spark, root, "equity_eod"))[0]


def equity_eod_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the equity end-of-day lines into the daily bar table.

    Writes ``out/bars`` partitioned by trade_date (a rerun replaces only the
    dates it carries) and ``out/rejects`` with file, line and reason, then
    returns the stored bars.
    """
    out = out or run_dir(spark, "equity_eod_load")
    bars, rejects = load_daily_bars(read_table(spark, root, "equity_eod"))
    write_partitioned(bars, f"{out}/bars", ["trade_date"])
    append_new(rejects, f"{out}/rejects")
    return read_written(bars, f"{out}/bars").select(*DAILY_BAR_COLUMNS)


def price_volume_history(
    spark: SparkSession, root: str, symbols=None, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Daily bars of chosen symbols (trimmed, any case) over an inclusive date range, every series."""
    return eq.price_volume_history(daily_bars(spark, root, bars_table), symbols, start, end)


def deliverable_positions(
    spark: SparkSession, root: str, symbols=None, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Traded and deliverable quantity with the delivery percentage, for chosen symbols and dates."""
    return eq.deliverable_positions(daily_bars(spark, root, bars_table), symbols, start, end)


def top_gainers(spark: SparkSession, root: str, k: int = 20, bars_table: str | None = None) -> DataFrame:
    """The k largest percentage gainers of each trading day."""
    return eq.top_gainers(daily_bars(spark, root, bars_table), k)


def top_losers(spark: SparkSession, root: str, k: int = 20, bars_table: str | None = None) -> DataFrame:
    """The k largest percentage losers of each trading day."""
    return eq.top_losers(daily_bars(spark, root, bars_table), k)


def most_active(
    spark: SparkSession, root: str,
    by: str = "volume", k: int = 20, index: str | None = None, bars_table: str | None = None,
) -> DataFrame:
    """The k most traded securities of each day by volume or value, optionally within one index."""
    eq.measure_column(by)
    members = read_table(spark, root, "index_membership") if index is not None else None
    return eq.most_active(daily_bars(spark, root, bars_table), by, k, members, index)


def week52_high_low(
    spark: SparkSession, root: str, mode: str = "high", bars_table: str | None = None
) -> DataFrame:
    """Bars beyond the extreme of the same security's previous 364 days ('high' or 'low')."""
    eq.check_extreme_mode(mode)
    return eq.week52_high_low(daily_bars(spark, root, bars_table), mode)


def delivery_spikes(
    spark: SparkSession, root: str, multiple: float = 2.0, lookback: int = 20, bars_table: str | None = None
) -> DataFrame:
    """Days of unusually high delivery against each security's own recent average."""
    return eq.delivery_spikes(daily_bars(spark, root, bars_table), multiple, lookback)


def monthly_settlement_stats(
    spark: SparkSession, root: str, fin_year: str = "2024-2025", bars_table: str | None = None
) -> DataFrame:
    """Monthly traded and delivered quantity and turnover over one fiscal year (April to March)."""
    eq.fiscal_year_bounds(fin_year)
    return eq.monthly_settlement_stats(daily_bars(spark, root, bars_table), fin_year)


def csv_positional_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed equity line bound by position: three text fields and ten lenient numbers."""
    return positional_lines(read_table(spark, root, "equity_eod"))


def equity_list(spark: SparkSession, root: str) -> DataFrame:
    """The security master typed: one row per symbol and series."""
    return securities(read_table(spark, root, "security_master"))


def deals(spark: SparkSession, root: str) -> DataFrame:
    """Typed bulk, block and short-selling records (lazy; bad dates left out)."""
    return load_deals(read_table(spark, root, "deals"))[0]


def deals_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type the deal records; write them partitioned by trade_date and keep bad dates as rejects."""
    out = out or run_dir(spark, "deals_load")
    typed, rejects = load_deals(read_table(spark, root, "deals"))
    write_partitioned(typed, f"{out}/deals", ["trade_date"])
    append_new(rejects, f"{out}/rejects")
    return read_written(typed, f"{out}/deals").select(*DEAL_COLUMNS)


def _deals_of(spark, root, deal_type, start, end) -> DataFrame:
    return deals(spark, root).filter((F.col("deal_type") == deal_type) & in_range("trade_date", start, end))


def bulk_deals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Bulk deals in an inclusive date range; repeated records stay repeated."""
    return _deals_of(spark, root, "bulk_deals", start, end).select(
        "trade_date", "symbol", "client_name", "side", "quantity", "price"
    )


def block_deals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Block deals in an inclusive date range; repeated records stay repeated."""
    return _deals_of(spark, root, "block_deals", start, end).select(
        "trade_date", "symbol", "client_name", "side", "quantity", "price"
    )


def short_selling(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Reported short sales in an inclusive date range."""
    return _deals_of(spark, root, "short_selling", start, end).select("trade_date", "symbol", "quantity")


# Expected-result queries (DuckDB) stating what the jobs above return.

DAILY_BARS_SQL = sqltext.daily_bars()

EQUITY_EOD_LOAD_SQL = f"SELECT * FROM ({DAILY_BARS_SQL})"

PRICE_VOLUME_HISTORY_SQL = f"""
SELECT symbol, series, trade_date, prev_close, open, high, low, last, close, avg_price, volume, turnover, trades
FROM ({DAILY_BARS_SQL})"""

DELIVERABLE_POSITIONS_SQL = f"""
SELECT symbol, series, trade_date, volume AS traded_qty, deliverable_qty,
  CAST(CASE WHEN volume > 0 THEN CAST((deliverable_qty * 20000 + volume) // (volume * 2) AS DECIMAL(20,0)) / 100 END
       AS DECIMAL(20,2)) AS deliverable_pct
FROM ({DAILY_BARS_SQL})"""


def _ranked_moves_sql(sign: str, order: str, k: int) -> str:
    return f"""
SELECT trade_date, rank, symbol, series, close, prev_close, pct_change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY pct_change {order}, symbol, series) AS INTEGER) AS rank
  FROM (SELECT *, (CAST(close - prev_close AS DOUBLE) * 100) / CAST(prev_close AS DOUBLE) AS pct_change
        FROM ({DAILY_BARS_SQL}) WHERE prev_close > 0 AND close IS NOT NULL)
  WHERE pct_change {sign} 0
) WHERE rank <= {k}"""


TOP_GAINERS_SQL = _ranked_moves_sql(">", "DESC", 20)

TOP_LOSERS_SQL = _ranked_moves_sql("<", "ASC", 20)

MOST_ACTIVE_SQL = f"""
SELECT trade_date, rank, symbol, series, volume, turnover FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY volume DESC, symbol, series) AS INTEGER) AS rank
  FROM ({DAILY_BARS_SQL}) WHERE volume IS NOT NULL
) WHERE rank <= 20"""

WEEK52_HIGH_LOW_SQL = f"""
SELECT trade_date, symbol, series, high AS value, previous_extreme FROM (
  SELECT *, max(high) OVER (PARTITION BY symbol, series ORDER BY trade_date
             RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING) AS previous_extreme
  FROM ({DAILY_BARS_SQL})
) WHERE high IS NOT NULL AND previous_extreme IS NOT NULL AND high > previous_extreme"""

DELIVERY_SPIKES_SQL = f"""
SELECT trade_date, symbol, series, deliverable_pct, trailing_avg_pct, deliverable_pct / trailing_avg_pct AS ratio FROM (
  SELECT *, avg(deliverable_pct) OVER w AS trailing_avg_pct, count(*) OVER w AS n FROM (
    SELECT trade_date, symbol, series, CAST(deliverable_qty AS DOUBLE) * 100 / CAST(volume AS DOUBLE) AS deliverable_pct
    FROM ({DAILY_BARS_SQL}) WHERE volume > 0 AND deliverable_qty IS NOT NULL)
  WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
) WHERE n = 20 AND deliverable_pct > trailing_avg_pct * 2.0"""

MONTHLY_SETTLEMENT_STATS_SQL = f"""
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month,
  CAST(sum(volume) AS BIGINT) AS traded_qty, CAST(sum(deliverable_qty) AS BIGINT) AS delivered_qty,
  CAST(sum(turnover) AS DECIMAL(30,4)) AS turnover
FROM ({DAILY_BARS_SQL})
WHERE trade_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
GROUP BY 1"""

CSV_POSITIONAL_SCAN_SQL = f"""
SELECT src_file, line_no, {sqltext.clean_text("symbol")} AS symbol, {sqltext.clean_text("series")} AS series,
  {sqltext.clean_text("trad_dt")} AS date,
  {", ".join(f"{sqltext.clean_number(src, 'DOUBLE')} AS {dst}" for src, dst in POSITIONAL_NUMBERS)}
FROM equity_eod"""

EQUITY_LIST_SQL = f"""
SELECT upper({sqltext.ws_trim("symbol")}) AS symbol, upper({sqltext.ws_trim("series")}) AS series,
  {sqltext.clean_text("company_name")} AS company_name,
  {sqltext.parse_date("listing_date", ("%d-%b-%Y", "%Y-%m-%d", "%d-%m-%Y", "%Y%m%d"))} AS listing_date,
  CAST(paid_up_value AS DECIMAL(20,4)) AS paid_up_value, {sqltext.whole_number("market_lot")} AS market_lot,
  {sqltext.clean_text("isin")} AS isin, CAST(face_value AS DECIMAL(20,4)) AS face_value
FROM security_master"""

DEALS_SQL = f"""
SELECT * FROM (
  SELECT {sqltext.parse_date("trade_date", ("%d-%b-%Y", "%d-%m-%Y"))} AS trade_date,
    {sqltext.ws_trim("deal_type")} AS deal_type, upper({sqltext.ws_trim("symbol")}) AS symbol,
    {sqltext.clean_text("client_name")} AS client_name, upper({sqltext.ws_trim("side")}) AS side,
    {sqltext.whole_number("quantity")} AS quantity, {sqltext.clean_number("price")} AS price
  FROM deals
) WHERE trade_date IS NOT NULL"""

DEALS_LOAD_SQL = DEALS_SQL

BULK_DEALS_SQL = f"""
SELECT trade_date, symbol, client_name, side, quantity, price FROM ({DEALS_SQL}) WHERE deal_type = 'bulk_deals'"""

BLOCK_DEALS_SQL = f"""
SELECT trade_date, symbol, client_name, side, quantity, price FROM ({DEALS_SQL}) WHERE deal_type = 'block_deals'"""

SHORT_SELLING_SQL = f"""
SELECT trade_date, symbol, quantity FROM ({DEALS_SQL}) WHERE deal_type = 'short_selling'"""
