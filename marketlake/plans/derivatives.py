"""Derivatives jobs over the landed contract end-of-day lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import derivatives as dv
from marketlake.operators.greeks import option_greeks as _option_greeks
from marketlake.plans import sqltext
from marketlake.plans.equities import daily_bars
from marketlake.session import read_table, run_dir
from marketlake.sources.common import append_new, read_written, write_partitioned
from marketlake.sources.contracts import CONTRACT_BAR_COLUMNS, load_contract_bars


def contract_bars(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Typed contract bars of every segment.

    With ``bars_table`` (a table written by ``contract_eod_load``), the stored
    bars are read, so segment and date filters prune its partitions and no
    de-duplication shuffle runs; without it they are derived from the landed lines.
    """
    if bars_table is not None:
        return spark.read.parquet(bars_table).select(*CONTRACT_BAR_COLUMNS)
    return load_contract_bars(read_table(spark, root, "contract_eod"))[0]


def contract_eod_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load contract lines into the contract bar table.

    Writes ``out/bars`` partitioned by segment and trade_date (a rerun
    replaces only the partitions it carries) and ``out/rejects`` for lines of
    an unknown segment; returns the stored bars.
    """
    out = out or run_dir(spark, "contract_eod_load")
    bars, rejects = load_contract_bars(read_table(spark, root, "contract_eod"))
    write_partitioned(bars, f"{out}/bars", ["segment", "trade_date"])
    append_new(rejects, f"{out}/rejects")
    return read_written(bars, f"{out}/bars").select(*CONTRACT_BAR_COLUMNS)


def derivatives_bhavcopy(
    spark: SparkSession, root: str, segment: str = "FO", start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Contract bars of one segment (FO, CO or CD, or F&O, COMMODITY, CURRENCY) in an optional date range."""
    dv.segment_code(segment)
    return dv.segment_bars(contract_bars(spark, root, bars_table), segment, start, end)


def currency_bhavcopy(
    spark: SparkSession, root: str, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Contract bars of the currency segment (CD)."""
    return derivatives_bhavcopy(spark, root, "CD", start, end, bars_table)


def commodity_bhavcopy(
    spark: SparkSession, root: str, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Contract bars of the commodity segment (CO)."""
    return derivatives_bhavcopy(spark, root, "CO", start, end, bars_table)


def option_chain_equity(
    spark: SparkSession, root: str, underlyings=None, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """Call and put side by side per strike, for every expiry, per underlying and day."""
    return dv.option_chain_equity(contract_bars(spark, root, bars_table), underlyings, start, end)


def option_chain_index(
    spark: SparkSession, root: str, underlyings=None, start=None, end=None, bars_table: str | None = None
) -> DataFrame:
    """The option chain of the nearest unexpired expiry per underlying and day."""
    return dv.option_chain_index(contract_bars(spark, root, bars_table), underlyings, start, end)


def open_interest_by_underlying(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Futures, call and put open interest and the put-call ratio per underlying and day."""
    return dv.open_interest_by_underlying(contract_bars(spark, root, bars_table))


def option_greeks(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Implied volatility and sensitivities per option contract and day (Black-76 against the same-day
    future).
    """
    return _option_greeks(contract_bars(spark, root, bars_table))


def market_turnover(spark: SparkSession, root: str, daily_table: str | None = None,
                    contract_table: str | None = None) -> DataFrame:
    """Turnover per day and segment plus a daily total (tables: stored daily and contract bars)."""
    return dv.market_turnover(daily_bars(spark, root, daily_table), contract_bars(spark, root, contract_table))


# Expected-result queries (DuckDB) stating what the jobs above return.

CONTRACT_BARS_SQL = sqltext.contract_bars()

CONTRACT_EOD_LOAD_SQL = f"SELECT * FROM ({CONTRACT_BARS_SQL})"

DERIVATIVES_BHAVCOPY_SQL = f"SELECT * FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'FO'"

CURRENCY_BHAVCOPY_SQL = f"SELECT * FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'CD'"

COMMODITY_BHAVCOPY_SQL = f"SELECT * FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'CO'"

_CHAIN_SIDES = ", ".join(
    f"max({col}) FILTER (WHERE option_type = '{kind}') AS {side}_{name}"
    for kind, side in (("CE", "call"), ("PE", "put"))
    for col, name in (("close", "close"), ("volume", "volume"), ("open_interest", "oi"), ("change_in_oi", "change_oi"))
)

OPTION_CHAIN_EQUITY_SQL = f"""
SELECT trade_date, symbol, expiry, strike, {_CHAIN_SIDES}
FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'FO' AND option_type IN ('CE', 'PE')
GROUP BY trade_date, symbol, expiry, strike"""

OPTION_CHAIN_INDEX_SQL = f"""
WITH o AS (SELECT * FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'FO' AND option_type IN ('CE', 'PE')),
near AS (SELECT trade_date, symbol, min(expiry) AS expiry FROM o WHERE expiry >= trade_date GROUP BY 1, 2)
SELECT o.trade_date, o.symbol, o.expiry, strike, {_CHAIN_SIDES}
FROM o JOIN near ON o.trade_date = near.trade_date AND o.symbol = near.symbol AND o.expiry = near.expiry
GROUP BY o.trade_date, o.symbol, o.expiry, strike"""

OPEN_INTEREST_BY_UNDERLYING_SQL = f"""
SELECT trade_date, symbol, futures_oi, call_oi, put_oi,
  CAST(CASE WHEN call_oi > 0 THEN CAST((put_oi * 20000 + call_oi) // (call_oi * 2) AS DECIMAL(20,0)) / 10000 END
       AS DECIMAL(20,4)) AS put_call_ratio
FROM (
  SELECT trade_date, symbol,
    CAST(coalesce(sum(open_interest) FILTER (WHERE option_type IS NULL), 0) AS BIGINT) AS futures_oi,
    CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'CE'), 0) AS BIGINT) AS call_oi,
    CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'PE'), 0) AS BIGINT) AS put_oi
  FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'FO' GROUP BY 1, 2
)"""

MARKET_TURNOVER_SQL = f"""
WITH t AS (
  SELECT trade_date, 'CM' AS segment, turnover FROM ({sqltext.daily_bars()})
  UNION ALL SELECT trade_date, segment, turnover FROM ({CONTRACT_BARS_SQL})
)
SELECT trade_date, segment, false AS is_total, CAST(sum(turnover) AS DECIMAL(30,4)) AS turnover FROM t GROUP BY 1, 2
UNION ALL
SELECT trade_date, NULL, true, CAST(sum(turnover) AS DECIMAL(30,4)) FROM t GROUP BY 1"""
