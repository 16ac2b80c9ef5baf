"""Derivatives analytics over contract bars: segment views, option chains,
open-interest summaries, option sensitivities and market turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.segments import segment_code
from marketlake.operators.filters import in_range, member_of

CHAIN_SIDE = ["close", "volume", "open_interest", "change_in_oi"]


def segment_bars(bars: DataFrame, segment: str, start=None, end=None) -> DataFrame:
    """Contract bars of one segment (FO, CO, CD or their long names); the argument is checked first."""
    code = segment_code(segment)
    return bars.filter((F.col("segment") == code) & in_range("trade_date", start, end))


def _options(bars: DataFrame, underlyings, start, end) -> DataFrame:
    return bars.filter(
        (F.col("segment") == "FO")
        & F.col("option_type").isin("CE", "PE")
        & member_of("symbol", underlyings)
        & in_range("trade_date", start, end)
    )


def _chain(options: DataFrame) -> DataFrame:
    """Call and put side by side per (trade_date, symbol, expiry, strike).

    A conditional aggregate rather than a self join: one shuffle on the
    strike key, partial-aggregated per task.
    """
    def side(kind: str, c: str):
        return F.max(F.when(F.col("option_type") == kind, F.col(c)))

    return options.groupBy("trade_date", "symbol", "expiry", "strike").agg(
        side("CE", "close").alias("call_close"),
        side("CE", "volume").alias("call_volume"),
        side("CE", "open_interest").alias("call_oi"),
        side("CE", "change_in_oi").alias("call_change_oi"),
        side("PE", "close").alias("put_close"),
        side("PE", "volume").alias("put_volume"),
        side("PE", "open_interest").alias("put_oi"),
        side("PE", "change_in_oi").alias("put_change_oi"),
    )


def option_chain_equity(bars: DataFrame, underlyings=None, start=None, end=None) -> DataFrame:
    """Every strike of every expiry, call and put side by side."""
    return _chain(_options(bars, underlyings, start, end))


def option_chain_index(bars: DataFrame, underlyings=None, start=None, end=None) -> DataFrame:
    """The chain of the nearest expiry on or after the trade date, per underlying and day."""
    opts = _options(bars, underlyings, start, end).filter(F.col("expiry") >= F.col("trade_date"))
    # The chain's grouping reuses this partitioning; a day's contracts of one underlying are few.
    nearest = F.min("expiry").over(Window.partitionBy("trade_date", "symbol"))
    return _chain(opts.withColumn("nearest", nearest).where("expiry = nearest"))


def open_interest_by_underlying(bars: DataFrame) -> DataFrame:
    """Futures, call and put open interest and put-call ratio per underlying and day."""
    fo = bars.filter(F.col("segment") == "FO")

    def oi(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("open_interest"))), F.lit(0)).cast("bigint")

    agg = fo.groupBy("trade_date", "symbol").agg(
        oi(F.col("option_type").isNull()).alias("futures_oi"),
        oi(F.col("option_type") == "CE").alias("call_oi"),
        oi(F.col("option_type") == "PE").alias("put_oi"),
    )
    # Exact half-up rounding to 4 places on whole numbers: (20000 p + c) div 2c, in ten-thousandths.
    units = F.expr("(put_oi * 20000 + call_oi) div (call_oi * 2)")
    ratio = F.when(F.col("call_oi") > 0, units.cast("decimal(20,0)") / 10000).cast("decimal(20,4)")
    return agg.withColumn("put_call_ratio", ratio)


def max_pain(bars: DataFrame) -> DataFrame:
    """The strike at which an expiry's option holders would be paid least, per underlying, day and expiry.

    At a settlement price x, calls pay x minus their strike below x, puts their
    strike minus x above it. With running sums of open interest over the sorted
    strikes, each candidate strike costs one step instead of a pass over all
    strikes. Among equal payouts the lowest strike wins.
    """
    group = ["trade_date", "symbol", "expiry"]

    def side(kind: str):
        return F.coalesce(F.sum(F.when(F.col("option_type") == kind, F.col("open_interest"))), F.lit(0))

    strikes = (
        _options(bars, None, None, None)
        .where("strike is not null")
        .groupBy(*group, "strike")
        .agg(side("CE").alias("calls"), side("PE").alias("puts"))
    )
    below = Window.partitionBy(*group).orderBy("strike")
    above = Window.partitionBy(*group).orderBy(F.desc("strike"))

    def owed(side: str, w):
        """What the contracts up to here pay: their number times this strike, less (or plus) their own strikes."""
        amount = F.sum(F.col("strike") * F.col(side).cast("decimal(18,0)")).over(w)
        return F.abs(F.col("strike") * F.sum(side).over(w).cast("decimal(18,0)") - amount)

    payout = (owed("calls", below) + owed("puts", above)).cast("decimal(38,4)")
    return (
        strikes.select(*group, "strike", payout.alias("payout"))
        .groupBy(*group)
        .agg(F.min(F.struct("payout", "strike")).alias("least"), F.count("*").alias("strikes"))
        .select(*group, F.col("least.strike").alias("max_pain_strike"), "least.payout", "strikes")
    )


def market_turnover(daily_bars: DataFrame, contract_bars: DataFrame) -> DataFrame:
    """Turnover per (trade_date, segment) plus a daily total across segments.

    Equity bars count as segment CM. One aggregation with two grouping sets.
    """
    eq = daily_bars.select("trade_date", F.lit("CM").alias("segment"), "turnover")
    fo = contract_bars.select("trade_date", "segment", "turnover")
    both = eq.unionByName(fo)
    rolled = both.rollup("trade_date", "segment").agg(
        F.sum("turnover").cast("decimal(30,4)").alias("turnover"),
        F.grouping("trade_date").alias("_gd"),
        F.grouping("segment").alias("_gs"),
    )
    return rolled.filter("_gd = 0").select(
        "trade_date", "segment", (F.col("_gs") == 1).alias("is_total"), "turnover"
    )
