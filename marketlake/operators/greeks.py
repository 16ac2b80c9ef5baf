"""Option sensitivities per option contract and day (Black-76).

The underlying is the same-day futures price of the same underlying and
expiry (settlement price), which is the forward the option prices against;
when that expiry has no future, the nearest-expiry future of the day is used.
Implied volatility is solved from the option's settlement price by a
vectorized bisection in Arrow batches; the greeks follow in closed form.
Contracts on their expiry day, with no usable price or no arbitrage-free
volatility, get null sensitivities.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Annual risk-free rate used for discounting, as a decimal fraction.
DEFAULT_RATE = 0.065

GREEKS_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("implied_vol", "delta", "gamma", "theta", "vega")])


def _norm_cdf(x):
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)))


def _erf(x):
    # Abramowitz-Stegun 7.1.26, max error 1.5e-7; numpy has no vectorized erf.
    sign = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + 0.3275911 * a)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return sign * (1.0 - poly * np.exp(-a * a))


def _norm_pdf(x):
    return np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def black76(fwd, strike, t, r, vol, is_call):
    """Black-76 option price."""
    sq = vol * np.sqrt(t)
    d1 = (np.log(fwd / strike) + 0.5 * vol * vol * t) / sq
    d2 = d1 - sq
    disc = np.exp(-r * t)
    call = disc * (fwd * _norm_cdf(d1) - strike * _norm_cdf(d2))
    put = disc * (strike * _norm_cdf(-d2) - fwd * _norm_cdf(-d1))
    return np.where(is_call, call, put)


def greeks_frame(fwd, strike, t, r, price, is_call, iterations: int = 60) -> pd.DataFrame:
    """Implied volatility and greeks for arrays of contracts (NaN where undefined)."""
    fwd, strike, t, price = (np.asarray(a, dtype="float64") for a in (fwd, strike, t, price))
    is_call = np.asarray(is_call, dtype=bool)
    ok = (fwd > 0) & (strike > 0) & (t > 0) & (price > 0)
    f = np.where(ok, fwd, 1.0)
    k = np.where(ok, strike, 1.0)
    tt = np.where(ok, t, 1.0)
    disc = np.exp(-r * tt)
    intrinsic = np.where(is_call, np.maximum(f - k, 0.0), np.maximum(k - f, 0.0)) * disc
    upper = np.where(is_call, f, k) * disc
    ok &= (price > intrinsic) & (price < upper)
    lo = np.full(f.shape, 1e-6)
    hi = np.full(f.shape, 10.0)
    for _ in range(iterations):
        mid = 0.5 * (lo + hi)
        above = black76(f, k, tt, r, mid, is_call) > price
        hi = np.where(above, mid, hi)
        lo = np.where(above, lo, mid)
    vol = 0.5 * (lo + hi)
    sq = vol * np.sqrt(tt)
    d1 = (np.log(f / k) + 0.5 * vol * vol * tt) / sq
    d2 = d1 - sq
    delta = np.where(is_call, disc * _norm_cdf(d1), -disc * _norm_cdf(-d1))
    gamma = disc * _norm_pdf(d1) / (f * sq)
    vega = disc * f * _norm_pdf(d1) * np.sqrt(tt) / 100.0
    decay = -disc * f * _norm_pdf(d1) * vol / (2.0 * np.sqrt(tt))
    theta_call = decay + r * disc * (f * _norm_cdf(d1) - k * _norm_cdf(d2))
    theta_put = decay + r * disc * (k * _norm_cdf(-d2) - f * _norm_cdf(-d1))
    theta = np.where(is_call, theta_call, theta_put) / 365.0
    out = pd.DataFrame({"implied_vol": vol, "delta": delta, "gamma": gamma, "theta": theta, "vega": vega})
    return out.where(pd.Series(ok, index=out.index), None).astype("float64")


def option_greeks(bars: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Implied volatility, delta, gamma, theta (per day) and vega (per volatility point)."""

    @pandas_udf(GREEKS_TYPE)
    def _greeks(fwd: pd.Series, strike: pd.Series, t: pd.Series, price: pd.Series, is_call: pd.Series) -> pd.DataFrame:
        return greeks_frame(
            fwd.fillna(0).to_numpy(),
            strike.fillna(0).to_numpy(),
            t.fillna(0).to_numpy(),
            rate,
            price.fillna(0).to_numpy(),
            is_call.fillna(False).to_numpy(),
        )

    is_option = F.col("option_type").isin("CE", "PE")
    is_future = F.col("option_type").isNull() & F.col("instrument").startswith("FUT") & (F.col("expiry") >= F.col("trade_date"))
    # One forward per underlying, day and expiry (a future of each instrument
    # kind could exist; the highest settlement is taken so the choice is stable).
    # Both windows work on the same partitions.
    day = ["trade_date", "symbol"]
    joined = (
        bars.filter((F.col("segment") == "FO") & (is_option | is_future))
        .repartition(*day)
        .withColumn("fwd", F.max(F.when(is_future, F.col("settle_price"))).over(Window.partitionBy(*day, "expiry")))
        .withColumn("near_fwd", F.min_by("fwd", F.when(is_future, F.col("expiry"))).over(Window.partitionBy(*day)))
        .filter(is_option)
    )
    t_years = F.datediff("expiry", "trade_date").cast("double") / 365.0
    fwd = F.coalesce("fwd", "near_fwd").cast("double")
    price = F.coalesce("settle_price", "close").cast("double")
    # Nondeterministic only so that the solver runs once per row when its fields are expanded.
    g = _greeks.asNondeterministic()(fwd, F.col("strike").cast("double"), t_years, price, F.col("option_type") == "CE")
    return joined.select(
        "trade_date", "symbol", "instrument", "expiry", "strike", "option_type",
        F.coalesce("settle_price", "close").alias("option_price"),
        fwd.cast("decimal(20,4)").alias("underlying_price"),
        g.alias("g"),
    ).select(
        "trade_date", "symbol", "instrument", "expiry", "strike", "option_type", "option_price", "underlying_price",
        "g.implied_vol", "g.delta", "g.gamma", "g.theta", "g.vega",
    )
