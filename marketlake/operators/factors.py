"""The common movements behind share returns: principal components of a market."""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Eigenvalues below this part of the largest one are rounding noise around zero.
NOISE = 1e-10


def daily_returns(prices: DataFrame) -> DataFrame:
    """(symbol, returns): each share's returns less their mean, by the number of the trading day.

    Counts closes above zero of series EQ. A day without a bar on it or on the
    trading day before has no entry; a share without any return has an empty list.
    """
    closes = prices.where("series = 'EQ' and close > 0").select("trade_date", "symbol", F.col("close").cast("double"))
    # One row per trading day, so a single task can number them.
    days = closes.select("trade_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("trade_date")) - 1)
    share = Window.partitionBy("symbol")
    in_order = share.orderBy("day")
    follows = F.col("day") - F.lag("day").over(in_order) == 1
    moves = closes.join(days, "trade_date").withColumn(
        "move", F.when(follows, F.col("close") / F.lag("close").over(in_order) - 1)
    )
    entry = F.when(F.col("move").isNotNull(), F.struct("day", (F.col("move") - F.col("mean")).alias("move")))
    return (
        moves.withColumn("mean", F.avg("move").over(share))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(entry)).alias("returns"))
    )


def return_factors(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest factors of ``daily_returns`` and every share's exposure to them.

    Factors are the eigenvectors of the covariance between shares. Their number
    may be large, while trading days are about 250 a year; so Spark sums up the
    products between days, which have the same eigenvalues, and each share's
    exposure follows from its own returns. The driver solves a matrix of days by
    days: 200 MB for 20 years, however many shares there are.

    ``returns`` is read three times and should be a stored table. There are fewer
    factors if fewer eigenvalues are above zero, and no rows if no price moves.
    """
    spark = returns.sparkSession
    none = spark.createDataFrame([], "factor int, symbol string, exposure double, variance_share double")
    last_day = returns.agg(F.max(F.array_max("returns.day"))).first()[0]
    if last_day is None:
        return none
    vector = F.udf(lambda days, moves: Vectors.sparse(last_day + 1, days, moves), VectorUDT())
    rows = returns.select(vector("returns.day", "returns.move"))
    products = RowMatrix(rows, numCols=last_day + 1).computeGramianMatrix().toArray()
    values, vectors = np.linalg.eigh(products)
    strongest = [i for i in np.argsort(-values)[:k] if values[i] > NOISE * values[-1]]
    if not strongest:
        return none
    weights = vectors[:, strongest] / np.sqrt(values[strongest])
    by_day = spark.createDataFrame(
        [(day, w.tolist()) for day, w in enumerate(weights)], "day int, weights array<double>"
    )
    shares = F.array(*[F.lit(float(values[i] / np.trace(products))) for i in strongest])
    exposures = (
        returns.select("symbol", F.explode_outer("returns").alias("r"))
        .select("symbol", "r.*")
        .join(by_day, "day", "left")
        .groupBy("symbol")
        .agg(*[F.coalesce(F.sum(F.col("move") * F.col("weights")[i]), F.lit(0.0)).alias(str(i)) for i in range(len(strongest))])
        .select("symbol", F.posexplode(F.array(*[F.col(str(i)) for i in range(len(strongest))])).alias("i", "exposure"))
    )
    # Eigenvectors have no sign of their own: the largest exposure is made positive.
    largest = exposures.groupBy("i").agg(F.max(F.struct(F.abs("exposure"), "exposure")).getField("exposure").alias("largest"))
    return exposures.join(F.broadcast(largest), "i").select(
        (F.col("i") + 1).alias("factor"),
        "symbol",
        (F.col("exposure") * F.signum("largest")).alias("exposure"),
        shares[F.col("i")].alias("variance_share"),
    )
