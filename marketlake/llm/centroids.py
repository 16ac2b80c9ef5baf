"""Clusters of embedding vectors around integer centroids, without any rounding error.

Each vector keeps its exact dot product with every centroid. When centroids
move, only the components that changed are multiplied again and added, which
gets cheaper as they settle; the nearest centroid follows from the dot products
and the lengths alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.session import read_table

# Components are stored as whole multiples of 1 / SCALE.
SCALE = 64
# Larger components could give squared distances of more than 63 bits.
LARGEST = 2.0**21

STATE = "vec_id long, v array<int>, dots array<long>, cluster int, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """(vec_id, v) of the vectors with ``width`` usable components, as whole numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where((F.size("embedding") == width) & usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v"),
    )


def moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The state after the centroids went from ``old`` to ``new``: dot products, nearest centroid and distance."""
    k, width = new.shape
    change, squares = new - old, (new * new).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v = batch.column("v").flatten().to_numpy().astype(np.int64).reshape(-1, width)
            dots = np.array(batch.column("dots").flatten().to_numpy()).reshape(-1, k)
            for i in range(k):
                at = np.flatnonzero(change[i])
                if len(at):
                    dots[:, i] += v[:, at] @ change[i, at]
            # Squared distance less the vector's own length, which is the same for all centroids.
            away = squares - 2 * dots
            nearest = away.argmin(axis=1)
            distance = (v * v).sum(axis=1) + away[np.arange(len(v)), nearest]
            starts = pa.array(np.arange(len(v) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("v"),
                    pa.ListArray.from_arrays(starts, pa.array(dots.ravel())),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distance),
                ],
                ["vec_id", "v", "dots", "cluster", "distance"],
            )

    return stored(state.mapInArrow(update, STATE), "centroid-distances")


def centroid_clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, seed: int = 1) -> DataFrame:
    """Cluster vectors (vec_id, embedding) by ``rounds`` of assignment and averaging, then assign them once more.

    Vectors count if they have exactly ``width`` components, none null, not
    finite or beyond 2^21 in size. The first centroids are the ``k`` vectors
    whose ids hash lowest together with ``seed``, fewer if there are fewer;
    repeated ids go by their components. A new centroid is the floor of its
    vectors' average; one without vectors stays. Of equally near centroids the
    first is taken.

    Returns vec_id, cluster, distance (squared, in steps of 1 / SCALE), the sums
    of distances over the cluster and over all, and the digest of the cluster's
    final centroid. Rows with a null or repeated vec_id are clustered like
    others; other columns are not read. Only centroids and sums per cluster
    come to the driver.
    """
    kept = whole_vectors(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(order, "v").limit(k).select("v").collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT)
    centroids = np.array([r["v"] for r in first], np.int64)
    zeros = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = moved(kept.withColumn("dots", zeros), np.zeros_like(centroids), centroids)
    for _ in range(rounds):
        sums = [F.sum(F.get("v", i)).alias(f"s{i}") for i in range(width)]
        after = centroids.copy()
        for r in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            after[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
        state, centroids = moved(state, centroids, after), after

    inertia = {r["cluster"]: r["total"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list):
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return state.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The corpus's embeddings in 16 clusters."""
    return centroid_clusters(read_table(spark, root, "embeddings"))
