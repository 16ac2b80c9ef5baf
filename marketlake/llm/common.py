"""What the corpus operators share: text access, stored intermediate tables,
running totals that no single task adds up, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import read_table, run_dir

# White space that separates words, as a character class. ``bytes.split()`` splits at the same bytes.
SPACE = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus under a landing root: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def text(name: str = "text") -> Column:
    """The document text, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


# Lets Spark delete a query's shuffle files when the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read back.

    Cuts the lineage: later steps read the table instead of computing it again,
    also after an executor is lost. With ``free_shuffles``, the files that were
    shuffled for it are deleted at once instead of when the session gets to it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    if free_shuffles:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to ``limit`` words at a time."""

    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, chunk: Column
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``keys`` that come earlier.

    Rows are ordered by (``chunk``, ``order``). The totals of whole chunks are
    added up first, then each chunk adds up its own rows, so that a key holding
    most of the rows is still spread over many tasks. ``keys`` must not be null.
    """
    df = df.withColumn("_chunk", chunk)
    chunks = df.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(chunks, [*keys, "_chunk"])
        .withColumn(name, F.col("_before") + F.col("_own"))
        .drop("_chunk", "_own", "_before")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); the component is its smallest node.

    Alternates two steps until the edges stop changing: each node links its
    larger neighbours, then its smaller ones, to its smallest neighbour. Every
    component ends as a star around its smallest node, after a number of rounds
    that grows with the logarithm of the longest path.
    """

    def links(e: DataFrame) -> DataFrame:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return both.join(least, "a")

    def clean(e: DataFrame) -> DataFrame:
        return e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(clean(edges), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        larger = clean(links(edges).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # A node that only has larger neighbours keeps its star through them.
        near = links(larger).where("b < a")
        smaller = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            near.select("a", F.col("m").alias("b"))
        )
        edges = stored(clean(smaller), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
