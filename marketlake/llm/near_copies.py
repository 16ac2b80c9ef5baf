"""Near duplicates: documents whose sets of word shingles are mostly the same.

MinHash signatures are joined through an inverted index over their
coordinates. Two signatures that agree in at least ``MATCHES`` of their
``COORDINATES`` values share one of the rarest values of either, so a document
is posted only under those (prefix merging) and its most common values, whose
lists are the longest, are never opened (skip merging). Inside a list the
collisions of all coordinates are counted, which gives clusters of possible
copies; the full shingle sets of each cluster then decide every link.

Long lists and large clusters are dealt into blocks, and each pair of blocks is
one bounded piece of work. A block pair reports a star for each group of
linked documents it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import WordHashes, connected_components, documents, stored, text

# At a similarity of 0.8, fewer than 14 of 32 coordinates agree about once in a million pairs.
COORDINATES = 32
MATCHES = 14
# Documents of a posting list, and shingles of a cluster, that one block holds.
LIST_BLOCK = 512
SHINGLE_BLOCK = 1_000_000

SKETCH = "doc_id long, n_shingles long, digest binary, signature array<int>"
STARS = "a long, b long"


def shingle_hashes(data: bytes, words: WordHashes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``width`` words; a shorter text is one shingle."""
    h = words.of(data.lower().split())
    if not len(h):
        return h
    n = max(1, len(h) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(width, len(h))):
        mixed = (mixed ^ h[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash over the shingles, as 32-bit numbers."""
    numbers = np.random.RandomState(7)
    factors = numbers.randint(0, 2**63 - 1, COORDINATES).astype(np.uint64) | np.uint64(1)
    shifts = numbers.randint(0, 2**63 - 1, COORDINATES).astype(np.uint64)
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * factors + shifts).min(0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest and MinHash signature of each document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for data in batch.column("data"):
                found = shingle_hashes(data.as_py(), words, width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(minima(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int32())),
                ],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), text().cast("binary").alias("data")).mapInArrow(sketch, SKETCH)


def stars(ids: np.ndarray, linked: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(member, smallest member) of each group connected through ``linked(i)``, a mask of the partners of i."""
    left = np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        todo = [start]
        while todo:
            new = np.nonzero(linked(todo.pop()) & left)[0]
            left[new] = False
            todo.extend(new)
            for i in new:
                yield int(ids[i]), int(ids[start])


def in_block_pairs(df: DataFrame, keys: list[str], blocks: Column, members: list[str]) -> DataFrame:
    """One row per key and pair of blocks, with the ``members`` columns of the rows of both blocks as a list.

    A row belongs to one of its key's ``blocks``, by its id. Every two rows of a key meet in some pair.
    """
    df = df.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("rep"), F.col("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (
        df.withColumn("_other", other)
        .groupBy(*keys, F.least("_own", "_other").alias("_lo"), F.greatest("_own", "_other").alias("_hi"))
        .agg(F.collect_list(F.struct(*members)).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )


def candidate_links(reps: DataFrame) -> DataFrame:
    """Stars over documents whose signatures agree in at least MATCHES coordinates."""
    posts = reps.select("rep", F.posexplode("signature").alias("i", "v"))
    lists = posts.groupBy("i", "v").agg(F.count("*").alias("n")).where("n > 1")
    # Values that no other document has come first in the order by rarity; they need no list.
    chosen = (
        posts.join(lists, ["i", "v"])
        .groupBy("rep")
        .agg(F.sort_array(F.collect_list(F.struct("n", "i", "v"))).alias("posts"))
        .where(F.size("posts") >= MATCHES)
        .select("rep", F.explode(F.slice("posts", F.lit(1), F.size("posts") - (MATCHES - 1))).alias("p"))
        .select("rep", "p.*")
        .join(reps, "rep")
    )
    groups = in_block_pairs(
        chosen, ["i", "v"], F.ceil(F.col("n") / LIST_BLOCK).cast("long"), ["rep", "signature"]
    )

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column("members"):
                rows = group.values
                ids = rows.field("rep").to_numpy()
                marks = rows.field("signature").flatten().to_numpy().reshape(len(ids), COORDINATES)
                found.extend(stars(ids, lambda i, m=marks: (m == m[i]).sum(1) >= MATCHES))
            yield edges_batch(found)

    return groups.mapInArrow(collide, STARS)


def edges_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def confirmed_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Stars over documents of a cluster whose full shingle sets are similar enough."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sets = [shingle_hashes(x.as_py(), words, width).tobytes() for x in batch.column("data")]
            yield batch.drop_columns(["data"]).append_column("shingles", pa.array(sets, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), text().cast("binary").alias("data"))
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    sets = (
        clusters.join(sizes, "cluster")
        .select("rep", "cluster", "total")
        .join(texts, "rep")
        .mapInArrow(shingle, "rep long, cluster long, total long, shingles binary")
    )
    groups = in_block_pairs(
        sets, ["cluster"], F.ceil(F.col("total") / SHINGLE_BLOCK).cast("long"), ["rep", "shingles"]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for group in batch.column("members"):
                ids = group.values.field("rep").to_numpy()
                sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.values.field("shingles")]
                size = np.array([len(x) for x in sets])
                starts = np.concatenate([[0], size.cumsum()])
                distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
                mark = np.zeros(len(distinct), bool)

                def similar(i: int) -> np.ndarray:
                    own = numbers[starts[i] : starts[i + 1]]
                    mark[own] = True
                    shared = np.add.reduceat(mark[numbers], starts[:-1], dtype=np.int64)
                    mark[own] = False
                    return 100 * shared >= percent * (size + size[i] - shared)

                found.extend(stars(ids, similar))
            yield edges_batch(found)

    return groups.mapInArrow(compare, STARS)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by shingle sets with an intersection of at least ``percent`` % of their union.

    Words are runs of characters other than white space, with A to Z in lower
    case; a text of fewer than ``width`` words is one shingle. Documents with
    equal sets are taken as one from the start, so that any number of them
    costs no comparison.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether that is the document itself) for every row. Null and
    empty texts have no shingles and are linked with nothing. Rows that repeat
    a doc_id count as one document. Other columns of ``docs`` are not read.
    """
    sketched = stored(sketches(docs, width), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"))
    member = stored(sketched.join(classes, "digest", "left").drop("digest"), "classes")
    reps = member.where("doc_id = rep").select("rep", "n_shingles", "signature")
    clusters = connected_components(candidate_links(reps.drop("n_shingles"))).select(
        F.col("node").alias("rep"), F.col("component").alias("cluster")
    )
    links = confirmed_links(docs, clusters.join(reps.select("rep", "n_shingles"), "rep"), width, percent)
    components = connected_components(links).withColumnRenamed("node", "rep")
    component = F.coalesce("component", "rep", "doc_id")
    return member.join(components, "rep", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").eqNullSafe(component)).alias("kept")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the corpus over shingles of two words, at a similarity of 0.8 or more."""
    return near_copies(documents(spark, root), width=2)
