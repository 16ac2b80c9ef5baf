"""Repeated passages: words that an earlier document already holds within the same long sequence.

A sequence of ``width`` words is an edge of the corpus's De Bruijn graph, from
its first ``width - 1`` words to its last. Only edges that can repeat are
built. Each edge has an anchor, the smallest hash among its short word groups,
so equal edges have equal anchors, and a document has far fewer anchors than
edges. Anchors that occur in one document alone are dropped first. Repeated
edges are then joined with the coordinates of their first occurrence, and runs
of edges that continue at the same source compact into one span each. Edges are
told apart by hashes, so a span only counts once its words have been compared
with those at its source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import WordHashes, documents, stored, text

# Words of an anchor.
ANCHOR = 4

EDGES = "edge long, doc_id long, pos int"
QUOTES = "source_id long, from int, to int, digest binary"
QUOTE_KINDS = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words."""
    n = len(words) - width + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def edge_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """The anchor of every edge."""
    least = sequence_hashes(words, ANCHOR)
    span, have = width - ANCHOR + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least.view(np.int64)


def passage_digest(words: list[bytes], start: int, end: int) -> bytes:
    """128 bits that stand for the words of a passage."""
    return xxhash.xxh3_128_digest(b" ".join(words[start:end]))


def repeated_passages(docs: DataFrame, width: int = 13, with_text: bool = True) -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also start in a document with a smaller doc_id.

    Words are runs of characters other than white space, compared unchanged. All
    sequences are judged on the input, not on what is left of it.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (the kept
    words joined by one space; null without ``with_text``) for every row. Null
    and empty texts, and texts of fewer than ``width`` words, lose nothing.
    Rows that repeat a doc_id count as one document. Rows without one lose
    nothing and take nothing from others. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text().cast("binary").alias("data"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            digests, found = [], []
            for data in batch.column("data"):
                words = data.as_py().split()
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)) if len(words) >= width else None)
                found.append(np.unique(edge_anchors(hashes.of(words), width)) if len(words) >= width else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "digest", "anchors"],
            )

    anchored = stored(texts.mapInArrow(anchors, "doc_id long, digest binary, anchors array<long>"), "anchors", True)
    # Documents with the same words are one path: the first stands for all of them.
    firsts = anchored.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = (
        anchored.select("doc_id", "digest").join(firsts, "digest").where("doc_id != first_id").select("doc_id")
    )
    single = anchored.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = stored(
        single.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")),
        "repeated-anchors",
        free_shuffles=True,
    )

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for doc_id, data, chosen in zip(batch.column("doc_id"), batch.column("data"), batch.column("anchors")):
                words = hashes.of(data.as_py().split())
                at = np.nonzero(np.isin(edge_anchors(words, width), chosen.values.to_numpy()))[0]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sequence_hashes(words, width)[at].view(np.int64)),
                        pa.array(np.full(len(at), doc_id.as_py(), np.int64)),
                        pa.array(at.astype(np.int32)),
                    ],
                    ["edge", "doc_id", "pos"],
                )

    graph = stored(texts.join(wanted, "doc_id").mapInArrow(edges, EDGES), "edges", True)
    # Only edges that a later document repeats. Stored, so that the join can split an edge that very many hold.
    sources = stored(
        graph.groupBy("edge")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("pos", F.struct("doc_id", "pos")).alias("source_pos"),
            F.max("doc_id").alias("last_id"),
        )
        .where("last_id > source_id")
        .drop("last_id"),
        "repeated-edges",
        free_shuffles=True,
    )
    positions = F.array_sort(F.collect_list("pos"))
    runs = F.expr(
        "arrays_zip(filter(p, (x, i) -> i = 0 or p[i - 1] < x - 1), "
        "filter(p, (x, i) -> i = size(p) - 1 or p[i + 1] > x + 1))"
    )
    spans = stored(
        graph.join(sources, "edge")
        .where("doc_id > source_id")
        .groupBy("doc_id", "source_id", (F.col("pos") - F.col("source_pos")).alias("shift"))
        .agg(positions.alias("p"))
        .select("doc_id", "source_id", "shift", F.inline(runs).alias("start", "last"))
        .select(
            "doc_id", "start", F.expr(f"last + {width}").alias("end"), "source_id",
            (F.col("start") - F.col("shift")).alias("from"),
            (F.col("last") - F.col("shift") + width).alias("to"),
        ),
        "spans",
        free_shuffles=True,
    )

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, asked in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = data.split()
                rows += [(doc_id, a["from"], a["to"], passage_digest(words, a["from"], a["to"])) for a in asked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 4, QUOTE_KINDS)],
                ["source_id", "from", "to", "digest"],
            )

    asked = (
        spans.select("source_id", "from", "to").distinct()
        .groupBy(F.col("source_id").alias("doc_id")).agg(F.collect_list(F.struct("from", "to")).alias("asked"))
    )
    # A repeated doc_id stands for several texts; any of them may be the source.
    quoted = stored(texts.join(asked, "doc_id").mapInArrow(quote, QUOTES).distinct(), "quotes", free_shuffles=True)
    paths = (
        spans.join(quoted, ["source_id", "from", "to"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "digest")).alias("spans"))
    )
    whole = copies.distinct().select("doc_id", F.lit(True).alias("copy"))
    cuts = stored(paths.join(whole, "doc_id", "full"), "cuts", free_shuffles=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, spans, copy in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words = data.split()
                total = len(words)
                if copy:
                    words = []
                elif spans:
                    # +1 where a span opens and -1 after its last word: covered where the sum is positive.
                    change = np.zeros(total + 1, np.int64)
                    for s in spans:
                        if passage_digest(words, s["start"], s["end"]) == s["digest"]:
                            change[s["start"]] += 1
                            change[s["end"]] -= 1
                    words = [words[i] for i in np.nonzero(change.cumsum()[:total] == 0)[0]]
                kept = b" ".join(words)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id, total, total - len(words), digest, kept.decode() if with_text else None))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return texts.join(cuts, "doc_id", "left").mapInArrow(keep, RESULT)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the corpus keeps once passages of 13 words or more stay in their first document only."""
    return repeated_passages(documents(spark, root), with_text=False).drop("kept_text")
