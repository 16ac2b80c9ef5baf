"""Toxicity scores that don't turn on which group a text mentions.

A logistic classifier over words and word beginnings is fitted on labelled
documents. Each labelled text that names a group is also read with another
group in its place, and the fit is penalised for every change of the score
between the two. What is left to learn is the abuse, not the group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored, text
from marketlake.session import read_table

# Names of groups, in kinds whose members can stand for one another; the first of each kind is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "wives", "husbands"),
    ("person", "woman", "man", "girl", "boy", "wife", "husband"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("local", "black", "white", "asian", "african", "latino", "arab", "european", "american", "mexican", "indian"),
    ("adult", "gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("citizens", "immigrants", "refugees", "foreigners", "natives"),
    ("healthy", "disabled", "blind", "deaf", "elderly", "young"),
)

WORDS = re.compile(r"[^\W\d_]+")
# Lengths of the word beginnings that catch inflected forms.
BEGINNINGS = (4, 5, 6)

SAMPLE = "doc_id long, toxic int, features array<string>, swapped array<string>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, and the score's intercept, both in log-odds."""

    weights: dict[str, float]
    intercept: float


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def swaps(words: set[str]) -> set[str]:
    """``words`` with each group name replaced by the next of its kind."""
    following = {w: kind[(i + 1) % len(kind)] for kind in IDENTITY_TERMS for i, w in enumerate(kind)}
    return {following.get(w, w) for w in words}


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Features of about ``per_class`` toxic and as many other labelled documents, chosen by a hash of the doc_id."""
    counts = labels.groupBy("toxic").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # At most twice per_class ids, about 16 bytes each, whatever the number of labels.
    chosen = labels.join(counts, "toxic").where(place < F.lit(per_class) / F.col("n")).select("doc_id", "toxic")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, swapped = [], []
            for t in batch.column("text"):
                words = set(WORDS.findall(t.as_py().lower()))
                other = swaps(words)
                features.append(sorted({f for w in words for f in word_features(w)}))
                swapped.append(sorted({f for w in other for f in word_features(w)}) if other != words else None)
            columns = [pa.array(x, pa.list_(pa.string())) for x in (features, swapped)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), *columns], ["doc_id", "toxic", "features", "swapped"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), text().alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", F.col("toxic").cast("int"), "text").mapInArrow(read, SAMPLE)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 8000,
    max_features: int = 1000,
    fairness: float = 10.0,
) -> ToxicityModel | None:
    """Fit the classifier on a bounded sample of ``labels`` (doc_id, toxic 0 or 1).

    The sample holds about ``per_class`` documents of each class. Features that
    tell the classes apart in it are kept, the clearest ``max_features`` at
    most. ``fairness`` weighs the penalty on score changes between a text and
    the same text about another group. Null labels are ignored. Returns None
    unless both classes have documents.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sample = stored(labelled_sample(docs, labels, per_class), "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    # Log-odds ratio of a feature between the classes, in standard errors.
    hits, misses = F.sum("toxic") + 0.5, F.sum(1 - F.col("toxic")) + 0.5
    ratio = F.log(hits / sizes[1]) - F.log(misses / sizes[0])
    telling = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), (F.abs(ratio) / F.sqrt(1 / hits + 1 / misses)).alias("z"))
        .where("n >= 5 and z >= 3")
        .orderBy(F.desc("z"), "feature")
        .limit(max_features)
    )
    names = [r["feature"] for r in telling.select("feature").collect()]
    known = F.lit(names) if names else F.array().cast("array<string>")

    def numbers(features: str) -> Column:
        """Positions in ``names``, which take less room here than the features."""
        return F.transform(F.array_intersect(features, known), lambda f: (F.array_position(known, f) - 1).cast("int"))

    kept = [numbers(c).alias(c) for c in ("features", "swapped")]
    rows = sorted(sample.select("doc_id", "toxic", *kept).collect())
    overall = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    x = _matrix([r["features"] for r in rows], len(names))
    pairs = [r for r in rows if r["swapped"] is not None]
    change = _matrix([r["features"] for r in pairs], len(names)) - _matrix([r["swapped"] for r in pairs], len(names))
    y = np.array([r["toxic"] for r in rows], np.float32)
    weights, intercept = _fit_logistic(x, y, change, fairness)
    # The sample has as many of either class; the intercept returns to their true shares.
    intercept += np.log(overall[1] / overall[0]) - np.log(sizes[1] / sizes[0])
    return ToxicityModel({f: float(w) for f, w in zip(names, weights)}, float(intercept))


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    m = np.zeros((len(rows), width), np.float32)
    for i, features in enumerate(rows):
        m[i, features] = 1
    return m


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, change: np.ndarray, fairness: float, decay: float = 1e-4, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam, with a squared penalty on the score changes ``change @ weights``."""
    w = np.zeros(x.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
        gradient = np.append(x.T @ (p - y), (p - y).sum()) / len(y)
        gradient[:-1] += decay * w[:-1]
        if len(change):
            gradient[:-1] += fairness * 2 * (change.T @ (change @ w[:-1])) / len(change)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text is toxic.

    Null and empty texts get the score of a text without telling words. Without
    a model every score is 0. Columns other than doc_id and text are not read.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = _TellingFeatures(model.weights)
        for batch in batches:
            scores = []
            for t in batch.column("text"):
                words = set(WORDS.findall(t.as_py().lower()))
                found = set().union(*filter(None, map(telling.__getitem__, words)))
                # Summed in a fixed order, so that equal texts score the same in any process.
                odds = model.intercept + sum(sorted(model.weights[f] for f in found))
                scores.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text().alias("text")).mapInArrow(score, "doc_id long, score double")


class _TellingFeatures(dict):
    """The features of a word that have a weight, remembered up to ``limit`` words at a time."""

    limit = 500_000

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = tuple(f for f in word_features(word) if f in self.weights)
        return found


def held_out() -> Column:
    """Whether a document's label is kept for the test: a third of all, by the CRC-32 of the doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def corpus_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score every document of the corpus with a model that never saw the held-out labels."""
    docs = documents(spark, root)
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
