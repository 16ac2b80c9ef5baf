"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns what it
keeps in the same columns; the last returns the packed pieces. ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
costs the current stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored
from marketlake.llm.exact_copies import exact_copies
from marketlake.llm.mixing import mixed_documents
from marketlake.llm.near_copies import near_copies
from marketlake.llm.packing import pack_documents, word_tokenizer
from marketlake.llm.toxicity import fit_toxicity, toxicity_scores
from marketlake.session import read_table

# Documents that score this much or more are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on all labels, doesn't find toxic."""
    scores = toxicity_scores(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return _without(docs, scores.where(F.col("score") >= TOXIC))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return _without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles of five words are at least 80 % the same."""
    return _without(docs, near_copies(docs).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The documents, those with a null or already used doc_id under a new, negative one.

    Stages pass on their decisions by doc_id, so each row needs its own. Where
    all have one, nothing is done but counting them.
    """
    uses = docs.groupBy("doc_id").agg(F.count("*").alias("uses"))
    if uses.where("doc_id is null or uses > 1").isEmpty():
        return docs
    # Longer than any column's name, so it is new.
    row = max(docs.columns, key=len) + "_"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    firsts = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(row).alias(row))
    new = rows.select(row).join(firsts.select(row), row, "left_anti").withColumn(row + "_", F.lit(True))
    below = F.least(F.lit(0), rows.agg(F.min("doc_id")).scalar())
    own = F.when(F.col(row + "_"), below - 1 - F.col(row)).otherwise(F.col("doc_id"))
    return rows.join(new, row, "left").withColumn("doc_id", own).select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``.

    Documents with a null or repeated doc_id go through like others, under
    negative ids. Null and empty texts are copies of one another.
    """
    docs = with_own_ids(documents(spark, sf_dir))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
