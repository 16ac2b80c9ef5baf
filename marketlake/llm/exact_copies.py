"""Exact duplicates: documents whose texts are the same but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import SPACE, documents, stored, text


def normalized() -> Column:
    """The text without any white space."""
    return F.regexp_replace(text(), SPACE, "")


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents with equal normalised texts and choose the one that stays.

    Documents are grouped by a 128-bit digest of the normalised text; only
    digests, sizes and ids travel. The longest original text stays, then the
    smallest doc_id. Each copy is then compared byte by byte with the document
    that stays for it. Should a digest stand for different texts, its group is
    split by the texts' SHA-256.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row. A
    null text counts as empty; empty texts are copies of one another. Rows that
    repeat a doc_id share its decision. Other columns of ``docs`` are not read.
    """
    keyed = stored(
        docs.select(
            "doc_id",
            digest(normalized()).alias("digest"),
            F.sha2(normalized(), 256).alias("text_sha256"),
            F.char_length(text()).alias("n"),
        ),
        "digests",
    )
    found = _grouped(keyed, ["digest"])
    copies = found.where("not kept").select("doc_id", "keep_id", "digest")
    # Both sides of the comparison read the same shuffled texts.
    own = docs.select(F.col("doc_id").alias("own_id"), normalized().alias("own_text"))
    kept = docs.select(F.col("doc_id").alias("kept_id"), normalized().alias("kept_text"))
    differing = (
        copies.join(own, F.col("doc_id") == F.col("own_id"))
        .join(kept, F.col("keep_id") == F.col("kept_id"))
        .where("own_text != kept_text")
        .select("digest")
        .distinct()
    )
    if not differing.isEmpty():
        found = _grouped(keyed, ["digest", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _grouped(keyed: DataFrame, by: list[str]) -> DataFrame:
    """Each row with its group's size and the id of the document that stays."""
    groups = keyed.groupBy(*by).agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("n", (-F.col("doc_id")).alias("id"))).alias("best"),
    )
    keep = (-F.col("best.id")).alias("keep_id")
    return keyed.join(groups.select(*by, "group_size", keep), by).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus with the document that stays for its text."""
    return exact_copies(documents(spark, root))
