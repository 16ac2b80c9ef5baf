"""Repeated lines: boilerplate lines stay only in the last document that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, text

# The characters stripped from both ends of a line, and A to Z with their lower case.
STRIPPED = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines have in common to count as the same."""
    return F.translate(F.btrim(line, F.lit(STRIPPED)), UPPER, LOWER)


def line_hash(key: Column) -> Column:
    """128 bits of a key; the leading number gives each half its own seed."""
    return F.struct(F.xxhash64(F.lit(1), key).alias("h1"), F.xxhash64(F.lit(2), key).alias("h2"))


def drop_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, dropped): which lines of a document go, as a map from line number / 64 to 64 bits.

    Only hashes travel, and each task first combines what it has of a key, so a
    line that most documents hold costs no task more than its share. Documents
    that keep every line have no row.
    """
    key = line_key(F.col("line"))
    lines = (
        docs.select("doc_id", F.posexplode(F.split(text(), "\n")).alias("pos", "line"))
        .where(F.char_length(key) >= min_chars)
        .select("doc_id", "pos", line_hash(key).alias("h"))
        .select("doc_id", "pos", "h.*")
    )
    word = F.shiftright("pos", 6)
    bits = F.bit_or(F.expr("shiftleft(1L, pos % 64)"))
    held = lines.groupBy("h1", "h2", "doc_id", word.alias("word")).agg(bits.alias("bits"))
    last = (
        held.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("last_id"))
        .where(F.col("n") >= min_docs)
    )
    return (
        held.join(last, ["h1", "h2"])
        .where("doc_id < last_id")
        .groupBy("doc_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, except in the document with the largest doc_id.

    Lines end at a line feed. They are the same if they match without white
    space at both ends and with A to Z in lower case. Lines whose key has fewer
    than ``min_chars`` characters always stay.

    Returns doc_id, n_lines, n_dropped, kept_text (the other lines joined by a
    line feed) and kept_sha256 for every row. A null or empty text is one empty
    line. Rows that repeat a doc_id count as one document. Other columns of
    ``docs`` are not read.
    """
    dropped = drop_bitmaps(docs, min_chars, min_docs)
    lines = F.split("text", "\n")
    kept = F.expr(
        "array_join(filter(split(text, '\\n'), (x, i) -> "
        "(shiftright(coalesce(dropped[shiftright(i, 6)], 0L), i % 64) & 1L) = 0), '\\n')"
    )
    return (
        docs.select("doc_id", text().alias("text"))
        .join(dropped, "doc_id", "left")
        .select(
            "doc_id",
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(
                F.expr("aggregate(map_values(dropped), 0L, (n, x) -> n + bit_count(x))"), F.lit(0).cast("long")
            ).alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
        )
        .withColumn("kept_sha256", F.sha2("kept_text", 256))
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the corpus keeps without lines that three or more documents share."""
    return without_repeated_lines(documents(spark, root)).drop("kept_text")
