"""I-Match fingerprints: hashes of the words that tell documents apart.

Words count if their inverse document frequency lies within a band: neither
everywhere nor next to unique. One hash over all of them would change with any
edit, so each of several randomised lexicon subsets hashes the words that it
shares with the document. Subsets are nested, each half as large as the one
before, and the smallest that still meets the document is used; this suits
short and long texts alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import SPACE, bound

# Words are counted in this many hash buckets, so a lexicon is a bitmap of 128 KiB whatever the corpus.
BUCKETS = 1 << 20
SUBSETS = 32
# A word found in 8 % of the documents has an inverse document frequency of 2.5; in 0.01 %, of 9.
BAND = (2.5, 9.0)


def word_buckets(text: Column) -> Column:
    """The distinct words of a text, as bucket numbers."""
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """One row and column: the bitmap of buckets whose inverse document frequency lies within ``band``."""
    found = docs.select(F.explode(word_buckets(F.coalesce("text", F.lit("")))).alias("b"))
    counts = found.groupBy("b").agg(F.count("*").alias("n"))
    total = docs.agg(F.count("*").alias("total"))
    words = (
        counts.where(F.log(total.scalar() / F.col("n")).between(*band))
        .groupBy(F.shiftright("b", 6).cast("long").alias("id"))
        .agg(F.bit_or(F.expr("shiftleft(1L, b % 64)")).alias("bits"))
    )
    every = docs.sparkSession.range(BUCKETS // 64).join(words, "id", "left")
    entry = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(entry)).getField("bits").alias("lexicon"))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """``SUBSETS`` hashes of 8 hexadecimal digits each, joined.

    A text without words of the lexicon is judged by all its words. Null and
    empty texts have the fingerprint of no words.
    """

    def known(words: Column) -> Column:
        inside = F.filter(
            words,
            lambda b: F.getbit(F.get(lexicon, F.shiftright(b, 6)), b % 64) == 1,
        )
        return bound(inside, lambda x: F.when(F.size(x) > 0, x).otherwise(words))

    def subset(number: Column, words: Column) -> Column:
        places = F.transform(words, lambda b: F.xxhash64(number, b).bitwiseAND(F.lit((1 << 62) - 1)))
        smallest = bound(
            places,
            lambda p: bound(
                # The power of two above the lowest place bounds the smallest subset that has a word.
                F.pow(F.lit(2.0), F.length(F.bin(F.array_min(p)))),
                lambda limit: F.array_sort(F.filter(p, lambda x: x < limit)),
            ),
        )
        return F.substring(F.lpad(F.hex(F.xxhash64(smallest)), 16, "0"), 1, 8)

    numbers = F.array(*[F.lit(i) for i in range(SUBSETS)])
    words = bound(word_buckets(F.coalesce(text, F.lit(""))), known)
    return bound(words, lambda w: F.array_join(F.transform(numbers, lambda i: subset(i, w)), ""))


def with_fingerprint(df: DataFrame, lexicon: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``. Equal texts get equal fingerprints."""
    known = df.withColumn("_lexicon", lexicon.scalar())
    return known.withColumn(name, fingerprint(F.col(text), F.col("_lexicon"))).drop("_lexicon")


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets in which two fingerprints agree: 1 for equal texts, near 0 for unrelated ones."""
    same = [(F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8)).cast("int") for i in range(SUBSETS)]
    return sum(same[1:], same[0]) / F.lit(float(SUBSETS))
