"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into
equal blocks. Points of the golden-ratio sequence fall into the sources'
cumulative shares, so any stretch of the schedule holds the sources in nearly
their target proportions; the n-th slot of a source takes its n-th block, from
the start again once all are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import SPACE, documents, stored, text, with_running_total

GOLDEN = 0.6180339887498949
# The most words of a block. Small sources have smaller blocks, about a thousand for what they give.
BLOCK_WORDS = 256
# Slots planned beyond the total, so that each source gets all of its own.
SPARE = 64


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's number, size and target in words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size, and the others share the rest by weight: every target is the smaller
    of its limit and a common level times its weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    )
    # With the sources that reach their limit first taken out one after another, the level rises
    # until it no longer reaches the next limit, and would fall from there on.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(rising), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    return (
        sources.withColumn("level", left / open_weight)
        .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def schedule(sources: DataFrame) -> DataFrame:
    """The mix in order: one row per slot with its source, block and the words it takes from it.

    ``sources`` has source_no, source_size, goal (whole words), length (of a
    block), blocks and slots.
    """
    total, n_sources = sources.agg(F.sum("slots"), F.count("*")).first()
    if not total:
        return sources.sparkSession.createDataFrame([], "slot long, source_no int, block long, words long")
    cells = max(4096, n_sources)
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("slots").over(earlier), F.lit(0)) / F.lit(float(total))
    shares = (
        sources.where("slots > 0")
        .withColumn("low", low)
        .withColumn("high", F.col("low") + F.col("slots") / F.lit(float(total)))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    )
    # n times the golden ratio, in two parts to keep the fraction exact for large n.
    step = 1 << 20
    point = F.pmod(
        F.floor(F.col("slot") / step) * F.lit(step * GOLDEN % 1) + F.col("slot") % step * F.lit(GOLDEN), F.lit(1.0)
    )
    slots = (
        sources.sparkSession.range(total + total // SPARE + SPARE)
        .withColumnRenamed("id", "slot")
        .withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * cells))
        .join(shares, "cell")
        .where("point >= low and point < high")
        .withColumn("one", F.lit(1).cast("long"))
    )
    start = F.col("turn") % F.col("blocks") * F.col("length")
    done = F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size") + start
    return (
        with_running_total(slots, ["source_no"], "slot", "one", "turn", F.floor(F.col("slot") / 65536))
        .where("turn < slots")
        .select(
            "slot",
            "source_no",
            (F.col("turn") % F.col("blocks")).alias("block"),
            F.least("length", F.col("source_size") - start, F.col("goal") - done).alias("words"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How many words of each document a mix of its sources takes, repeats counted.

    Returns doc_id, size (words), source_size, target (of its source) and taken
    for every row. A source's taken words sum to its target, rounded to a word;
    a document gives at most ``most`` times its size, rounded up. Null and
    empty texts have size 0 and give nothing; a null source is a source. The
    shuffle depends on doc_id alone, so reruns agree. Other columns of ``docs``
    are not read.
    """
    words = F.regexp_count(text(), F.lit(SPACE.replace("[", "[^", 1) + "+")).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.least("source_size", "goal") / 1024)))
    sources = stored(
        source_targets(sized, weights, share, most)
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("length", length.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
        .withColumn(
            "slots",
            F.when(F.col("source_size") == 0, 0).otherwise(
                F.expr("goal div source_size") * F.col("blocks")
                + F.ceil(F.expr("goal % greatest(source_size, 1)") / F.col("length"))
            ),
        ),
        "sources",
    )
    own = sized.join(sources.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source")))
    placed = with_running_total(
        own.withColumn("place", F.xxhash64("doc_id")), ["source_no"], "place", "size", "start", F.pmod("place", F.lit(1024))
    )
    placed = stored(placed.select("doc_id", "size", "source_no", "source_size", "target", "length", "start"), "stream")
    first, last = F.expr("start div length"), F.expr("(start + size - 1) div length")
    offset = F.col("block") * F.col("length")
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .select(
            "source_no",
            "start",
            "block",
            F.greatest(F.col("start") - offset, F.lit(0)).alias("from"),
            F.least(F.col("start") + F.col("size") - offset, F.col("length")).alias("to"),
        )
    )
    taken = (
        schedule(sources)
        .join(pieces, ["source_no", "block"])
        .groupBy("source_no", "start")
        .agg(F.sum(F.greatest(F.least("to", "words") - F.col("from"), F.lit(0))).alias("taken"))
        .withColumn("some", F.lit(True))
    )
    return placed.join(taken, (placed.source_no == taken.source_no) & (placed.start == taken.start) & (placed["size"] > 0), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: a row for each time that a document is taken.

    A document of which the mix takes a part has a last row with the first
    words of that part only, joined by one space. doc_id must be unique; rows
    without one are left out.
    """
    taken = mix_sources(docs, **options).where("taken > 0")
    taken = taken.select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    turns = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_taken") / F.col("_size")))
    words = F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_rest").cast("int")), " ")
    # The other columns travel as one, so that none can clash with those added here.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("_others"))
    return (
        packed.join(taken, "doc_id")
        .withColumn("_turn", F.explode(turns))
        .withColumn("_rest", F.col("_taken") - (F.col("_turn") - 1) * F.col("_size"))
        .withColumn("text", F.when(F.col("_rest") < F.col("_size"), cut).otherwise(F.col("text")))
        .select([F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of the whole corpus takes from each document."""
    return mix_sources(documents(spark, root))
