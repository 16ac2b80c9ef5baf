"""Allow and block rules for URLs, each covering a host with its subdomains below a path prefix.

A host written backwards turns "this host and all below it" into a prefix, and
a prefix into an interval of sorted keys. Intervals of one host nest or are
apart, so a sweep over their sorted ends keeps the rules around the current
position on a stack, whose top is the longest one. Every URL has one key per
level of its host (com, example.com, ...); it is sorted among the ends and takes
what is on top there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.session import read_table

# (host, path prefix, verdict) of the sites that the corpus takes pages from.
CORPUS_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# From the first "://": the host, then the path up to a query or fragment.
PARTS = "://([^/?#]*)([^?#]*)"

# What lies on top of the stack; all null where no rule is open.
TOP = "struct<length: int, host_length: int, rule: string, verdict: string>"


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for text without "://"."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment, from its slash on; may be empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def backwards(host: Column) -> Column:
    """The labels of a host, the top-level domain first."""
    return F.reverse(F.split(host, r"\."))


def sorted_key(labels: Column, path: Column) -> Column:
    """Bytes that sort by host from its end, then by path. No host holds a slash, so hosts never run into paths."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("/"), path), "UTF-8")


def stack_tops(rules: DataFrame) -> DataFrame:
    """(key, top): from each key on, up to the next one, ``top`` is the longest open rule.

    Each rule opens at its key and closes after every key that starts with it;
    the byte FF sorts behind all text. The running count of open rules is the
    height of the stack, and its top is the rule opened last at that height.
    """
    once = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where("host != ''")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", sorted_key(backwards(F.col("host")), F.col("path")))
        .withColumn("rule", F.concat("host", "path"))
    )
    top = F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"), "rule", "verdict")
    opened = once.select("host", "key", F.lit(1).alias("step"), top.cast(TOP).alias("top"))
    closed = once.select(
        "host", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step"), F.lit(None).cast(TOP).alias("top")
    )
    sweep = Window.partitionBy("host").orderBy("key")
    level = Window.partitionBy("host", "height").orderBy("key")
    nothing = F.struct(*[F.lit(None)] * 4).cast(TOP)
    return (
        opened.unionByName(closed)
        .withColumn("height", F.sum("step").over(sweep))
        .select("key", F.coalesce(F.when(F.col("height") > 0, F.last("top", True).over(level)), nothing).alias("top"))
    )


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. Of equally long
    rules the one with the longer host wins; of verdicts on the same host and
    path, the last in the alphabet.

    Returns page_id, host, path, rule (host and path of the winner, else null)
    and verdict (``default`` without a rule) for every row, also for null and
    repeated ids. Null URLs and text without "://" have an empty host, which no
    rule fits. Other columns of ``pages`` are not read.

    Keys and ends are range-partitioned together, ties being split by row, so
    a host or URL that many pages share is spread over tasks. Each partition
    hands its last top on to the next ones.
    """
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parts = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    ).withColumn("labels", backwards(F.col("host")))
    levels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(deepest)))
    keys = parts.withColumn("level", F.explode(levels)).select(
        sorted_key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("key"), "row", "page_id", "host", "path"
    )
    # Ends have no row number, and nulls sort first: a rule is open for the URL that equals it.
    both = keys.unionByName(stack_tops(rules), allowMissingColumns=True)
    dealt = stored(both.repartitionByRange("key", "row").withColumn("part", F.spark_partition_id()), "url-keys")

    so_far = Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = dealt.groupBy("part").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("key"))).alias("end"))
    handed = handed.select("part", F.last("end", True).over(earlier).alias("handed"))
    return (
        dealt.withColumn("top", F.last("top", True).over(so_far))
        .where("row is not null")
        .join(handed, "part")
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(F.coalesce("top", "handed")).alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the corpus takes each page, by the rules for its sites."""
    rule = [F.struct(*map(F.lit, r)) for r in CORPUS_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rule)).alias("host", "path", "verdict"))
    return url_verdicts(read_table(spark, root, "pages"), rules)
