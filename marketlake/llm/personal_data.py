"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, Luhn digits, lengths) give
the base spans. Each pattern takes the longest match and gives up on it if the
check fails, so a card number beside another number, or a phone number before
one, is lost. Looser generators propose everything that looks similar, parts of
failed matches included. Proposals that pass their kind's pattern and check on
their own are added, and boosted trees, fitted to tell base spans from other
proposals by format and context, add those that look just like personal data.

Every search passes over a text once, whatever it holds: a run of characters is
tried from its start only, and never again from its middle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import documents, stored, text

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# What may stand before the at sign, and what must follow it.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
# Card numbers are written in one piece, in fours, or as 4, 6 and 4 or 5 digits.
CARD_FORM = re.compile(r"[0-9]{14,19}|([0-9]{4}[\x20-]){3}[0-9]{2,4}([\x20-][0-9]{1,3})?|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
STRICT = (EMAIL, IP, CARD, PHONE)
# Anything with an at sign, and any run of digits with the signs used to group them.
LOOSE = re.compile(r"[^\s@]{1,64}+@[^\s@]{1,255}|[+(]?[0-9][0-9().\x20-]{5,30}[0-9]")
# Words that announce personal data.
CONTEXT = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|ip|host|server|address|card|visa|pay|tel|phone|call|mobile|fax)\b")
NOT_DIGITS = re.compile(r"[^0-9]")
DIGITS = re.compile(r"[0-9]+")
# Fewest and most digits of card and phone numbers.
CARD_DIGITS, PHONE_DIGITS = (14, 19), (10, 15)
# Steps in which scores are counted.
STEPS = 1000

SPAN = "struct<kind: int, start: int, end: int>"
FOUND = f"row long, doc_id long, base array<{SPAN}>, loose array<struct<kind: int, start: int, end: int, base: int, passes: int, x: array<double>>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: int, found: str) -> bool:
    """Whether a match of a kind's pattern passes the kind's check."""
    if kind == 0:
        return True
    if kind == 1:
        numbers = [x.lstrip("0") for x in found.split(".")]
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in numbers)
    digits = NOT_DIGITS.sub("", found)
    least, most = CARD_DIGITS if kind == 2 else PHONE_DIGITS
    return least <= len(digits) <= most and (kind == 3 or luhn(digits))


def addresses(t: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every match of EMAIL, found leftwards and rightwards from each at sign."""
    free, at = 0, t.find("@")
    while at >= 0:
        start = at
        while start > free and t[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(t, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = t.find("@", at + 1)


def base_spans(t: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every strict match that passes its check, in order."""
    patterns = [(1, IP), (2, CARD)]
    if "+" in t:
        patterns.append((3, PHONE))
    numbers = [(m.start(), k, m.end()) for k, p in patterns for m in p.finditer(t) if valid(k, m.group())]
    return sorted(numbers + [(start, 0, end) for start, end in addresses(t)])


def parts(t: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of runs of whole digit groups in longer matches that pass as a card or phone number.

    A card number may start at any group, a phone number only at its plus sign.
    """
    for kind, pattern, (least, most) in ((2, CARD, CARD_DIGITS), (3, PHONE, PHONE_DIGITS)):
        if kind == 3 and "+" not in t:
            continue
        for m in pattern.finditer(t):
            if m.end() - m.start() <= least or valid(kind, m.group()):
                continue
            groups = [g.span() for g in DIGITS.finditer(t, m.start(), m.end())]
            for i, (start, _) in enumerate(groups if kind == 2 else groups[:1]):
                digits = 0
                for first, end in groups[i:]:
                    digits += end - first
                    if digits > most:
                        break
                    begin = start if kind == 2 else m.start()
                    if digits >= least and end - begin < m.end() - m.start() and valid(kind, t[begin:end]):
                        yield begin, kind, end


def proposals(t: str, base: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int, list[float]]]:
    """(kind, start, end, whether a base span, whether it passes, features) of base spans and of similar text elsewhere.

    Text passes if all of it matches its kind's pattern and the match passes the
    kind's check; card numbers, which random digits often resemble, must also be
    written like one.
    """
    spans = {(start, kind, end): 1 for start, kind, end in base}
    loose = list(parts(t))
    for m in LOOSE.finditer(t):
        found = m.group()
        digits = len(NOT_DIGITS.sub("", found))
        kind = 0 if "@" in found else 1 if found.count(".") == 3 and digits <= 12 else 2 if digits >= 13 else 3
        loose.append((m.start(), kind, m.end()))
    ends, i = 0, 0
    for start, kind, end in sorted(loose):
        # Base spans may nest, so the furthest end so far counts.
        while i < len(base) and base[i][0] <= start:
            ends = max(ends, base[i][2])
            i += 1
        if ends <= start and (i == len(base) or base[i][0] >= end):
            spans[start, kind, end] = 0
    for (start, kind, end), known in spans.items():
        found = t[start:end]
        groups = [len(g) for g in DIGITS.findall(found)] or [0]
        before, after = t[max(0, start - 30) : start], t[end : end + 15]
        form = CARD_FORM if kind == 2 else STRICT[kind]
        passes = int(known or bool(form.fullmatch(found)) and valid(kind, found))
        yield kind, start, end, known, passes, [
            float(kind),
            float(end - start),
            float(sum(groups)),
            float(len(groups)),
            float(max(groups)),
            float(groups[0]),
            float(groups[-1]),
            float(found.count(".")),
            float(found.count("-")),
            float(found.count(" ")),
            float(found.count("(")),
            float(len(set(found))),
            float(before[-1:].isalnum()),
            float(after[:1].isalnum()),
            float(kind > 1 and valid(kind, found)),
            float(len(CONTEXT.findall(before)) + len(CONTEXT.findall(after))),
        ]


def proposed_spans(docs: DataFrame) -> DataFrame:
    """The base spans and the proposals of each document's whole text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        wide = pa.struct([*span, pa.field("base", pa.int32()), pa.field("passes", pa.int32()), pa.field("x", pa.list_(pa.float64()))])
        for batch in batches:
            bases, loose = [], []
            for t in batch.column("text"):
                t = t.as_py()
                base = base_spans(t)
                bases.append([{"kind": k, "start": s, "end": e} for s, k, e in base])
                loose.append([dict(zip(("kind", "start", "end", "base", "passes", "x"), p)) for p in proposals(t, base)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(bases, pa.list_(span)), pa.array(loose, pa.list_(wide))],
                ["row", "doc_id", "base", "loose"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text().alias("text"))
    return rows.mapInArrow(search, FOUND)


def accepted(proposed: DataFrame, sample: int = 5_000) -> DataFrame:
    """The proposals, other than base spans, that count as personal data.

    The trees are fitted to about ``sample`` base spans and as many other
    proposals of each kind, all weighing the same. Then every proposal is
    scored, and a kind's threshold is the lowest score from which on at least
    95 % of all its proposals in the table are base spans. What passes is added
    whatever its score, and is all that a kind adds whose proposals are all base
    spans or all others, so that there is nothing to learn.
    """
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in proposed.groupBy("kind", "base").count().collect():
        counts[r["kind"]][r["base"]] = r["count"]
    fitted = {k: n for k, n in counts.items() if len(n) == 2}
    by_check = proposed.where("base = 0 and passes = 1").select("row", "kind", "start", "end")
    if not fitted:
        return by_check
    classes = [(F.col("kind") == k) & (F.col("base") == b) for k in fitted for b in (0, 1)]
    sizes = [fitted[k][b] for k in fitted for b in (0, 1)]
    share = F.coalesce(*[F.when(c, sample / n) for c, n in zip(classes, sizes)])
    weight = F.coalesce(*[F.when(c, max(1.0, sample / n)) for c, n in zip(classes, sizes)])
    place = F.pmod(F.xxhash64("row", "start", "end"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = stored(proposed.where(place < share).select("kind", "base", "x", weight.alias("weight")), "proposals")
    trees = GBTClassifier(labelCol="base", weightCol="weight", maxIter=10, maxDepth=4, maxBins=16, stepSize=0.3, seed=7)
    model = trees.fit(rows.withColumn("features", array_to_vector("x")))
    scored = stored(
        model.transform(proposed.where(F.col("kind").isin(*fitted)).withColumn("features", array_to_vector("x"))).select(
            "row", "kind", "start", "end", "base", F.floor(vector_to_array("probability")[1] * STEPS).alias("score")
        ),
        "scores",
    )
    steps = scored.groupBy("kind", "score").agg(F.sum("base").alias("right"), F.count("*").alias("seen")).collect()
    # Above every score where no step reaches the share.
    thresholds = dict.fromkeys(fitted, STEPS + 1)
    right, seen = dict.fromkeys(fitted, 0), dict.fromkeys(fitted, 0)
    for r in sorted(steps, key=lambda r: -r["score"]):
        k = r["kind"]
        right[k] += r["right"]
        seen[k] += r["seen"]
        if right[k] >= 0.95 * seen[k] and r["score"] >= STEPS // 2:
            thresholds[k] = r["score"]
    limit = F.coalesce(*[F.when(F.col("kind") == k, t) for k, t in thresholds.items()])
    by_score = scored.where((F.col("base") == 0) & (F.col("score") >= limit))
    return by_score.select("row", "kind", "start", "end").unionByName(by_check)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns doc_id, base and spans for every row: arrays of (start, kind, end)
    in order, with kinds numbered as in KINDS and positions in characters, the
    end exclusive. ``spans`` holds the base spans and the accepted proposals,
    which may overlap one another.
    Null and empty texts have none. Rows with a null or repeated doc_id are
    searched like others. Other columns of ``docs`` are not read.
    """
    found = stored(proposed_spans(docs), "spans")
    proposed = found.select("row", F.explode("loose").alias("p")).select("row", "p.*")
    base = F.transform("base", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    rows = found.select("row", "doc_id", base.alias("base"))
    added = accepted(proposed).groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return rows.join(added, "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans")
    )


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus: counts, a digest of the base spans, and all spans as text."""
    found = personal_data(documents(spark, root))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
