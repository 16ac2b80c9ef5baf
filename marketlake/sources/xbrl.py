"""XBRL filings: one fact per non-blank text node, in document order.

Each document is parsed by the standard library's expat parser inside
``mapInPandas``, one document at a time, emitting facts in bounded batches.
A fact is the trimmed, unescaped text of a text node, the local name of the
innermost open element, and that element's attributes (keys keep their
prefix). CDATA sections, comments and processing instructions are not facts
and end the text node around them. Documents that are not UTF-8, are not
well-formed or declare a DTD yield no facts and one reject row.
"""

from __future__ import annotations

import xml.parsers.expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import spread

FACT_TYPE = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

# Facts per emitted batch.
FACT_BATCH_ROWS = 8192


FIGURE_TYPE = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("context", T.StringType()),
        # Null where the document has no such context.
        T.StructField("breakdown", T.BooleanType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class _Rejected(Exception):
    pass


class Contexts(dict):
    """The contexts of one document by id: which period a figure covers, and whether of a part of the company only.

    Each is a dict with the texts of startDate, endDate and instant as far as
    it has them, and ``breakdown`` if it holds a segment or scenario. The first
    context of an id counts.
    """

    def __init__(self):
        self.open = None
        self.depth = 0

    def enter(self, tag: str, attrs: dict, depth: int) -> None:
        if tag == "context" and self.open is None:
            self.open, self.depth = {}, depth
            self.setdefault(attrs.get("id"), self.open)
        elif tag in ("segment", "scenario") and self.open is not None:
            self.open["breakdown"] = True

    def text(self, tag: str, value: str) -> None:
        if self.open is not None and tag in ("startDate", "endDate", "instant"):
            self.open.setdefault(tag, value)

    def leave(self, depth: int) -> None:
        if self.open is not None and depth == self.depth:
            self.open = None


def xml_facts(data: bytes, contexts: Contexts | None = None) -> list[tuple[str, str, dict]]:
    """(tag, value, attrs) of every non-blank text node of one document.

    Fills ``contexts``, when given, from the same pass. Raises ValueError for
    input that is not UTF-8, not well-formed, or has a DTD.
    """
    try:
        data.decode("utf-8")
    except UnicodeDecodeError as e:
        raise ValueError(f"not UTF-8: {e.reason} at byte {e.start}") from None
    facts: list[tuple[str, str, dict]] = []
    stack: list[tuple[str, dict]] = []
    text: list[str] = []
    in_cdata = [False]

    def flush():
        if text:
            value = "".join(text).strip()
            text.clear()
            if value and stack:
                tag, attrs = stack[-1]
                facts.append((tag, value, attrs))
                if contexts is not None:
                    contexts.text(tag, value)

    def start(name, attrs):
        flush()
        stack.append((name.rsplit(":", 1)[-1], dict(attrs)))
        if contexts is not None:
            contexts.enter(*stack[-1], len(stack))

    def end(name):
        flush()
        if contexts is not None:
            contexts.leave(len(stack))
        stack.pop()

    def chars(s):
        if not in_cdata[0]:
            text.append(s)

    def cdata_start():
        flush()
        in_cdata[0] = True

    def cdata_end():
        in_cdata[0] = False

    def boundary(*_):
        flush()

    def doctype(*_):
        raise _Rejected("document type declaration")

    p = xml.parsers.expat.ParserCreate(encoding="UTF-8")
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.StartCdataSectionHandler = cdata_start
    p.EndCdataSectionHandler = cdata_end
    p.CommentHandler = boundary
    p.ProcessingInstructionHandler = boundary
    p.StartDoctypeDeclHandler = doctype
    p.EntityDeclHandler = doctype
    try:
        p.Parse(data, True)
    except _Rejected as e:
        raise ValueError(str(e)) from None
    except xml.parsers.expat.ExpatError as e:
        raise ValueError(f"not well-formed: {xml.parsers.expat.ErrorString(e.code)} at line {e.lineno}") from None
    return facts


def _facts_of(batches):
    cols = {k: [] for k in ("doc", "ordinal", "tag", "value", "attrs", "error")}

    def add(doc, ordinal, tag, value, attrs, error):
        cols["doc"].append(doc)
        cols["ordinal"].append(ordinal)
        cols["tag"].append(tag)
        cols["value"].append(value)
        cols["attrs"].append(attrs)
        cols["error"].append(error)

    def flush():
        frame = pd.DataFrame(cols)
        for v in cols.values():
            v.clear()
        return frame

    for batch in batches:
        for doc, content in zip(batch["doc"], batch["content"]):
            try:
                facts = xml_facts(bytes(content))
            except ValueError as e:
                add(doc, None, None, None, None, str(e))
                continue
            for i, (tag, value, attrs) in enumerate(facts):
                add(doc, i, tag, value, attrs, None)
                if len(cols["doc"]) >= FACT_BATCH_ROWS:
                    yield flush()
        if cols["doc"]:
            yield flush()


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Facts and rejects of XBRL documents (doc, content): rejects carry ``error`` and nothing else."""
    return spread(docs.select("doc", "content").filter(F.col("content").isNotNull())).mapInPandas(_facts_of, FACT_TYPE)


def _figures_of(batches):
    names = FIGURE_TYPE.fieldNames()

    def frame(rows):
        return pd.DataFrame({n: pd.Series([r[i] for r in rows], dtype=object) for i, n in enumerate(names)})

    for batch in batches:
        rows = []
        for doc, content in zip(batch["doc"], batch["content"]):
            contexts = Contexts()
            try:
                facts = xml_facts(bytes(content), contexts)
            except ValueError as e:
                rows.append((doc, *[None] * (len(names) - 2), str(e)))
                continue
            for i, (tag, value, attrs) in enumerate(facts):
                if "contextRef" not in attrs or "unitRef" not in attrs:
                    continue
                ref = attrs["contextRef"]
                c = contexts.get(ref)
                about = (None,) * 3 if c is None else (
                    "breakdown" in c, c.get("startDate"), c.get("endDate") or c.get("instant")
                )
                rows.append((doc, i, tag, value, attrs["unitRef"], ref, *about, None))
                if len(rows) >= FACT_BATCH_ROWS:
                    yield frame(rows)
                    rows = []
        if rows:
            yield frame(rows)


def parsed_figures(docs: DataFrame) -> DataFrame:
    """Facts with a unit and a context, each with its context's period as text.

    Ordinals are those of ``xbrl_facts``. An unreadable document gives one row
    that carries ``error`` and nothing else.
    """
    return spread(docs.select("doc", "content").filter(F.col("content").isNotNull())).mapInPandas(
        _figures_of, FIGURE_TYPE
    )


def xbrl_facts(docs: DataFrame) -> DataFrame:
    """One row per fact: doc, ordinal (from 0 per document), tag, value, attrs."""
    return read_facts(parsed_documents(docs))


def read_facts(parsed: DataFrame) -> DataFrame:
    """The facts of ``parsed_documents``."""
    return parsed.filter("error is null").drop("error")


def xbrl_rejects(docs: DataFrame) -> DataFrame:
    """Documents that yield no facts because they are not readable XML."""
    return unreadable(parsed_documents(docs))


def unreadable(parsed: DataFrame) -> DataFrame:
    """The rejects of ``parsed_documents`` as reject records."""
    return parsed.filter("error is not null").select(
        F.lit("xbrl_docs").alias("source"),
        F.col("doc").alias("record"),
        F.lit("xml").alias("error_class"),
        F.col("error").alias("message"),
    )


def facts_by_tag(facts: DataFrame) -> DataFrame:
    """One row per (doc, tag): the tag's (value, attrs) in document order, duplicates kept.

    A group is bounded by one document. Maps cannot be ordered, so the list is
    sorted with a comparator on the ordinal.
    """
    grouped = facts.groupBy("doc", "tag").agg(
        F.collect_list(F.struct("ordinal", "value", "attrs")).alias("_f")
    )
    ordered = F.array_sort(
        "_f", lambda a, b: F.when(a["ordinal"] < b["ordinal"], -1).when(a["ordinal"] > b["ordinal"], 1).otherwise(0)
    )
    facts_col = F.transform(ordered, lambda s: F.struct(s["value"].alias("value"), s["attrs"].alias("attrs")))
    return grouped.select("doc", "tag", F.size("_f").alias("n_facts"), facts_col.alias("facts"))
