"""Strict JSON checks for captured documents and feed frames.

Spark's JSON parsers stop at the end of the first value and ignore what
follows, so '12 abc' would pass as 12. ``single_value`` rules that out with
native functions. They also refuse duplicate keys, which a captured document
may have, so ``with_json`` gives Python's parser the texts refused natively.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

JSON_CHECK_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("top_type", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("canonical", T.StringType()),
    ]
)


def _reject_constant(name):
    raise ValueError(name)


def _top_type(obj) -> str:
    if obj is None:
        return "null"
    if isinstance(obj, bool):
        return "boolean"
    if isinstance(obj, (int, float)):
        return "number"
    if isinstance(obj, str):
        return "string"
    if isinstance(obj, list):
        return "array"
    return "object"


def check_document(text: str | None) -> dict:
    """Validity, top-level type and size of one JSON text, and a copy in which the last of duplicate keys wins."""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (TypeError, ValueError, RecursionError):
        return {"valid": False, "top_type": None, "n_items": None, "canonical": None}
    n = len(obj) if isinstance(obj, (dict, list)) else None
    return {"valid": True, "top_type": _top_type(obj), "n_items": n, "canonical": json.dumps(obj, ensure_ascii=False)}


@pandas_udf(JSON_CHECK_TYPE)
def _json_check_udf(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([check_document(t) for t in texts], columns=JSON_CHECK_TYPE.fieldNames())


# Marked nondeterministic so the optimizer never copies the call into a pushed-down
# filter: each document is checked once.
_json_check = _json_check_udf.asNondeterministic()


def single_value(text: Column) -> Column:
    """The text as a VARIANT if the whole of it is one JSON value without duplicate keys, else null.

    The text is parsed once, as the first of two elements of an array. The second
    is its own hash, which comes second only if the text is one whole value:
    anything after that value breaks the array, ends it early or takes the place.
    """
    mark = F.xxhash64(text)
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    # Within ``transform`` the parsed pair is a variable, so both uses share one parse.
    value = F.transform(
        pair,
        lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "variant")),
    )
    return F.get(value, 0)


def with_json(df: DataFrame, text: str) -> DataFrame:
    """Add (valid, top_type, n_items, v) of the JSON documents in column ``text``.

    ``v`` is the document as a VARIANT, in which the last of duplicate keys
    wins. Only texts that aren't one value with unique keys are sent to Python.
    """
    df = df.withColumn("v", single_value(F.col(text)))
    df = df.withColumn("_chk", _json_check(F.when(F.col("v").isNull(), F.col(text))))
    native = F.col("v").isNotNull()
    start = F.substring(F.ltrim(F.col(text), F.lit(" \t\r\n")), 1, 1)
    kind = (
        F.when(start == "{", "object")
        .when(start == "[", "array")
        .when(start == '"', "string")
        .when(start.isin("t", "f"), "boolean")
        .when(start == "n", "null")
        .otherwise("number")
    )
    size = F.when(start == "{", F.size(F.try_variant_get("v", "$", "map<string,variant>"))).when(
        start == "[", F.size(F.try_variant_get("v", "$", "array<variant>"))
    )
    return df.withColumns(
        {
            "valid": native | F.col("_chk.valid"),
            "top_type": F.when(native, kind).otherwise(F.col("_chk.top_type")),
            "n_items": F.when(native, size).otherwise(F.col("_chk.n_items")),
            "v": F.coalesce("v", F.try_parse_json("_chk.canonical")),
        }
    ).drop("_chk")
