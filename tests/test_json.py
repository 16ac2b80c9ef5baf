"""The native JSON check against Python's parser, on texts made up for the test."""

from __future__ import annotations

import json

from marketlake.functions.json import with_json

TEXTS = [
    "12", "12 abc", " 12 ", "-0", "01", "1.", ".5", "1e5", "1,2", "1],[2", '1,"w":2', "1}", "1]", "]", "", " ", "null",
    "nul", "true", "[]", "[1,]", "[1, 2]", "[[1], {}]", "{}", '{"a": 1}', '{"a": 1}{"b": 2}', '{"a": 1} x', '{"a": 1',
    '{"a": 1, "a": 2}', '{"a": {"b": 1, "b": [2]}}', '"x"', '"x', '"a" "b"', "'x'", "{a: 1}", "NaN", "Infinity", "// x\n1",
    '"tab\tinside"', '\t\r\n{"a": null}\n', "12345678901234567890123456789012345678901234567890", '"\\u00e9\\ud83d\\ude00"',
    " 12", "﻿12", "1 // x", "1 /* x */", None,
]


def expected(text):
    def refuse(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return False, None, None
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return True, kinds.get(type(value), "number"), len(value) if isinstance(value, (dict, list)) else None


def test_documents_are_valid_where_python_reads_one_value(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, doc string")
    got = {r.i: (r.valid, r.top_type, r.n_items) for r in with_json(df, "doc").drop("v").collect()}
    assert {t: got[i] for i, t in enumerate(TEXTS)} == {t: expected(t) for t in TEXTS}


def test_the_last_of_duplicate_keys_wins(spark):
    df = spark.createDataFrame([('{"a": 1, "a": 2}',)], "doc string")
    assert with_json(df, "doc").selectExpr("variant_get(v, '$.a', 'int')").first()[0] == 2
