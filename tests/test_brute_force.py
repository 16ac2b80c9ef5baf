"""Jobs over the test tables against plain-Python answers computed file by file."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import xml.dom
import xml.dom.minidom
import zipfile
from collections import Counter

import duckdb
import pytest

from marketlake.plans import filings
from tests.conftest import data_root


def table(root: str, name: str, sql: str = "SELECT * FROM t"):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def strict_json(text: str) -> bool:
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)
        return True
    except ValueError:
        return False


def first_file(data: bytes):
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            for info in z.infolist():
                if not info.filename.endswith("/"):
                    return z.read(info)
    except zipfile.BadZipFile:
        return None
    return None


def minidom_facts(data: bytes):
    """Facts by walking a DOM: every text node that is not CDATA, with its parent element."""
    doc = xml.dom.minidom.parseString(data)
    out = []

    def walk(node):
        for child in node.childNodes:
            if child.nodeType == xml.dom.Node.ELEMENT_NODE:
                walk(child)
            elif child.nodeType == xml.dom.Node.TEXT_NODE and child.data.strip():
                attrs = {a.name: a.value for a in child.parentNode.attributes.values()}
                out.append((child.parentNode.tagName.rsplit(":", 1)[-1], child.data.strip(), attrs))

    walk(doc.documentElement)
    return out


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_xbrl_facts_against_a_dom_walk(spark, copy):
    root = os.path.join(data_root(), copy)
    expected = {}
    for doc, content in table(root, "xbrl_docs", "SELECT doc, content FROM t"):
        data = bytes(content)
        try:
            data.decode("utf-8")
            parsed = xml.dom.minidom.parseString(data)
        except Exception:
            continue
        if parsed.doctype is not None:
            continue
        expected[doc] = minidom_facts(data)
    got = {}
    for r in filings.xbrl_facts(spark, root).orderBy("doc", "ordinal").collect():
        got.setdefault(r.doc, []).append((r.tag, r.value, dict(r.attrs)))
    assert Counter(got) == Counter(expected)
    for doc, facts in expected.items():
        assert got.get(doc, []) == facts, doc
