"""XBRL fact extraction and filing jobs on documents the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from marketlake.plans import filings
from marketlake.sources.xbrl import xml_facts

# A made-up filing: two prefixes for one local name, an entity, a leading-zero
# value, mixed content, CDATA, a comment and self-closing elements.
GOOD = b"""<?xml version="1.0" encoding="UTF-8"?>
<x:xbrl xmlns:x="http://x.test/i" xmlns:a="http://a.test" xmlns:b="http://b.test">
  <a:Revenue contextRef="D1" unitRef="INR">4457</a:Revenue>
  <b:Revenue contextRef="D2">4457</b:Revenue>
  <a:Name contextRef="D1">Harbor &amp; Co</a:Name>
  <a:Code>007</a:Code>
  <a:Note lang="en">before <a:Inner k="v">inside</a:Inner> after</a:Note>
  <a:Raw><![CDATA[not a fact]]></a:Raw>
  <a:Empty/>
  <a:Blank>   </a:Blank>
  <!-- a comment -->
  <a:Spaced>  Mixed   Case  </a:Spaced>
</x:xbrl>"""


def test_xml_facts_in_document_order():
    facts = xml_facts(GOOD)
    assert facts == [
        ("Revenue", "4457", {"contextRef": "D1", "unitRef": "INR"}),
        ("Revenue", "4457", {"contextRef": "D2"}),
        ("Name", "Harbor & Co", {"contextRef": "D1"}),
        ("Code", "007", {}),
        ("Note", "before", {"lang": "en"}),
        ("Inner", "inside", {"k": "v"}),
        ("Note", "after", {"lang": "en"}),
        ("Spaced", "Mixed   Case", {}),
    ]


@pytest.mark.parametrize(
    "doc",
    [
        b"<a>\xff\xfe</a>",
        b"<a><b>open</a>",
        b"<a>truncated",
        b'<?xml version="1.0"?><!DOCTYPE a [<!ENTITY e "x">]><a>&e;</a>',
    ],
)
def test_unreadable_documents_are_rejected(doc):
    with pytest.raises(ValueError):
        xml_facts(doc)


def filing_root(spark) -> str:
    root = tempfile.mkdtemp(prefix="filings-")
    filings_rows = [
        ("D1", "AAA", "02-May-2024", "Quarterly", "https://www.exchange.test/x/D1.xml", "A Ltd"),
        ("D2", "AAA", "2024-06-10", "Annual", "http://exchange.test/x/D2.xml", "A Ltd"),
        ("D3", "BBB", "03-Jun-2024", "quarterly", "https://cdn-exchange.test/x/D3.xml", "B Ltd"),
        ("D4", "BBB", "04-Jun-2024", "Quarterly", "https://EXCHANGE.TEST/x/D4.xml", "B Ltd"),
        ("D5", "CCC", "bad date", "Quarterly", None, "C Ltd"),
        ("D6", "CCC", "05-Jun-2024", "Quarterly", "https://exchange.test/x/D6.xml", "C Ltd"),
    ]
    spark.createDataFrame(
        filings_rows, "doc string, symbol string, filing_date string, period string, xbrl string, company_name string"
    ).coalesce(1).write.parquet(os.path.join(root, "filings.parquet"))
    docs = [("D1", bytearray(GOOD)), ("D2", bytearray(GOOD)), ("D4", bytearray(b"<a>trunc")), ("D6", bytearray(b"<a><b>x</b>y</a>"))]
    spark.createDataFrame(docs, "doc string, content binary").coalesce(1).write.parquet(os.path.join(root, "xbrl_docs.parquet"))
    return root


def test_filing_jobs(spark):
    root = filing_root(spark)
    links = {r.doc: (r.trusted, r.reason) for r in filings.trusted_link_filter(spark, root).collect()}
    assert links == {
        "D1": (True, "ok"), "D2": (False, "scheme"), "D3": (False, "host"), "D4": (True, "ok"),
        "D5": (False, "null"), "D6": (True, "ok"),
    }
    results = {r.doc for r in filings.financial_results(spark, root, period="QUARTERLY").collect()}
    assert results == {"D1", "D3", "D4", "D6"}
    out = tempfile.mkdtemp(prefix="facts-")
    facts = filings.filing_facts(spark, root, start="2024-05-01", end="2024-06-30", out=out)
    assert [(r.record, r.error_class) for r in spark.read.parquet(f"{out}/rejects").collect()] == [("D4", "xml")]
    assert sorted((r.doc, r.reason) for r in spark.read.parquet(f"{out}/untrusted").collect()) == [
        ("D2", "scheme"), ("D3", "host")]
    got = sorted((r.doc, r.ordinal, r.tag, r.value) for r in facts.collect())
    assert [g for g in got if g[0] == "D6"] == [("D6", 0, "b", "x"), ("D6", 1, "a", "y")]
    assert len([g for g in got if g[0] == "D1"]) == 8
    assert {g[0] for g in got} == {"D1", "D6"}
    assert facts.filter("doc = 'D1'").select("filing_date").first()[0] == dt.date(2024, 5, 2)
    rejected = tempfile.mkdtemp(prefix="xml-rejects-")
    assert filings.xbrl_facts(spark, root, rejects_out=f"{rejected}/r").filter("doc = 'D4'").count() == 0
    assert [(r.record, r.error_class) for r in spark.read.parquet(f"{rejected}/r").collect()] == [("D4", "xml")]
    by_tag = {(r.doc, r.tag): (r.n_facts, [f.attrs.get("contextRef") for f in r.facts])
              for r in filings.xbrl_facts_by_tag(spark, root).collect()}
    assert by_tag[("D1", "Revenue")] == (2, ["D1", "D2"])
    assert by_tag[("D1", "Note")][0] == 2
