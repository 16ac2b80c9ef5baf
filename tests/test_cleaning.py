"""Cleaning rules on hand-written spellings: dates, numbers, text, segments, links."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import clean_number, clean_text, link_check, normalize_segment, parse_date, whole_number
from marketlake.functions.cleaning import lenient_double
from marketlake.functions.segments import segment_code


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DATES = [
    ("2023-01-01", dt.date(2023, 1, 1)),
    ("01-01-2023", dt.date(2023, 1, 1)),
    ("01-Jan-2023", dt.date(2023, 1, 1)),
    ("20230101", dt.date(2023, 1, 1)),
    ("invalid", None),
    ("2023-05-15", dt.date(2023, 5, 15)),
    ("15-05-2023", dt.date(2023, 5, 15)),
    ("15-May-2023", dt.date(2023, 5, 15)),
    ("15/05/2023", dt.date(2023, 5, 15)),
    ("15\\05\\2023", dt.date(2023, 5, 15)),
    ("20120105", dt.date(2012, 1, 5)),
    ("20101112", dt.date(2010, 11, 12)),
    ("31-02-2023", None),
    ("15-MAY-2023", dt.date(2023, 5, 15)),
    ("15may2023", dt.date(2023, 5, 15)),
    ("5-3-2023", dt.date(2023, 3, 5)),
    ("15-05-23", None),
    (" 2024-03-01 ", dt.date(2024, 3, 1)),
    (None, None),
]


def test_dates_first_matching_format_wins(spark):
    got = one_column(spark, [d for d, _ in DATES], parse_date)
    assert got == [e for _, e in DATES]


NUMBERS = [
    ("1,23,456.50", decimal.Decimal("123456.5")),
    ("-", None),
    ("", None),
    (" ", None),
    ("NA", None),
    ("abc", None),
    ("1e3", decimal.Decimal("1000")),
    ("1d", None),
    ("2f", None),
    ("0x1p3", None),
    ("NaN", None),
    ("Infinity", None),
    (" 106.59 ", decimal.Decimal("106.59")),
    ("-4.5", decimal.Decimal("-4.5")),
    (".5", decimal.Decimal("0.5")),
    ("100.0", decimal.Decimal("100")),
]


def test_lenient_numbers(spark):
    got = one_column(spark, [n for n, _ in NUMBERS], lambda c: clean_number(c, 20, 4))
    assert [None if g is None else g.normalize() for g in got] == [e for _, e in NUMBERS]


def test_whole_numbers_accept_integral_decimals_only(spark):
    got = one_column(spark, ["100.0", "30,819.00", "12.5", "-", "7", "1e2"], whole_number)
    assert got == [100, 30819, None, None, 7, 100]


def test_lenient_double_has_no_suffixes(spark):
    got = one_column(spark, ["1,158.26", "1d", "0x1p3", "NaN", " 36.40 "], lenient_double)
    assert got == [1158.26, None, None, None, 36.4]


@settings(max_examples=8, deadline=None)
@given(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False))
def test_number_round_trip_with_grouping(spark, value):
    text = f"{value:,.2f}"
    got = one_column(spark, [text], lambda c: clean_number(c, 38, 4))[0]
    assert got == value


# Spark datetime patterns for the exchange's spellings of a day.
SPELLINGS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd-MMM-yyyy", "dd-MMM-yyyy", "yyyyMMdd", "dd/MM/yyyy", "ddMMMyyyy", "d-M-yyyy")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=20))
def test_date_spellings_round_trip(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    spelled = df.select("d", F.explode(F.array(*[F.date_format("d", f) for f in SPELLINGS])).alias("t"))
    upper = spelled.select("d", F.upper("t").alias("t"))
    bad = spelled.unionByName(upper).filter(~parse_date("t").eqNullSafe(F.col("d")))
    assert bad.count() == 0, bad.limit(5).collect()


def test_text_trims_every_white_space(spark):
    # Made-up names with tabs, no-break spaces and line ends at the edges.
    raw = ["\u00a0 Acme Ltd ", "\tBeta  Corp\n", "   ", "-", " - ", " Gamma\u3000", "\u00a0Delta\u00a0Co\u00a0"]
    assert one_column(spark, raw, clean_text) == ["Acme Ltd", "Beta  Corp", None, "-", "-", "Gamma", "Delta\u00a0Co"]


def test_segments(spark):
    raw = ["FO", "F&O", "fo", "FO ", "Fo", "CURRENCY", "commodity", "CD", "co", "XX", None]
    assert one_column(spark, raw, normalize_segment) == ["FO", "FO", "FO", "FO", "FO", "CD", "CO", "CD", "CO", None, None]
    with pytest.raises(ValueError):
        segment_code("NSE")
    assert segment_code(" f&o ") == "FO"


LINKS = [
    ("https://exchange.test/x.xml", "ok"),
    ("https://www.exchange.test/x.xml", "ok"),
    ("https://ARCHIVES.Exchange.Test/x.xml", "ok"),
    ("http://exchange.test/x.xml", "scheme"),
    ("ftp://exchange.test/x.xml", "scheme"),
    ("https://exchange.test.mirror.example/x.xml", "host"),
    ("https://cdn-exchange.test/x.xml", "host"),
    ("https://evil.com/exchange.test", "host"),
    ("not a url", "unparseable"),
    (None, "null"),
]


def test_trusted_links(spark):
    got = one_column(spark, [u for u, _ in LINKS], link_check)
    assert got == [r for _, r in LINKS]


def test_stream_style_hosts_with_another_domain(spark):
    urls = ["wss://stream.nseindia.com/market", "wss://nseindia.com.evil.com/stream", "wss://evil.com/stream"]
    got = one_column(spark, urls, lambda c: link_check(c, ["nseindia.com", "mcxindia.com"], scheme="wss"))
    assert got == ["ok", "host", "host"]
