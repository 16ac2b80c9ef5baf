"""As-of answers over captured JSON documents written by the tests (all made up)."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

from marketlake.plans import quarantine, snapshots

T0 = dt.datetime(2024, 3, 1, 9, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def snapshot_root(spark, rows) -> str:
    """rows: (seq, report, minutes after T0, request_key, doc as text or object)."""
    root = tempfile.mkdtemp(prefix="snapshots-")
    data = [(s, r, at(m), k, d if isinstance(d, str) else json.dumps(d)) for s, r, m, k, d in rows]
    spark.createDataFrame(
        data, "seq bigint, report string, captured_at timestamp, request_key string, doc string"
    ).coalesce(1).write.parquet(os.path.join(root, "snapshots.parquet"))
    return root


def test_documents_and_typed_scan(spark):
    root = snapshot_root(spark, [
        (1, "market_status", 0, None, {"marketState": [{"market": "CM", "marketStatus": "Open", "x": 1}, {"market": "CD"}]}),
        (2, "market_status", 5, None, '{"marketState": [{"market": "CM", "marketStatus": "Closed"}]} junk'),
        (3, "market_status", 6, None, '{"a": 1, "a": 2}'),
        (4, "other", 7, None, "12 abc"),
        (5, "other", 8, None, " null "),
        (6, "other", 9, None, "[1, 2, 3]"),
    ])
    scan = {r.seq: (r.valid, r.top_type, r.n_items) for r in snapshots.json_document_scan(spark, root).collect()}
    assert scan == {1: (True, "object", 1), 2: (False, None, None), 3: (True, "object", 1),
                    4: (False, None, None), 5: (True, "null", None), 6: (True, "array", 3)}
    typed = sorted((r.seq, r.ordinal, r.market, r.status) for r in snapshots.json_typed_scan(spark, root).collect())
    assert typed == [(1, 0, "CM", "Open"), (1, 1, "CD", None)]


def test_latest_records_and_whole_captures(spark):
    root = snapshot_root(spark, [
        (1, "market_status", 0, None, {"marketState": [{"market": "CM", "marketStatus": "Open"}, {"market": "CD", "marketStatus": "Open"}]}),
        (2, "market_status", 10, None, {"marketState": [{"market": "CM", "marketStatus": "Closed"}]}),
        (3, "asm_list", 0, None, {"longterm": {"data": [{"symbol": "AAA"}, {"symbol": "BBB"}]}, "shortterm": {"data": [{"symbol": "ZZZ"}]}}),
        (4, "asm_list", 10, None, {"longterm": {"data": [{"symbol": "AAA", "companyName": "A Ltd"}]}}),
        (5, "asm_list", 20, None, "{truncated"),
        (6, "equity_quote", 0, "AAA", {"equityResponse": [{"tradeInfo": {"lastPrice": "1,234.5", "totalTradedVolume": 10},
                                                              "priceInfo": {"open": 1200, "intraDayHighLow": {"max": 1250, "min": 1190}, "pChange": -0.5}}]}),
        (7, "equity_quote", 10, "AAA", {"equityResponse": []}),
        (8, "equity_quote", 10, "BBB", {}),
        (9, "fii_dii", 0, None, [{"category": "FII", "date": "01-Mar-2024", "buyValue": "1,000.50", "sellValue": 900, "netValue": "-"},
                                 {"category": "DII", "date": "01-Mar-2024", "buyValue": "abc", "sellValue": 1, "netValue": 1}]),
        (10, "fii_dii", 5, None, [{"category": "FII", "date": "01-Mar-2024", "buyValue": "2000", "sellValue": "1", "netValue": "1999"}]),
    ])
    status = {r.market: r.status for r in snapshots.market_status(spark, root).collect()}
    assert status == {"CM": "Closed", "CD": "Open"}
    assert {r.market: r.status for r in snapshots.market_status(spark, root, as_of=at(5)).collect()} == {"CM": "Open", "CD": "Open"}
    asm = [(r.symbol, r.company_name) for r in snapshots.asm_stocks(spark, root).collect()]
    assert asm == [("AAA", "A Ltd")]
    assert sorted(r.symbol for r in snapshots.asm_stocks(spark, root, as_of=at(1)).collect()) == ["AAA", "BBB"]
    quote = snapshots.equity_quote(spark, root).collect()
    assert [(q.symbol, q.last_price, q.volume, q.high) for q in quote] == [("AAA", decimal.Decimal("1234.5000"), 10, decimal.Decimal("1250.0000"))]
    fii = {(r.trade_date, r.category): (r.buy_value, r.net_value) for r in snapshots.fii_dii_activity(spark, root).collect()}
    assert fii == {(dt.date(2024, 3, 1), "FII"): (decimal.Decimal("2000.0000"), decimal.Decimal("1999.0000"))}
    checks = {(r.seq, r.ordinal, r.field): (r.value, r.ok) for r in snapshots.validate_numbers(spark, root).collect()}
    assert checks[(9, 0, "buyValue")] == (decimal.Decimal("1000.5000"), True)
    assert checks[(9, 0, "netValue")] == (None, True)
    assert checks[(9, 1, "buyValue")] == (None, False)
    rejects = {(r.source, r.record): r.error_class for r in quarantine.ingest_quarantine(spark, root_with_empty_tables(spark, root)).collect()}
    assert rejects == {("snapshots", "5"): "json", ("snapshots", "7"): "validation", ("snapshots", "8"): "validation"}


def root_with_empty_tables(spark, root: str) -> str:
    spark.createDataFrame([], "path string, report string, landed_at timestamp, length bigint, content binary").write.mode(
        "overwrite").parquet(os.path.join(root, "landed_files.parquet"))
    spark.createDataFrame([], "doc string, content binary").write.mode("overwrite").parquet(os.path.join(root, "xbrl_docs.parquet"))
    return root


def test_mcx_envelopes_and_watches(spark):
    row = {"Date": "01/03/2024", "Symbol": "GOLD", "InstrumentName": "FUTCOM", "ExpiryDate": "25-Mar-2024",
           "StrikePrice": 0, "OptionType": "XX", "Open": "6,000", "Close": 6020.5, "Volume": "12", "OpenInterest": 3}
    root = snapshot_root(spark, [
        (1, "mcx_bhavcopy", 0, "2024-03-01", {"IsSuccess": True, "Data": [row]}),
        (2, "mcx_bhavcopy", 5, "2024-03-01", {"IsSuccess": True, "Data": [row, dict(row, InstrumentName="OPTFUT")]}),
        (3, "mcx_bhavcopy", 0, "2024-03-02", {"IsSuccess": False, "Data": None}),
        (4, "mcx_bhavcopy", 0, "2024-03-03", {"IsSuccess": True, "Data": []}),
        (5, "commodity_watch", 0, None, {"marketStatus": "Open", "data": [{"symbol": "GOLD", "expiryDate": "25-Mar-2024", "lastPrice": 1}]}),
        (6, "commodity_watch", 9, None, {"marketStatus": "Closed", "data": [{"symbol": "GOLD", "expiryDate": "25-Mar-2024", "lastPrice": "2"}]}),
    ])
    mcx = snapshots.mcx_bhavcopy(spark, root).collect()
    assert sorted(r.instrument for r in mcx) == ["FUTCOM", "OPTFUT"]
    assert mcx[0].trade_date == dt.date(2024, 3, 1) and mcx[0].open == decimal.Decimal("6000.0000")
    assert [r.instrument for r in snapshots.mcx_bhavcopy(spark, root, instrument="FUTCOM").collect()] == ["FUTCOM"]
    watch = [(r.symbol, r.expiry, r.last_price, r.market_status) for r in snapshots.live_commodities_market(spark, root).collect()]
    assert watch == [("GOLD", dt.date(2024, 3, 25), decimal.Decimal("2.0000"), "Closed")]


def test_rejects_are_kept_when_asked(spark):
    root = snapshot_root(spark, [
        (1, "fii_dii", 0, None, [{"category": "FII", "date": "01-Mar-2024", "buyValue": "x", "sellValue": 1, "netValue": 1}]),
        (2, "fii_dii", 1, None, "[{"),
        (3, "equity_quote", 0, "AAA", {"equityResponse": []}),
    ])
    out = tempfile.mkdtemp(prefix="rejects-")
    assert snapshots.fii_dii_activity(spark, root, rejects_out=f"{out}/r").count() == 0
    snapshots.equity_quote(spark, root, rejects_out=f"{out}/r").count()
    got = sorted((r.record, r.error_class) for r in spark.read.parquet(f"{out}/r").collect())
    assert got == [("1:0", "validation"), ("2", "json"), ("3", "validation")]
