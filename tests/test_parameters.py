"""Jobs with arguments against their expected-result queries with the same selection."""

from __future__ import annotations

from marketlake.plans import derivatives, equities, filings, indices, snapshots
from tests.conftest import assert_same, duck


def some_symbols(root: str, n: int = 3) -> list[str]:
    rows = duck(root).execute(f"SELECT DISTINCT symbol FROM ({equities.DAILY_BARS_SQL}) ORDER BY symbol LIMIT {n}").fetchall()
    return [r[0] for r in rows]


def test_history_for_chosen_symbols_and_dates(spark, sf_mid):
    symbols = some_symbols(sf_mid)
    # Callers may spell symbols padded and in lower case.
    asked = [f" {s.lower()} " for s in symbols]
    df = equities.price_volume_history(spark, sf_mid, asked, "2024-03-01", "2024-05-31")
    quoted = ", ".join(f"'{s}'" for s in symbols)
    sql = f"""{equities.PRICE_VOLUME_HISTORY_SQL}
      WHERE symbol IN ({quoted}) AND trade_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'"""
    assert_same(df, sf_mid, sql)
    assert df.count() > 0


def test_most_active_within_an_index(spark, sf_mid):
    df = equities.most_active(spark, sf_mid, by="value", k=3, index="QX50")
    sql = f"""
    SELECT trade_date, rank, symbol, series, volume, turnover FROM (
      SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, symbol, series) AS INTEGER) AS rank
      FROM ({equities.DAILY_BARS_SQL}) b
      WHERE turnover IS NOT NULL AND EXISTS (
        SELECT 1 FROM index_membership m WHERE m.index_name = 'QX50' AND m.symbol = b.symbol
          AND m.valid_from <= b.trade_date AND (m.valid_to IS NULL OR b.trade_date < m.valid_to))
    ) WHERE rank <= 3"""
    assert_same(df, sf_mid, sql)
    assert df.count() > 0


def test_one_index_over_a_range(spark, sf_mid):
    df = indices.index_history(spark, sf_mid, "QX50", "2024-02-01", "2024-02-29")
    sql = f"{indices.INDEX_HISTORY_SQL} WHERE index_name = 'QX50' AND trade_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"
    assert_same(df, sf_mid, sql)
    assert indices.index_history(spark, sf_mid, "NOPE").count() == 0


def test_chain_for_one_underlying(spark, sf_mid):
    df = derivatives.option_chain_index(spark, sf_mid, ["QX50"], "2024-06-01", "2024-06-30")
    sql = f"""SELECT * FROM ({derivatives.OPTION_CHAIN_INDEX_SQL})
      WHERE symbol = 'QX50' AND trade_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"""
    assert_same(df, sf_mid, sql)
    assert derivatives.option_chain_index(spark, sf_mid, ["INVALID_TICKER_9999"]).count() == 0


def test_filings_of_a_period(spark, sf_mid):
    df = filings.financial_results(spark, sf_mid, None, "2024-01-01", "2024-06-30", "annual")
    sql = f"""SELECT * FROM ({filings.FINANCIAL_RESULTS_SQL})
      WHERE lower(period) = 'annual' AND filing_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"""
    assert_same(df, sf_mid, sql)


def test_quotes_as_of_a_time(spark, sf_mid):
    as_of = "2024-06-30 12:00:00"
    df = snapshots.market_status(spark, sf_mid, as_of=as_of)
    sql = snapshots.MARKET_STATUS_SQL.replace(
        "FROM snapshots WHERE report = 'market_status'",
        f"FROM snapshots WHERE report = 'market_status' AND captured_at <= TIMESTAMP '{as_of}'",
    )
    assert sql != snapshots.MARKET_STATUS_SQL
    assert_same(df, sf_mid, sql)


def test_quotes_and_lending_positions_for_chosen_keys(spark, sf_mid):
    keys = [r[0] for r in duck(sf_mid).execute(
        "SELECT DISTINCT request_key FROM snapshots WHERE report = 'equity_quote' ORDER BY 1 LIMIT 2").fetchall()]
    df = snapshots.equity_quote(spark, sf_mid, symbols=keys)
    quoted = ", ".join(f"'{k}'" for k in keys)
    assert_same(df, sf_mid, f"SELECT * FROM ({snapshots.EQUITY_QUOTE_SQL}) WHERE symbol IN ({quoted})")
    one = snapshots.slb_open_positions(spark, sf_mid, series="JAN24")
    assert_same(one, sf_mid, f"SELECT * FROM ({snapshots.SLB_OPEN_POSITIONS_SQL}) WHERE series = 'JAN24'")
    assert one.count() > 0
