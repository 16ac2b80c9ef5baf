"""Research jobs: price series that compare over time, company figures, and what happened around filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.links import DEFAULT_TRUSTED_DOMAINS
from marketlake.operators import adjustments, derivatives, events, factors, signals
from marketlake.operators import snapshots as sn
from marketlake.operators import statements as st
from marketlake.plans import sqltext
from marketlake.plans.derivatives import CONTRACT_BARS_SQL, contract_bars
from marketlake.plans.equities import DAILY_BARS_SQL, daily_bars
from marketlake.plans.filings import FINANCIAL_RESULTS_SQL, financial_results
from marketlake.plans.indices import INDEX_HISTORY_SQL, index_history
from marketlake.plans.snapshots import CORPORATE_ACTIONS_SQL, insider_trades_sql
from marketlake.session import read_table, run_dir
from marketlake.sources import equity

# The market's main index.
MAIN_INDEX = "QX50"


def adjusted_prices(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Daily bars restated for share splits and bonus issues, so that prices before and after them compare."""
    actions = sn.corporate_actions(read_table(spark, root, "snapshots"))
    return adjustments.adjusted_prices(daily_bars(spark, root, bars_table), actions)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each daily bar with the time in which it was known."""
    return equity.bar_revisions(read_table(spark, root, "equity_eod"))


def continuous_futures(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """One unbroken, back-adjusted price series per future, rolled from expiry to expiry."""
    return adjustments.continuous_futures(contract_bars(spark, root, bars_table))


def max_pain(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """The strike at which the holders of an expiry's options would be paid least, per underlying and day."""
    return derivatives.max_pain(contract_bars(spark, root, bars_table))


def financial_statements(
    spark: SparkSession, root: str, domains=DEFAULT_TRUSTED_DOMAINS, out: str | None = None
) -> DataFrame:
    """Reported figures per company, item and period, where the latest filing replaces earlier ones.

    Documents are parsed once, into ``out/figures``; ``out/statements`` and
    ``out/rejects`` (figures without a usable period, unreadable documents) are
    written from there. ``out`` must be a new folder, by default one for this run.
    """
    out = out or run_dir(spark, "financial_statements")
    found = st.reported_figures(read_table(spark, root, "filings"), read_table(spark, root, "xbrl_docs"), domains)
    found.write.parquet(f"{out}/figures")
    figures = spark.read.schema(found.schema).parquet(f"{out}/figures")
    st.statement_rejects(figures).write.parquet(f"{out}/rejects")
    result = st.statements(figures)
    result.write.parquet(f"{out}/statements")
    return spark.read.schema(result.schema).parquet(f"{out}/statements")


def results_event_study(
    spark: SparkSession, root: str, index: str = MAIN_INDEX, bars_table: str | None = None
) -> DataFrame:
    """How each share moved against an index in the five trading days after its company filed results."""
    return events.results_event_study(
        financial_results(spark, root), adjusted_prices(spark, root, bars_table), index_history(spark, root, index)
    )


def insider_trades_before_results(spark: SparkSession, root: str) -> DataFrame:
    """Insider dealing in the 30 days before a company files results, per filing.

    Disclosures come from the market-wide lists and from the captured ones.
    """
    lists = read_table(spark, root, "disclosures")
    captured = read_table(spark, root, "snapshots").select(lists.columns)
    trades = sn.insider_trades(captured.unionByName(lists))
    return events.insider_trades_before_results(trades, financial_results(spark, root))


def price_earnings_as_known(spark: SparkSession, root: str, bars_table: str | None = None) -> DataFrame:
    """Each share's price-earnings ratio on every day, from results filed before that day only."""
    figures = st.reported_figures(read_table(spark, root, "filings"), read_table(spark, root, "xbrl_docs"))
    actions = sn.corporate_actions(read_table(spark, root, "snapshots"))
    return signals.price_earnings_as_known(adjusted_prices(spark, root, bars_table), figures, actions)


def momentum_backtest(
    spark: SparkSession, root: str, index: str = MAIN_INDEX, bars_table: str | None = None
) -> DataFrame:
    """Monthly returns of a portfolio of the shares that rose most over six months, against an index."""
    return signals.momentum_backtest(adjusted_prices(spark, root, bars_table), index_history(spark, root, index))


def return_factors(
    spark: SparkSession, root: str, k: int = 5, bars_table: str | None = None, out: str | None = None
) -> DataFrame:
    """The main common movements behind daily share returns and each share's exposure to them.

    The returns are stored under ``out``, a new folder, by default one for this run.
    """
    returns = factors.daily_returns(adjusted_prices(spark, root, bars_table))
    path = f"{out or run_dir(spark, 'return_factors')}/returns"
    returns.write.parquet(path)
    return factors.return_factors(spark.read.schema(returns.schema).parquet(path), k)


# Expected-result queries (DuckDB) stating what the jobs above return.

_AMOUNT = "([0-9]+(?:[.][0-9]+)?)"


def _amount(pattern: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract(purpose, '{pattern}', {group}, 'i') AS DOUBLE)"


_BONUS = rf"BONUS\s+{_AMOUNT}\s*:\s*{_AMOUNT}"
_SPLIT = rf"FROM\s+R[SE][.]?\s*{_AMOUNT}.*?\sTO\s+R[SE][.]?\s*{_AMOUNT}"

PRICE_CHANGES_SQL = f"""
SELECT symbol, ex_date,
  CASE WHEN {_amount(_BONUS, 2)} > 0 THEN {_amount(_BONUS, 2)} / ({_amount(_BONUS, 1)} + {_amount(_BONUS, 2)}) ELSE 1 END
  * CASE WHEN contains(purpose, 'SPLIT') AND {_amount(_SPLIT, 1)} > 0 AND {_amount(_SPLIT, 2)} > 0
         THEN {_amount(_SPLIT, 2)} / {_amount(_SPLIT, 1)} ELSE 1 END AS ratio
FROM (SELECT DISTINCT upper({sqltext.ws_trim("symbol")}) AS symbol, ex_date, upper({sqltext.ws_trim("purpose")}) AS purpose
      FROM ({CORPORATE_ACTIONS_SQL}))"""

ADJUSTED_PRICES_SQL = f"""
SELECT trade_date, symbol, series, factor, CAST(open AS DOUBLE) * factor AS open, CAST(high AS DOUBLE) * factor AS high,
  CAST(low AS DOUBLE) * factor AS low, CAST(close AS DOUBLE) * factor AS close, CAST(volume AS DOUBLE) / factor AS volume
FROM (
  SELECT b.*, (SELECT coalesce(product(ratio), 1.0) FROM ({PRICE_CHANGES_SQL}) a
               WHERE a.symbol = b.symbol AND a.ex_date > b.trade_date) AS factor
  FROM ({DAILY_BARS_SQL}) b)"""

_VALUES = "prev_close, open, high, low, last, close, avg_price, volume, turnover, trades, deliverable_qty"

BAR_REVISIONS_SQL = f"""
WITH landings AS (
  SELECT trade_date, symbol, series, landed_at, struct_pack({", ".join(f"{c} := {c}" for c in _VALUES.split(", "))}) AS v
  FROM ({sqltext.equity_lines()})
  QUALIFY row_number() OVER (PARTITION BY trade_date, symbol, series, landed_at ORDER BY line_no DESC, src_file DESC) = 1
), versions AS (
  SELECT * FROM landings
  WINDOW w AS (PARTITION BY trade_date, symbol, series ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR CAST(v AS VARCHAR) <> CAST(lag(v) OVER w AS VARCHAR)
)
SELECT trade_date, symbol, series, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS known_from,
  lead(landed_at) OVER w AS known_to, {", ".join(f"v.{c}" for c in _VALUES.split(", "))}
FROM versions WINDOW w AS (PARTITION BY trade_date, symbol, series ORDER BY landed_at)"""

CONTINUOUS_FUTURES_SQL = f"""
WITH f AS (SELECT * FROM ({CONTRACT_BARS_SQL})
           WHERE starts_with(instrument, 'FUT') AND strike IS NULL AND option_type IS NULL),
front AS (
  SELECT *, lag(expiry) OVER w AS old_expiry, lag(trade_date) OVER w AS old_date, lag(settle_price) OVER w AS old_price
  FROM (SELECT * FROM f WHERE expiry >= trade_date
        QUALIFY row_number() OVER (PARTITION BY segment, symbol, instrument, trade_date ORDER BY expiry) = 1)
  WINDOW w AS (PARTITION BY segment, symbol, instrument ORDER BY trade_date)
),
rolls AS (
  SELECT front.*, coalesce(front.expiry <> old_expiry, false) AS rolled,
    CASE WHEN front.expiry <> old_expiry AND n.settle_price > 0 AND old_price > 0
         THEN CAST(n.settle_price AS DOUBLE) / CAST(old_price AS DOUBLE) ELSE 1 END AS ratio
  FROM front LEFT JOIN f n ON n.segment = front.segment AND n.symbol = front.symbol AND n.instrument = front.instrument
    AND n.trade_date = front.old_date AND n.expiry = front.expiry
)
SELECT trade_date, segment, symbol, instrument, expiry, settle_price, volume, open_interest, rolled,
  CAST(settle_price AS DOUBLE) * coalesce(product(ratio) OVER (
    PARTITION BY segment, symbol, instrument ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
    AS adjusted_settle
FROM rolls"""

MAX_PAIN_SQL = f"""
WITH o AS (SELECT * FROM ({CONTRACT_BARS_SQL}) WHERE segment = 'FO' AND option_type IN ('CE', 'PE') AND strike IS NOT NULL),
c AS (SELECT DISTINCT trade_date, symbol, expiry, strike FROM o),
p AS (
  SELECT c.trade_date, c.symbol, c.expiry, c.strike, CAST(sum(o.open_interest * CASE
      WHEN o.option_type = 'CE' THEN greatest(c.strike - o.strike, 0) ELSE greatest(o.strike - c.strike, 0) END)
    AS DECIMAL(38,4)) AS payout
  FROM c JOIN o ON o.trade_date = c.trade_date AND o.symbol = c.symbol AND o.expiry = c.expiry GROUP BY ALL
)
SELECT trade_date, symbol, expiry, strike AS max_pain_strike, payout,
  count(*) OVER (PARTITION BY trade_date, symbol, expiry) AS strikes
FROM p QUALIFY row_number() OVER (PARTITION BY trade_date, symbol, expiry ORDER BY payout, strike) = 1"""

_INDEX_CLOSES = f"""
SELECT trade_date, max(CAST(close AS DOUBLE)) AS close FROM ({INDEX_HISTORY_SQL})
WHERE index_name = '{MAIN_INDEX}' GROUP BY trade_date"""

RESULTS_EVENT_STUDY_SQL = f"""
WITH bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, series ORDER BY trade_date) AS n
  FROM ({ADJUSTED_PRICES_SQL}) WHERE close > 0
),
i AS ({_INDEX_CLOSES}),
first AS (
  SELECT doc, f.filing_date, b.symbol, b.series, min(n) AS n
  FROM ({FINANCIAL_RESULTS_SQL}) f JOIN bars b ON b.symbol = upper(trim(f.symbol)) AND b.trade_date >= f.filing_date
  GROUP BY ALL
)
SELECT doc, first.series, first.symbol, filing_date, b.trade_date AS base_date, e.trade_date AS end_date,
  e.close / b.close - 1 AS stock_return,
  CASE WHEN ib.close <> 0 THEN ie.close / ib.close - 1 END AS index_return,
  (e.close / b.close - 1) - CASE WHEN ib.close <> 0 THEN ie.close / ib.close - 1 END AS abnormal_return
FROM first
JOIN bars b ON b.symbol = first.symbol AND b.series = first.series AND b.n = first.n - 1
JOIN bars e ON e.symbol = first.symbol AND e.series = first.series AND e.n = first.n + 4
LEFT JOIN i ib ON ib.trade_date = b.trade_date
LEFT JOIN i ie ON ie.trade_date = e.trade_date"""

INSIDER_TRADES_BEFORE_RESULTS_SQL = f"""
WITH t AS (
  SELECT *, lower(side) = 'buy' AS bought, lower(side) = 'sell' AS sold
  FROM ({insider_trades_sql("(SELECT * FROM snapshots UNION ALL BY NAME SELECT * FROM disclosures)")})
)
SELECT f.doc, upper(trim(f.symbol)) AS symbol, f.filing_date, count(*) AS trades,
  CAST(coalesce(sum(quantity) FILTER (WHERE bought), 0) AS BIGINT) AS bought_qty,
  CAST(coalesce(sum(quantity) FILTER (WHERE sold), 0) AS BIGINT) AS sold_qty,
  CAST(coalesce(sum(value) FILTER (WHERE bought), 0) - coalesce(sum(value) FILTER (WHERE sold), 0) AS DECIMAL(38,4)) AS net_value
FROM ({FINANCIAL_RESULTS_SQL}) f
JOIN t ON upper(trim(t.symbol)) = upper(trim(f.symbol))
  AND t.disclosure_date >= f.filing_date - 30 AND t.disclosure_date < f.filing_date
GROUP BY ALL"""

MOMENTUM_BACKTEST_SQL = f"""
WITH b AS (SELECT * FROM ({ADJUSTED_PRICES_SQL}) WHERE series = 'EQ' AND close > 0),
d AS (SELECT max(trade_date) AS d, row_number() OVER (ORDER BY max(trade_date)) AS n FROM b GROUP BY date_trunc('month', trade_date)),
i AS ({_INDEX_CLOSES}),
c AS (
  SELECT d.d AS rebalance_date, e.d AS exit_date, b.symbol, b.close / p.close AS momentum,
    (SELECT max_by(x.close, x.trade_date) FROM b x WHERE x.symbol = b.symbol AND x.trade_date <= e.d) / b.close - 1 AS gain
  FROM d JOIN d e ON e.n = d.n + 1 JOIN d o ON o.n = d.n - 6
  JOIN b ON b.trade_date = d.d JOIN b p ON p.trade_date = o.d AND p.symbol = b.symbol
),
h AS (
  SELECT rebalance_date, exit_date, count(*) AS holdings, avg(gain) AS portfolio_return FROM (
    SELECT *, row_number() OVER (PARTITION BY rebalance_date ORDER BY momentum DESC, symbol) AS r,
      count(*) OVER (PARTITION BY rebalance_date) AS candidates FROM c)
  WHERE r <= ceil(candidates / 10.0) GROUP BY ALL
)
SELECT rebalance_date, exit_date, holdings, portfolio_return,
  CASE WHEN a.close <> 0 THEN z.close / a.close - 1 END AS index_return,
  product(1 + portfolio_return) OVER (ORDER BY rebalance_date) AS growth
FROM h LEFT JOIN i a ON a.trade_date = rebalance_date LEFT JOIN i z ON z.trade_date = exit_date"""
