"""Jobs over captured exchange documents (JSON snapshots), answered as of a time.

Jobs that validate documents append the rejected captures or records (source,
record, error_class, message) to ``rejects_out``, by default a table in the
run's folder, before the answer is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import snapshots as sn
from marketlake.plans import sqltext
from marketlake.session import read_table, run_dir
from marketlake.sources.common import append_new
from marketlake.sources.snapshots import json_document_scan as _json_document_scan


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The captured documents table."""
    return read_table(spark, root, "snapshots")


def _keep_rejects(spark: SparkSession, root: str, report: str, rejects_out: str | None) -> None:
    """Append the report's rejected captures (or records) to ``rejects_out`` or a table in the run's folder."""
    rejects_out = rejects_out or run_dir(spark, report) + "/rejects"
    append_new(sn.report_rejects(snapshots(spark, root), report), rejects_out)


def json_document_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every capture's validity, top-level type and size."""
    return _json_document_scan(snapshots(spark, root))


def json_typed_scan(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Market-status captures unwrapped into typed records, one per market entry."""
    _keep_rejects(spark, root, "market_status", rejects_out)
    return sn.market_status_records(snapshots(spark, root))


def market_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest known status of each market segment as of a time."""
    return sn.market_status(snapshots(spark, root), as_of)


def equity_quote(spark: SparkSession, root: str, symbols=None, as_of=None, rejects_out: str | None = None) -> DataFrame:
    """Latest quote per symbol as of a time, from the first element of the response."""
    _keep_rejects(spark, root, "equity_quote", rejects_out)
    return sn.equity_quote(snapshots(spark, root), symbols, as_of)


def all_indices(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Current value of every index as of a time."""
    return sn.all_indices(snapshots(spark, root), as_of)


def live_currency_market(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest captured price per currency contract as of a time."""
    return sn.live_currency_market(snapshots(spark, root), as_of)


def live_commodities_market(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest captured price per commodity contract as of a time, with its capture's market status."""
    return sn.live_commodities_market(snapshots(spark, root), as_of)


def asm_stocks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The long-term additional-surveillance list of the latest capture as of a time."""
    return sn.asm_stocks(snapshots(spark, root), as_of)


def gsm_stocks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The graded-surveillance list of the latest capture as of a time."""
    return sn.gsm_stocks(snapshots(spark, root), as_of)


def slb_eligible(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Securities eligible for lending in the latest capture as of a time."""
    return sn.slb_eligible(snapshots(spark, root), as_of)


def slb_series_master(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lending series available in the latest capture as of a time."""
    return sn.slb_series_master(snapshots(spark, root), as_of)


def slb_open_positions(spark: SparkSession, root: str, series: str | None = None, as_of=None) -> DataFrame:
    """Open lending positions of one series (or every series) from its latest capture."""
    return sn.slb_open_positions(snapshots(spark, root), series, as_of)


def trading_holidays(spark: SparkSession, root: str, segment: str = "CBM") -> DataFrame:
    """Holidays of one segment from the latest valid holiday calendar."""
    return sn.trading_holidays(snapshots(spark, root), segment)


def fii_dii_activity(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Institutional buy, sell and net values per date and category, numbers strictly validated."""
    _keep_rejects(spark, root, "fii_dii", rejects_out)
    return sn.fii_dii_activity(snapshots(spark, root))


def validate_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every institutional value with its number and whether it is valid."""
    return sn.validate_numbers(snapshots(spark, root))


def corporate_actions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct corporate actions with an ex-date on or after ``as_of`` (all dated ones by default)."""
    return sn.corporate_actions(snapshots(spark, root), as_of)


def insider_trades(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Distinct insider-trading disclosures in an inclusive date range."""
    return sn.insider_trades(snapshots(spark, root), start, end)


def mcx_bhavcopy(spark: SparkSession, root: str, instrument: str = "ALL", rejects_out: str | None = None) -> DataFrame:
    """Commodity-exchange end-of-day rows from accepted envelopes, optionally of one instrument."""
    _keep_rejects(spark, root, "mcx_bhavcopy", rejects_out)
    return sn.mcx_bhavcopy(snapshots(spark, root), instrument)


# Expected-result queries (DuckDB) stating what the jobs above return, with no as_of bound.


def _captures_sql(report: str, table: str = "snapshots") -> str:
    return f"SELECT * FROM {table} WHERE report = '{report}' AND json_valid(doc)"


def _elements_sql(
    report: str, path: str, keep: str = "seq, captured_at, request_key", table: str = "snapshots"
) -> str:
    """One row per element of the array at ``path`` of every valid capture: (keep..., ordinal, e)."""
    return f"""
    SELECT {keep}, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS ordinal, unnest(arr) AS e
    FROM (SELECT *, CAST(json_extract(doc, '{path}') AS JSON[]) AS arr FROM ({_captures_sql(report, table)})
          WHERE json_type(doc, '{path}') = 'ARRAY')"""


def _latest_capture_sql(report: str) -> str:
    return f"SELECT * FROM ({_captures_sql(report)}) ORDER BY captured_at DESC, seq DESC LIMIT 1"


def _whole_elements_sql(report: str, path: str) -> str:
    return f"""
    SELECT captured_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS ordinal, unnest(arr) AS e
    FROM (SELECT *, CAST(json_extract(doc, '{path}') AS JSON[]) AS arr FROM ({_latest_capture_sql(report)})
          WHERE json_type(doc, '{path}') = 'ARRAY')"""


def _s(path: str, col: str = "e") -> str:
    return f"json_extract_string({col}, '{path}')"


def _latest(sql: str, keys: str, extra: str = "") -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY captured_at DESC, seq DESC{extra}) AS rn FROM ({sql})
    ) WHERE rn = 1"""


_DOC_DATE = ("%d-%b-%Y",)

MARKET_STATUS_RECORDS_SQL = f"""
SELECT seq, captured_at, ordinal, {_s("$.market")} AS market, {_s("$.marketStatus")} AS status,
  {_s("$.lastUpdateTime")} AS last_update_time, {_s("$.index")} AS "index"
FROM ({_elements_sql("market_status", "$.marketState")})"""

JSON_TYPED_SCAN_SQL = MARKET_STATUS_RECORDS_SQL

MARKET_STATUS_SQL = f"""
SELECT market, status, last_update_time, "index", captured_at
FROM ({_latest(MARKET_STATUS_RECORDS_SQL, "market", ", ordinal DESC")})"""

ALL_INDICES_SQL = f"""
SELECT index_name, last, percent_change, captured_at FROM ({_latest(f'''
  SELECT seq, captured_at, ordinal, {_s("$.index")} AS index_name, {sqltext.clean_number(_s("$.last"))} AS last,
    {sqltext.clean_number(_s("$.percentChange"))} AS percent_change
  FROM ({_elements_sql("all_indices", "$.data")})''', "index_name", ", ordinal DESC")}) WHERE index_name IS NOT NULL"""

EQUITY_QUOTE_SQL = f"""
SELECT request_key AS symbol, captured_at,
  {sqltext.clean_number(_s("$.equityResponse[0].tradeInfo.lastPrice", "doc"))} AS last_price,
  {sqltext.whole_number(_s("$.equityResponse[0].tradeInfo.totalTradedVolume", "doc"))} AS volume,
  {sqltext.clean_number(_s("$.equityResponse[0].priceInfo.open", "doc"))} AS open,
  {sqltext.clean_number(_s("$.equityResponse[0].priceInfo.intraDayHighLow.max", "doc"))} AS high,
  {sqltext.clean_number(_s("$.equityResponse[0].priceInfo.intraDayHighLow.min", "doc"))} AS low,
  {sqltext.clean_number(_s("$.equityResponse[0].priceInfo.pChange", "doc"))} AS pct_change
FROM ({_latest(f'''SELECT * FROM ({_captures_sql("equity_quote")})
  WHERE json_type(doc, '$.equityResponse') = 'ARRAY' AND json_array_length(doc, '$.equityResponse') > 0''', "request_key")})"""


def _watch_sql(report: str, status: bool) -> str:
    extra = f", {_s('$.marketStatus', 'doc')} AS market_status" if status else ""
    recs = f"""
    SELECT seq, captured_at, ordinal, {_s("$.symbol")} AS symbol,
      {sqltext.parse_date(_s("$.expiryDate"), _DOC_DATE)} AS expiry,
      {sqltext.clean_number(_s("$.lastPrice"))} AS last_price{extra.replace("doc", "d")}
    FROM (SELECT *, doc AS d FROM ({_elements_sql(report, "$.data", "seq, captured_at, doc")}))"""
    cols = "symbol, expiry, last_price" + (", market_status" if status else "") + ", captured_at"
    return f"SELECT {cols} FROM ({_latest(recs, 'symbol, expiry', ', ordinal DESC')})"


LIVE_CURRENCY_MARKET_SQL = _watch_sql("currency_watch", False)

LIVE_COMMODITIES_MARKET_SQL = _watch_sql("commodity_watch", True)

ASM_STOCKS_SQL = f"""
SELECT captured_at, {_s("$.symbol")} AS symbol, {_s("$.companyName")} AS company_name,
  {_s("$.asmSurvIndicator")} AS indicator, {_s("$.asmTime")} AS time
FROM ({_whole_elements_sql("asm_list", "$.longterm.data")})"""

GSM_STOCKS_SQL = f"""
SELECT captured_at, {_s("$.company")} AS company, {_s("$.isin")} AS isin, {_s("$.symbol")} AS symbol,
  TRY_CAST({_s("$.stage")} AS INTEGER) AS stage
FROM ({_whole_elements_sql("gsm_list", "$")})"""

SLB_ELIGIBLE_SQL = f"""
SELECT DISTINCT {_s("$.symbol")} AS symbol, {_s("$.series")} AS series
FROM ({_whole_elements_sql("slb_eligible", "$.data")})"""

SLB_SERIES_MASTER_SQL = f"""
SELECT DISTINCT {_s("$.series")} AS series FROM ({_whole_elements_sql("slb_series", "$.data")})"""

SLB_OPEN_POSITIONS_SQL = f"""
SELECT {_s("$.symbol")} AS symbol, {_s("$.series")} AS series,
  {sqltext.whole_number(_s("$.openPositions"))} AS open_qty, captured_at
FROM ({_elements_sql("slb_positions", "$.data")}) x
WHERE (seq, captured_at) IN (
  SELECT (seq, captured_at) FROM ({_latest(_captures_sql("slb_positions"), "request_key")}))"""

TRADING_HOLIDAYS_SQL = f"""
SELECT 'CBM' AS segment, TRY_CAST({_s("$.sr_no")} AS INTEGER) AS sr_no, {_s("$.description")} AS description,
  {sqltext.parse_date(_s("$.tradingDate"), _DOC_DATE)} AS trading_date, {_s("$.weekDay")} AS week_day
FROM ({_whole_elements_sql("holidays", "$.CBM")})"""

_FII_FIELDS = (("buyValue", "buy_value"), ("sellValue", "sell_value"), ("netValue", "net_value"))


def _fii_ok(name: str) -> str:
    raw = _s(f"$.{name}")
    return f"({sqltext.number_text(raw)} IS NOT NULL OR {raw} IS NULL OR {sqltext.ws_trim(raw)} IN ('', '-'))"


FII_DII_ACTIVITY_SQL = f"""
SELECT trade_date, category, buy_value, sell_value, net_value FROM ({_latest(f'''
  SELECT seq, captured_at, ordinal, {sqltext.parse_date(_s("$.date"), _DOC_DATE)} AS trade_date,
    {_s("$.category")} AS category,
    {", ".join(f"CAST({sqltext.clean_number(_s(f'$.{n}'), 'DECIMAL(38,4)')} AS DECIMAL(20,4)) AS {o}" for n, o in _FII_FIELDS)}
  FROM ({_elements_sql("fii_dii", "$")})
  WHERE {" AND ".join(_fii_ok(n) for n, _ in _FII_FIELDS)}''', "trade_date, category", ", ordinal DESC")})"""

VALIDATE_NUMBERS_SQL = " UNION ALL ".join(
    f"""
SELECT seq, ordinal, '{n}' AS field, {_s(f"$.{n}")} AS raw,
  {sqltext.clean_number(_s(f"$.{n}"), "DECIMAL(38,4)")} AS value, {_fii_ok(n)} AS ok
FROM ({_elements_sql("fii_dii", "$")})"""
    for n, _ in _FII_FIELDS
)

CORPORATE_ACTIONS_SQL = f"""
SELECT symbol, series, company, purpose, ex_date, record_date FROM ({_latest(f'''
  SELECT seq, captured_at, ordinal, {_s("$.symbol")} AS symbol, {_s("$.series")} AS series,
    {_s("$.comp")} AS company, {sqltext.ws_trim(_s("$.subject"))} AS purpose,
    {sqltext.parse_date(_s("$.exDate"), _DOC_DATE)} AS ex_date,
    {sqltext.parse_date(_s("$.recDate"), _DOC_DATE)} AS record_date
  FROM ({_elements_sql("corporate_actions", "$")})''', "symbol, ex_date, purpose", ", ordinal DESC")})
WHERE ex_date IS NOT NULL"""

def insider_trades_sql(table: str) -> str:
    """Distinct insider-trading disclosures of the captures in ``table``."""
    return f"""
SELECT DISTINCT {sqltext.parse_date(_s("$.date"), _DOC_DATE)} AS disclosure_date, {_s("$.symbol")} AS symbol,
  {_s("$.acqName")} AS person, {_s("$.personCategory")} AS category, {_s("$.tdpTransactionType")} AS side,
  {sqltext.whole_number(_s("$.secAcq"))} AS quantity, {sqltext.clean_number(_s("$.secVal"))} AS value
FROM ({_elements_sql("insider_trades", "$.data", table=table)})"""


INSIDER_TRADES_SQL = insider_trades_sql("snapshots")

JSON_DOCUMENT_SCAN_SQL = """
SELECT seq, report, captured_at, request_key, valid,
  CASE WHEN valid THEN CASE json_type(doc) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS top_type,
  CAST(CASE WHEN valid AND json_type(doc) = 'OBJECT' THEN len(list_distinct(json_keys(doc)))
       WHEN valid AND json_type(doc) = 'ARRAY' THEN json_array_length(doc) END AS INTEGER) AS n_items
FROM (SELECT *, json_valid(doc) AS valid FROM snapshots)"""

_MCX_NUMBERS = (
    ("StrikePrice", "strike"), ("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close"),
    ("PreviousClose", "prev_close"),
)

MCX_BHAVCOPY_SQL = f"""
WITH latest AS ({_latest("SELECT * FROM snapshots WHERE report = 'mcx_bhavcopy'", "request_key")}),
ok AS (
  SELECT * FROM latest WHERE json_valid(doc) AND json_type(doc, '$.Data') = 'ARRAY'
    AND CASE json_type(doc, '$.IsSuccess')
          WHEN 'BOOLEAN' THEN json_extract_string(doc, '$.IsSuccess') = 'true'
          WHEN 'VARCHAR' THEN length(json_extract_string(doc, '$.IsSuccess')) > 0
          WHEN 'NULL' THEN false
          WHEN 'ARRAY' THEN json_array_length(doc, '$.IsSuccess') > 0
          WHEN 'OBJECT' THEN len(json_keys(doc, '$.IsSuccess')) > 0
          ELSE TRY_CAST(json_extract_string(doc, '$.IsSuccess') AS DOUBLE) <> 0 END
),
rows AS (SELECT unnest(CAST(json_extract(doc, '$.Data') AS JSON[])) AS e FROM ok)
SELECT {sqltext.parse_date(_s("$.Date"), ("%d-%m-%Y",))} AS trade_date, {_s("$.Symbol")} AS symbol,
  {_s("$.InstrumentName")} AS instrument, {sqltext.parse_date(_s("$.ExpiryDate"), _DOC_DATE)} AS expiry,
  {sqltext.clean_number(_s("$.StrikePrice"))} AS strike, {_s("$.OptionType")} AS option_type,
  {", ".join(f"{sqltext.clean_number(_s(f'$.{src}'))} AS {dst}" for src, dst in _MCX_NUMBERS[1:])},
  {sqltext.whole_number(_s("$.Volume"))} AS volume, {sqltext.clean_number(_s("$.Value"))} AS value,
  {sqltext.whole_number(_s("$.OpenInterest"))} AS open_interest
FROM rows"""
