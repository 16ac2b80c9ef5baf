"""Text of the DuckDB expected-result queries' shared cleaning expressions.

The expected-result queries state each job's answer independently of Spark, over
the landed tables registered as views under their own names; tests compare
every job with its expected-result query. These helpers spell the cleaning rules
once in DuckDB's dialect.
"""

from __future__ import annotations

# Unicode white space, as a regular-expression character class.
WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}\x{000C}]"

# A plain decimal number (optional sign, digits with optional point and
# digits, or point and digits, optional exponent).
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Date spellings tried in order after '/' and '\' become '-'.
DATE_FORMATS = ("%d-%m-%Y", "%Y-%m-%d", "%d%m%Y", "%Y%m%d", "%d-%b-%Y", "%d%b%Y")


def ws_trim(e: str) -> str:
    """Remove leading and trailing Unicode white space."""
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def clean_text(e: str) -> str:
    """Trimmed text, null when empty."""
    return f"nullif({ws_trim(e)}, '')"


def number_text(e: str) -> str:
    """Trimmed text without grouping commas when it is a plain decimal number, else null."""
    t = ws_trim(f"replace({e}, ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN {t} END)"


def clean_number(e: str, type_: str = "DECIMAL(20,4)") -> str:
    """A lenient number of the given type."""
    return f"TRY_CAST({number_text(e)} AS {type_})"


def whole_number(e: str) -> str:
    """A lenient whole number ('100.0' is 100, a fraction is null)."""
    d = f"TRY_CAST({number_text(e)} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def parse_date(e: str, formats=DATE_FORMATS) -> str:
    """The first of the date formats that gives a real date in 1900-2100."""
    t = f"translate({ws_trim(e)}, '/\\', '--')"
    parts = []
    for f in formats:
        d = f"CAST(try_strptime({t}, '{f}') AS DATE)"
        parts.append(f"CASE WHEN year({d}) BETWEEN 1900 AND 2100 THEN {d} END")
    return "coalesce(" + ", ".join(parts) + ")"


PRICES = ("prev_close", "open", "high", "low", "last", "close", "avg_price")


def equity_lines() -> str:
    """Clean equity_eod lines with a readable date and symbol."""
    return f"""
      SELECT * FROM (
        SELECT src_file, line_no, landed_at,
          {parse_date("trad_dt", ("%d-%m-%Y", "%Y-%m-%d", "%Y%m%d", "%d-%b-%Y"))} AS trade_date,
          nullif(upper({ws_trim("symbol")}), '') AS symbol,
          upper({ws_trim("series")}) AS series,
          {", ".join(f"{clean_number(c)} AS {c}" for c in PRICES)},
          {whole_number("traded_qty")} AS volume,
          {clean_number("turnover")} AS turnover,
          {whole_number("trades")} AS trades,
          {whole_number("deliv_qty")} AS deliverable_qty
        FROM equity_eod
      ) WHERE trade_date IS NOT NULL AND symbol IS NOT NULL"""


def daily_bars() -> str:
    """Clean, deduplicated daily bars from equity_eod."""
    return f"""
    SELECT trade_date, symbol, series, {", ".join(PRICES)}, volume, turnover, trades, deliverable_qty
    FROM (
      SELECT *, row_number() OVER (PARTITION BY trade_date, symbol, series
                                   ORDER BY landed_at DESC, line_no DESC, src_file DESC) AS rn
      FROM ({equity_lines()})
    ) WHERE rn = 1"""


SEGMENT_CASE = (
    "CASE upper({e}) WHEN 'FO' THEN 'FO' WHEN 'F&O' THEN 'FO' WHEN 'CO' THEN 'CO' "
    "WHEN 'COMMODITY' THEN 'CO' WHEN 'CD' THEN 'CD' WHEN 'CURRENCY' THEN 'CD' END"
)


def contract_bars() -> str:
    """Typed, deduplicated contract bars from contract_eod."""
    seg = SEGMENT_CASE.format(e=ws_trim("segment"))
    prices = ["prev_close", "open", "high", "low", "close", "settle_price"]
    return f"""
    SELECT trade_date, segment, symbol, instrument, expiry, strike, option_type, {", ".join(prices)},
           volume, turnover, open_interest, change_in_oi
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY trade_date, segment, symbol, instrument, expiry, strike, option_type
          ORDER BY landed_at DESC, line_no DESC, src_file DESC) AS rn
      FROM (
        SELECT src_file, line_no, landed_at, {seg} AS segment,
          TRY_CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE) AS trade_date,
          {ws_trim("symbol")} AS symbol, {ws_trim("instrument")} AS instrument,
          TRY_CAST(try_strptime(expiry, '%Y-%m-%d') AS DATE) AS expiry,
          CAST(strike AS DECIMAL(20,4)) AS strike, option_type,
          {", ".join(f"CAST({c} AS DECIMAL(20,4)) AS {c}" for c in prices)},
          contracts AS volume, CAST(turnover AS DECIMAL(20,4)) AS turnover, open_interest, change_in_oi
        FROM contract_eod
      ) WHERE segment IS NOT NULL
    ) WHERE rn = 1"""
