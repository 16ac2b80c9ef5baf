"""Questions over captured exchange documents, answered as of a time.

Two patterns: a *whole-capture* list (surveillance, lending) is the single
latest valid capture at or before ``as_of``, so a symbol that left the list
is gone; a *per-record* board (market status, quotes, indices, watches) is
the latest record per key across captures, a rank-1 window per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.cleaning import clean_number, unicode_trim, whole_number
from marketlake.functions.dates import parse_date
from marketlake.operators.filters import in_range
from marketlake.sources.common import latest_per_key
from marketlake.sources.snapshots import captures, elements, field, latest_capture, valid_captures

PRICE = "decimal(20,4)"

# Dates inside captured documents are day-month-year with a month name.
DOC_DATE = ("d-MMM-yyyy",)


def newest() -> list[Column]:
    """Sort order that puts the latest capture first: captured_at, then seq."""
    return [F.desc("captured_at"), F.desc("seq")]


def _num(path: str, type_: str = PRICE):
    """A number given as a JSON number or numeric text (grouping commas dropped)."""
    text = field(path)
    return clean_number(text, 20, 4).cast(type_) if type_ == PRICE else whole_number(text)


def market_status_records(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Every marketState element of valid market_status captures, typed and renamed."""
    caps = valid_captures(snapshots, "market_status", as_of)
    return elements(caps, "$.marketState", "seq", "captured_at").select(
        "seq",
        "captured_at",
        F.col("ordinal").cast("int").alias("ordinal"),
        field("$.market").alias("market"),
        field("$.marketStatus").alias("status"),
        field("$.lastUpdateTime").alias("last_update_time"),
        field("$.index").alias("index"),
    )


def market_status(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Latest known status of each market segment."""
    recs = market_status_records(snapshots, as_of)
    return latest_per_key(recs, ["market"], newest() + [F.desc("ordinal")]).select(
        "market", "status", "last_update_time", "index", "captured_at"
    )


def equity_quote_candidates(snapshots: DataFrame, as_of=None, symbols=None) -> DataFrame:
    """Valid equity_quote captures with a flag for a non-empty equityResponse array."""
    caps = valid_captures(snapshots, "equity_quote", as_of, symbols)
    first = F.try_variant_get("v", "$.equityResponse[0]", "variant")
    size = F.size(F.try_variant_get("v", "$.equityResponse", "array<variant>"))
    return caps.withColumn("has_quote", F.coalesce(size > 0, F.lit(False))).withColumn("e", first)


def equity_quote(snapshots: DataFrame, symbols=None, as_of=None) -> DataFrame:
    """Latest quote per symbol, unwrapped from the first element of the response."""
    cands = equity_quote_candidates(snapshots, as_of, symbols).filter("has_quote")
    latest = latest_per_key(cands, ["request_key"], newest())
    return latest.select(
        F.col("request_key").alias("symbol"),
        "captured_at",
        _num("$.tradeInfo.lastPrice").alias("last_price"),
        _num("$.tradeInfo.totalTradedVolume", "bigint").alias("volume"),
        _num("$.priceInfo.open").alias("open"),
        _num("$.priceInfo.intraDayHighLow.max").alias("high"),
        _num("$.priceInfo.intraDayHighLow.min").alias("low"),
        _num("$.priceInfo.pChange").alias("pct_change"),
    )


def all_indices(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Current value of every index: its record from the latest capture holding it."""
    recs = elements(valid_captures(snapshots, "all_indices", as_of), "$.data", "seq", "captured_at").select(
        "seq",
        "captured_at",
        "ordinal",
        field("$.index").alias("index_name"),
        _num("$.last").alias("last"),
        _num("$.percentChange").alias("percent_change"),
    )
    return latest_per_key(recs.filter("index_name is not null"), ["index_name"], newest() + [F.desc("ordinal")]).select(
        "index_name", "last", "percent_change", "captured_at"
    )


def _watch(snapshots: DataFrame, report: str, as_of, with_status: bool) -> DataFrame:
    caps = valid_captures(snapshots, report, as_of)
    if with_status:
        caps = caps.withColumn("market_status", F.try_variant_get("v", "$.marketStatus", "string"))
    keep = ["seq", "captured_at"] + (["market_status"] if with_status else [])
    recs = elements(caps, "$.data", *keep).select(
        *keep,
        "ordinal",
        field("$.symbol").alias("symbol"),
        parse_date(field("$.expiryDate"), DOC_DATE).alias("expiry"),
        _num("$.lastPrice").alias("last_price"),
    )
    return latest_per_key(recs, ["symbol", "expiry"], newest() + [F.desc("ordinal")])


def live_currency_market(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Currency-derivatives watch: latest captured price per (symbol, expiry)."""
    return _watch(snapshots, "currency_watch", as_of, False).select("symbol", "expiry", "last_price", "captured_at")


def live_commodities_market(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Commodity-futures watch: latest price per contract with that capture's market status."""
    return _watch(snapshots, "commodity_watch", as_of, True).select(
        "symbol", "expiry", "last_price", "market_status", "captured_at"
    )


def _whole_capture(snapshots: DataFrame, report: str, as_of) -> DataFrame:
    return latest_capture(valid_captures(snapshots, report, as_of))


def asm_stocks(snapshots: DataFrame, as_of=None) -> DataFrame:
    """The long-term additional-surveillance list of the latest whole capture."""
    cap = _whole_capture(snapshots, "asm_list", as_of)
    return elements(cap, "$.longterm.data", "captured_at").select(
        "captured_at",
        field("$.symbol").alias("symbol"),
        field("$.companyName").alias("company_name"),
        field("$.asmSurvIndicator").alias("indicator"),
        field("$.asmTime").alias("time"),
    )


def gsm_stocks(snapshots: DataFrame, as_of=None) -> DataFrame:
    """The graded-surveillance list (integer stage) of the latest whole capture."""
    cap = _whole_capture(snapshots, "gsm_list", as_of)
    return elements(cap, "$", "captured_at").select(
        "captured_at",
        field("$.company").alias("company"),
        field("$.isin").alias("isin"),
        field("$.symbol").alias("symbol"),
        field("$.stage", "int").alias("stage"),
    )


def slb_eligible(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Securities eligible for lending in the latest whole capture."""
    cap = _whole_capture(snapshots, "slb_eligible", as_of)
    return elements(cap, "$.data").select(field("$.symbol").alias("symbol"), field("$.series").alias("series")).distinct()


def slb_series_master(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Lending series available in the latest whole capture."""
    cap = _whole_capture(snapshots, "slb_series", as_of)
    return elements(cap, "$.data").select(field("$.series").alias("series")).distinct()


def slb_open_positions(snapshots: DataFrame, series: str | None = None, as_of=None) -> DataFrame:
    """Open lending positions of one series (request key) from its latest capture.

    Without ``series``, every series is answered, each from its own latest
    capture: a rank-1 window per series over the captures.
    """
    caps = valid_captures(snapshots, "slb_positions", as_of, series)
    cap = latest_per_key(caps, ["request_key"], newest())
    return elements(cap, "$.data", "captured_at").select(
        field("$.symbol").alias("symbol"),
        field("$.series").alias("series"),
        _num("$.openPositions", "bigint").alias("open_qty"),
        "captured_at",
    )


def trading_holidays(snapshots: DataFrame, segment: str = "CBM") -> DataFrame:
    """Holidays of one segment key from the latest valid holiday calendar."""
    cap = _whole_capture(snapshots, "holidays", None)
    path = "$['" + segment.replace("'", "\\'") + "']"
    return elements(cap, path).select(
        F.lit(segment).alias("segment"),
        field("$.sr_no", "int").alias("sr_no"),
        field("$.description").alias("description"),
        parse_date(field("$.tradingDate"), DOC_DATE).alias("trading_date"),
        field("$.weekDay").alias("week_day"),
    )


# Fields validated in institutional activity records, with their output names.
FII_DII_FIELDS = (("buyValue", "buy_value"), ("sellValue", "sell_value"), ("netValue", "net_value"))


def validated_number(path: str):
    """(raw, value, ok) of a JSON number field: numbers and numeric strings pass,
    JSON null, missing, blank or '-' give null with ok, other text is not ok."""
    raw = field(path)
    value = clean_number(raw, 38, 4)
    marker = raw.isNull() | unicode_trim(raw).isin("", "-")
    ok = value.isNotNull() | marker
    return raw, value, ok


def validate_numbers(snapshots: DataFrame) -> DataFrame:
    """One row per (capture, record, field) of institutional activity values, with validity."""
    recs = elements(valid_captures(snapshots, "fii_dii"), "$", "seq")
    parts = []
    for name, _ in FII_DII_FIELDS:
        raw, value, ok = validated_number(f"$.{name}")
        parts.append(
            F.struct(F.lit(name).alias("field"), raw.alias("raw"), value.alias("value"), ok.alias("ok"))
        )
    return recs.select("seq", F.col("ordinal").cast("int").alias("ordinal"), F.explode(F.array(*parts)).alias("x")).select(
        "seq", "ordinal", "x.field", "x.raw", "x.value", "x.ok"
    )


def fii_dii_records(snapshots: DataFrame) -> DataFrame:
    """Institutional activity records with an accepted flag (all three numbers valid)."""
    recs = elements(valid_captures(snapshots, "fii_dii"), "$", "seq", "captured_at")
    cols = []
    ok_all = F.lit(True)
    for name, out in FII_DII_FIELDS:
        _, value, ok = validated_number(f"$.{name}")
        cols.append(value.cast(PRICE).alias(out))
        ok_all = ok_all & ok
    return recs.select(
        "seq",
        "captured_at",
        F.col("ordinal").cast("int").alias("ordinal"),
        parse_date(field("$.date"), DOC_DATE).alias("trade_date"),
        field("$.category").alias("category"),
        *cols,
        ok_all.alias("accepted"),
    )


def fii_dii_activity(snapshots: DataFrame) -> DataFrame:
    """Buy, sell and net values per (date, category) from the latest accepted record."""
    recs = fii_dii_records(snapshots).filter("accepted")
    return latest_per_key(recs, ["trade_date", "category"], newest() + [F.desc("ordinal")]).select(
        "trade_date", "category", "buy_value", "sell_value", "net_value"
    )


def fii_dii_rejects(snapshots: DataFrame) -> DataFrame:
    """Records refused because a value is not a number."""
    return fii_dii_records(snapshots).filter("not accepted").select(
        F.lit("snapshots").alias("source"),
        F.concat_ws(":", F.col("seq").cast("string"), F.col("ordinal").cast("string")).alias("record"),
        F.lit("validation").alias("error_class"),
        F.lit("unparseable number").alias("message"),
    )


def corporate_actions(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Distinct corporate actions with ex-date on or after ``as_of`` (all when None).

    A record repeated across captures counts once; when versions differ, the
    latest capture wins.
    """
    recs = elements(valid_captures(snapshots, "corporate_actions"), "$", "seq", "captured_at").select(
        "seq",
        "captured_at",
        "ordinal",
        field("$.symbol").alias("symbol"),
        field("$.series").alias("series"),
        field("$.comp").alias("company"),
        unicode_trim(field("$.subject")).alias("purpose"),
        parse_date(field("$.exDate"), DOC_DATE).alias("ex_date"),
        parse_date(field("$.recDate"), DOC_DATE).alias("record_date"),
    )
    recs = recs.filter(F.col("ex_date").isNotNull() & in_range("ex_date", as_of, None))
    return latest_per_key(recs, ["symbol", "ex_date", "purpose"], newest() + [F.desc("ordinal")]).select(
        "symbol", "series", "company", "purpose", "ex_date", "record_date"
    )


def insider_trades(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct insider-trading disclosures in a date range across all captures."""
    recs = elements(valid_captures(snapshots, "insider_trades"), "$.data").select(
        parse_date(field("$.date"), DOC_DATE).alias("disclosure_date"),
        field("$.symbol").alias("symbol"),
        field("$.acqName").alias("person"),
        field("$.personCategory").alias("category"),
        field("$.tdpTransactionType").alias("side"),
        whole_number(field("$.secAcq")).alias("quantity"),
        clean_number(field("$.secVal"), 20, 4).alias("value"),
    )
    return recs.filter(in_range("disclosure_date", start, end)).distinct()


def truthy(v: Column) -> Column:
    """Whether a JSON value is truthy: true, a non-zero number, a non-empty string,
    array or object. Null and a missing value are falsy."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind.startswith("OBJECT"), F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .otherwise(F.lit(False))
    )


def mcx_envelope_error() -> Column:
    """Null for an accepted envelope, else 'json' or 'validation' (falsy IsSuccess, null or missing Data)."""
    ok_flag = truthy(F.try_variant_get("v", "$.IsSuccess", "variant"))
    data = F.try_variant_get("v", "$.Data", "array<variant>")
    return (
        F.when(~F.col("valid"), "json")
        .when(~F.coalesce(ok_flag, F.lit(False)), "validation")
        .when(data.isNull(), "validation")
    )


def mcx_envelopes(snapshots: DataFrame) -> DataFrame:
    """Latest capture per requested date of the commodity-exchange bhavcopy, with an envelope outcome."""
    caps = captures(snapshots, "mcx_bhavcopy")
    latest = latest_per_key(caps, ["request_key"], newest())
    return latest.withColumn("error_class", mcx_envelope_error())


def mcx_bhavcopy(snapshots: DataFrame, instrument: str = "ALL") -> DataFrame:
    """Commodity-exchange end-of-day rows from accepted envelopes."""
    good = mcx_envelopes(snapshots).filter("error_class is null")
    rows = elements(good, "$.Data").select(
        parse_date(field("$.Date"), ("dd-MM-yyyy",)).alias("trade_date"),
        field("$.Symbol").alias("symbol"),
        field("$.InstrumentName").alias("instrument"),
        parse_date(field("$.ExpiryDate"), DOC_DATE).alias("expiry"),
        _num("$.StrikePrice").alias("strike"),
        field("$.OptionType").alias("option_type"),
        _num("$.Open").alias("open"),
        _num("$.High").alias("high"),
        _num("$.Low").alias("low"),
        _num("$.Close").alias("close"),
        _num("$.PreviousClose").alias("prev_close"),
        _num("$.Volume", "bigint").alias("volume"),
        _num("$.Value").alias("value"),
        _num("$.OpenInterest", "bigint").alias("open_interest"),
    )
    if instrument != "ALL":
        rows = rows.filter(F.col("instrument") == instrument)
    return rows


def report_rejects(snapshots: DataFrame, report: str) -> DataFrame:
    """Rejects of one report's captures: not JSON, or a valid document that breaks the report's rules.

    equity_quote: no non-empty equityResponse array; mcx_bhavcopy: the latest
    capture per requested date has a falsy IsSuccess or no Data array;
    market_status: no marketState array; fii_dii: a record with a value that is
    not a number.
    """
    caps = captures(snapshots, report)
    if report == "mcx_bhavcopy":
        classified = mcx_envelopes(snapshots)
    elif report == "equity_quote":
        size = F.size(F.try_variant_get("v", "$.equityResponse", "array<variant>"))
        classified = caps.withColumn(
            "error_class", F.when(~F.col("valid"), "json").when(~F.coalesce(size > 0, F.lit(False)), "validation")
        )
    elif report == "market_status":
        arr = F.try_variant_get("v", "$.marketState", "array<variant>")
        classified = caps.withColumn("error_class", F.when(~F.col("valid") | arr.isNull(), "json"))
    else:
        classified = caps.withColumn("error_class", F.when(~F.col("valid"), "json"))
    out = classified.filter(F.col("error_class").isNotNull()).select(
        F.lit("snapshots").alias("source"),
        F.col("seq").cast("string").alias("record"),
        "error_class",
        F.concat(F.lit(report + " capture rejected as "), F.col("error_class")).alias("message"),
    )
    return out.unionByName(fii_dii_rejects(snapshots)) if report == "fii_dii" else out
