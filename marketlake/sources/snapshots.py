"""Captured JSON documents: validity, top-level shape and parsed variant.

Each capture is checked once for whole-text validity; valid documents become
Spark's VARIANT so that fields are read natively with
``try_variant_get`` and arrays are exploded without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import with_json
from marketlake.operators.filters import as_list, member_of
from marketlake.session import spread


def captures(snapshots: DataFrame, reports=None, as_of=None, request_keys=None) -> DataFrame:
    """Snapshots of the chosen reports and request keys, captured at or before ``as_of``, with
    (valid, top_type, n_items, v).

    All filters run before the JSON check and reach the scan, so only the
    documents that a query needs are read and checked.
    """
    rs = as_list(reports)
    df = snapshots if rs is None else snapshots.filter(F.col("report").isin(rs))
    if as_of is not None:
        df = df.filter(F.col("captured_at") <= F.lit(as_of).cast("timestamp"))
    df = df.filter(member_of("request_key", request_keys))
    return with_json(spread(df), "doc").select(
        "seq", "report", "captured_at", "request_key", "valid", "top_type", "n_items", "v"
    )


def json_document_scan(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot describing its top level; malformed documents are marked invalid."""
    return captures(snapshots).select("seq", "report", "captured_at", "request_key", "valid", "top_type", "n_items")


def valid_captures(snapshots: DataFrame, report: str, as_of=None, request_keys=None) -> DataFrame:
    """Valid captures of one report, of some request keys and captured at or before ``as_of`` when given."""
    return captures(snapshots, report, as_of, request_keys).filter("valid")


def latest_capture(df: DataFrame) -> DataFrame:
    """The single latest capture by (captured_at, seq).

    Found by one global aggregate: each task passes on its own latest capture only.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct("captured_at", "seq"))
    return df.agg(latest.alias("latest")).filter("latest is not null").select("latest.*")


def elements(df: DataFrame, path: str, *keep: str) -> DataFrame:
    """One row per element of the array at ``path`` of each capture: (ordinal, e) plus ``keep`` columns."""
    arr = F.try_variant_get("v", path, "array<variant>")
    return df.select(*keep, F.posexplode(arr).alias("ordinal", "e"))


def field(path: str, type_: str = "string", c: str = "e") -> Column:
    """A field of a variant element, null when missing or of another shape."""
    return F.try_variant_get(F.col(c), path, type_)
