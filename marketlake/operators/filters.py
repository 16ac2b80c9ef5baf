"""Argument handling shared by the selection operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_list(values: str | Iterable[str] | None) -> list[str] | None:
    """One value, a list, or None for all."""
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    return list(values)


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_range(c: Column | str, start=None, end=None) -> Column:
    """Inclusive date range; a missing bound is open."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (col <= F.lit(as_date(end)))
    return cond


def member_of(c: Column | str, values, normalize: bool = False) -> Column:
    """Column value in a list (None means all). ``normalize`` compares trimmed and upper-cased."""
    vals = as_list(values)
    col = F.col(c) if isinstance(c, str) else c
    if vals is None:
        return F.lit(True)
    if normalize:
        return F.upper(col).isin([v.strip().upper() for v in vals])
    return col.isin(vals)
