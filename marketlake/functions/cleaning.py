"""Native column expressions for landed text fields.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, line ends, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Hex floats, NaN, Infinity and type
# suffixes such as 1d or 2f are not numbers here.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Trim Unicode white space; an empty result is null. A lone '-' is kept."""
    t = unicode_trim(c)
    return F.when(t != "", t)


def _number_text(c: Column | str) -> Column:
    """Text with grouping commas removed and edges trimmed, or null if it is not a plain number."""
    t = unicode_trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(t.rlike(PLAIN_NUMBER), t)


def clean_number(c: Column | str, precision: int = 38, scale: int = 4) -> Column:
    """Lenient decimal: blank, '-', 'NA' and any other non-number become null.

    The cast goes through decimal, so '100.0' and '1e3' are exact and an
    overflow yields null rather than an error.
    """
    return _number_text(c).try_cast(f"decimal({precision},{scale})")


def is_whole(c: Column | str) -> Column:
    """Whether a lenient number is integral, judged on its text's own decimals, so '100.00001' isn't."""
    text = _number_text(c)
    fine, wide = text.try_cast("decimal(38,18)"), text.try_cast("decimal(38,4)")
    return F.coalesce(fine == F.floor(fine), wide == F.floor(wide))


def whole_number(c: Column | str) -> Column:
    """Lenient count: a clean number that is integral ('100.0' is 100); a fraction is null."""
    d = _number_text(c).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def lenient_double(c: Column | str) -> Column:
    """Lenient double for positional price-volume files; no scaling."""
    return _number_text(c).try_cast("double")
