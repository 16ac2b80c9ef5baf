"""Raw derivatives segment text to its canonical code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.cleaning import unicode_trim

# Accepted spellings (upper case) and the segment code each one means.
SEGMENT_ALIASES = {
    "FO": "FO",
    "F&O": "FO",
    "CO": "CO",
    "COMMODITY": "CO",
    "CD": "CD",
    "CURRENCY": "CD",
}


def normalize_segment(c: Column | str) -> Column:
    """FO, CO or CD from trimmed text ignoring case; anything else is null."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for kv in SEGMENT_ALIASES.items() for x in kv])
    return F.try_element_at(lookup, F.upper(unicode_trim(col)))


def segment_code(value: str) -> str:
    """Validate a segment argument before any data is read."""
    code = SEGMENT_ALIASES.get(str(value).strip().upper())
    if code is None:
        raise ValueError(f"unknown segment {value!r}; use FO, F&O, CO, COMMODITY, CD or CURRENCY")
    return code
