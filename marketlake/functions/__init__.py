"""Column expressions that clean landed text: dates, numbers, text, segments, links, JSON."""

from marketlake.functions.cleaning import (
    clean_number,
    clean_text,
    lenient_double,
    unicode_trim,
    whole_number,
)
from marketlake.functions.dates import EXCHANGE_DATE_FORMATS, parse_date
from marketlake.functions.segments import normalize_segment
from marketlake.functions.links import link_check

__all__ = [
    "EXCHANGE_DATE_FORMATS",
    "clean_number",
    "lenient_double",
    "link_check",
    "normalize_segment",
    "parse_date",
    "unicode_trim",
    "whole_number",
]
