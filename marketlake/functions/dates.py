"""Exchange date text to DateType, first matching format wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.cleaning import unicode_trim

# The exchange's date spellings, in the order they are tried, after every
# '/' or '\' has become '-'. Month names match ignoring case.
EXCHANGE_DATE_FORMATS = ("d-M-yyyy", "yyyy-M-d", "ddMMyyyy", "yyyyMMdd", "d-MMM-yyyy", "dMMMyyyy")

# Day-first formats can misread eight digits (20120105 as 20-12-0105); a
# candidate only counts when its year is plausible for market data.
MIN_YEAR, MAX_YEAR = 1900, 2100


def parse_date(c: Column | str, formats: Sequence[str] = EXCHANGE_DATE_FORMATS) -> Column:
    """Parse date text: trim, turn slashes into '-', try each format in order.

    A candidate counts only if it is a real calendar date with a year in
    [1900, 2100]; the first that counts wins, none gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.translate(unicode_trim(col), "/\\", "--")
    candidates = []
    for fmt in formats:
        d = F.try_to_date(text, fmt)
        candidates.append(F.when(F.year(d).between(MIN_YEAR, MAX_YEAR), d))
    return F.coalesce(*candidates)
