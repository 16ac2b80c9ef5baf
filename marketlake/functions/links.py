"""Screen links by scheme and trusted host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TRUSTED_DOMAINS = ("exchange.test",)


def link_check(c: Column | str, domains: Sequence[str] = DEFAULT_TRUSTED_DOMAINS, scheme: str = "https") -> Column:
    """Reason a link fails, or 'ok': 'null', 'unparseable', 'scheme', 'host', checked in that order.

    The host is compared in lower case; it must equal a trusted domain or end
    with '.' plus one, so look-alikes such as 'cdn-exchange.test' fail.
    """
    col = F.col(c) if isinstance(c, str) else c
    host = F.lower(F.try_parse_url(col, F.lit("HOST")))
    proto = F.lower(F.try_parse_url(col, F.lit("PROTOCOL")))
    trusted = F.lit(False)
    for d in domains:
        d = d.lower()
        trusted = trusted | (host == d) | host.endswith("." + d)
    return (
        F.when(col.isNull(), "null")
        .when(proto.isNull() | host.isNull() | (host == ""), "unparseable")
        .when(proto != scheme, "scheme")
        .when(~F.coalesce(trusted, F.lit(False)), "host")
        .otherwise("ok")
    )
