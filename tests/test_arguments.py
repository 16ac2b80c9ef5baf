"""Bad arguments fail before any data is read."""

from __future__ import annotations

import pytest
from marketlake.plans import archive, derivatives, equities


@pytest.mark.parametrize(
    "call",
    [
        lambda s, r: equities.most_active(s, r, by="turnover"),
        lambda s, r: equities.week52_high_low(s, r, mode="HIGH"),
        lambda s, r: equities.monthly_settlement_stats(s, r, "2024-2026"),
        lambda s, r: derivatives.derivatives_bhavcopy(s, r, segment="NSE"),
        lambda s, r: archive.report_manifest(s, r, "2024-01-01", "2024-01-02", reports=["nothing"]),
    ],
)
def test_rejected_before_reading(spark, call):
    with pytest.raises(ValueError):
        call(spark, "/nonexistent/landing")


def test_long_segment_names_are_accepted(spark, sf_small):
    fo = derivatives.derivatives_bhavcopy(spark, sf_small, segment=" f&o ").count()
    assert fo == derivatives.derivatives_bhavcopy(spark, sf_small, segment="FO").count() > 0
    assert derivatives.derivatives_bhavcopy(spark, sf_small, segment="Currency").count() == derivatives.currency_bhavcopy(spark, sf_small).count()
