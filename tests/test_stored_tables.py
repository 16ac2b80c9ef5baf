"""Derived jobs give the same answer from the stored bar tables as from the landed lines."""

from __future__ import annotations

from marketlake.plans import derivatives, equities, indices
from tests.conftest import rows_of_spark
from tests.test_plans import plan


def test_jobs_over_stored_bars(spark, sf_small, tmp_path):
    daily = str(tmp_path / "daily")
    contract = str(tmp_path / "contract")
    equities.equity_eod_load(spark, sf_small, out=daily)
    derivatives.contract_eod_load(spark, sf_small, out=contract)
    pairs = [
        (equities.top_gainers(spark, sf_small), equities.top_gainers(spark, sf_small, bars_table=f"{daily}/bars")),
        (equities.week52_high_low(spark, sf_small), equities.week52_high_low(spark, sf_small, bars_table=f"{daily}/bars")),
        (indices.advances_declines(spark, sf_small), indices.advances_declines(spark, sf_small, bars_table=f"{daily}/bars")),
        (derivatives.option_chain_index(spark, sf_small),
         derivatives.option_chain_index(spark, sf_small, bars_table=f"{contract}/bars")),
        (derivatives.market_turnover(spark, sf_small),
         derivatives.market_turnover(spark, sf_small, daily_table=f"{daily}/bars", contract_table=f"{contract}/bars")),
    ]
    for derived, stored in pairs:
        assert derived.columns == stored.columns
        assert rows_of_spark(derived) == rows_of_spark(stored)
    pruned = derivatives.currency_bhavcopy(spark, sf_small, start="2024-03-01", end="2024-03-31", bars_table=f"{contract}/bars")
    assert pruned.count() > 0
    p = plan(pruned)
    partition_filters = [line for line in p.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "segment" in partition_filters[0] and "trade_date" in partition_filters[0]
    history = equities.price_volume_history(spark, sf_small, None, "2024-02-01", "2024-02-29", bars_table=f"{daily}/bars")
    day_filters = [line for line in plan(history).splitlines() if line.startswith("PartitionFilters")]
    assert day_filters and "trade_date" in day_filters[0]
    assert "Window" not in plan(history)
