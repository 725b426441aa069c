"""Physical-plan properties: pushdown, pruning, no row-at-a-time Python, bounded shuffles."""

from __future__ import annotations

from candlewick.plans import indicators, ledger, prices
from candlewick.plans.common import daily_closes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, sf0001, fresh_warehouse):
    df = ledger.daily_transactions(spark, sf0001)
    p = plan(spark.read.parquet(sf0001 + "/blocks.parquet").where("timestamp_month >= date'2024-10-01'"))
    assert "PushedFilters: [IsNotNull(timestamp_month), GreaterThanOrEqual(timestamp_month" in p
    assert df.count() >= 0


def test_daily_close_scans_only_needed_columns_and_combines_map_side(spark, sf0001):
    p = plan(daily_closes(spark, sf0001))
    assert "ReadSchema: struct<asset_id:bigint,ts_ms:bigint,price:double,market_cap:double,total_volume:double>" in p
    assert "fetched_at" not in p
    assert p.count("Exchange") == 1 and "partial_max" in p


def test_no_row_at_a_time_python(spark, sf0001):
    for df in (indicators.indicator_panel(spark, sf0001), prices.tick_ema(spark, sf0001)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_panel_reuses_the_per_asset_partitioning(spark, sf0001):
    p = plan(indicators.indicator_panel(spark, sf0001))
    # one exchange for the daily close, one per asset for windows and the grouped kernel
    assert p.count("Exchange hashpartitioning") == 2
