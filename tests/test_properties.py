"""Properties of the indicator operators over generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators.smoothing import ema_family
from candlewick.operators.windows import bollinger, sma
from candlewick.plans import indicators, prices, reports

D0 = dt.date(2023, 1, 1)
prices_strategy = st.lists(st.floats(min_value=0.01, max_value=1e6, allow_nan=False), min_size=1, max_size=60)


def frame(spark, values, asset=1):
    rows = [(asset, D0 + dt.timedelta(days=2 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "asset_id bigint, date date, price double")


def all_indicators(df):
    return ema_family(bollinger(sma(df)), spans=[9, 12, 20, 26])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=prices_strategy)
def test_rsi_in_range(spark, values):
    out = all_indicators(frame(spark, values)).collect()
    assert all(r["rsi_14"] is None or -1e-9 <= r["rsi_14"] <= 100 + 1e-9 for r in out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=prices_strategy, cut=st.integers(min_value=1, max_value=60))
def test_later_rows_do_not_change_earlier_outputs(spark, values, cut):
    cut = min(cut, len(values))
    whole = {r["date"]: r.asDict() for r in all_indicators(frame(spark, values)).collect()}
    prefix = all_indicators(frame(spark, values[:cut])).collect()
    for r in prefix:
        assert r.asDict() == whole[r["date"]]


def test_row_order_and_partitioning_do_not_matter(spark):
    values = [100 + ((i * 37) % 23) - (i % 7) for i in range(80)]
    df = frame(spark, values).unionByName(frame(spark, values[::-1], asset=2))
    a = sorted(map(tuple, all_indicators(df).collect()))
    shuffled = df.orderBy((df.price * 7919) % 13).repartition(5)
    b = sorted(map(tuple, all_indicators(shuffled).collect()))
    assert a == b


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_single_partition_exchange(spark, sf0001, fresh_warehouse):
    for df in (
        indicators.indicator_panel(spark, sf0001), reports.signal_history(spark, sf0001),
        prices.daily_top_movers(spark, sf0001), prices.dashboard_chart_window(spark, sf0001),
        reports.indicator_analysis(spark, sf0001), prices.series_gaps(spark, sf0001),
    ):
        assert "SinglePartition" not in plan(df)
