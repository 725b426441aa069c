"""Strategy tests, price forecasts and lagged correlations on series worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from candlewick.operators.research import crossover_sweep, forecast_bands, lagged_correlations
from candlewick.plans import research

DAY_ONE = dt.date(2024, 1, 1)


def prices(spark, *series):
    """Series of (asset, {day number: price})."""
    rows = [(asset, DAY_ONE + dt.timedelta(days=d), float(p)) for asset, own in series for d, p in own.items()]
    return spark.createDataFrame(rows, "asset_id long, date date, price double")


def test_a_strategy_holds_while_the_fast_average_leads(spark):
    # spans 1 and 3: the fast average is the price, the slow one 10, 15, 10, 15, 13.5; two days are missing
    worked = {0: 10, 1: 20, 2: 5, 5: 20, 6: 12}
    found = crossover_sweep(prices(spark, (1, worked), (2, {0: 7}), (3, {0: 5, 1: 0, 2: 5}), (4, {0: 3, 1: 3, 2: 3})), spans=(1, 3))
    rows = {r.asset_id: r for r in found.collect()}
    assert set(rows) == {1, 4}
    # held from 20 to 5 and from 20 to 12, not from 5 to 20
    assert (rows[1].fast, rows[1].slow, rows[1].trades) == (1, 3, 2)
    assert rows[1].equity == pytest.approx(0.25 * 0.6)
    assert rows[1].buy_hold == pytest.approx(1.2)
    assert rows[1].max_drawdown == pytest.approx(0.85)
    assert tuple(rows[4])[3:] == (1.0, 1.0, 0, 0.0)


def walk(seed: int, days: int = 500) -> dict[int, float]:
    """A made-up random walk that is calm and restless by turns."""
    noise = np.random.default_rng(seed).normal(size=days) * np.where(np.arange(days) // 60 % 2, 0.05, 0.01)
    return dict(enumerate(100 * np.exp(np.cumsum(noise))))


def forecasts(spark, *series):
    first, last = (DAY_ONE + dt.timedelta(days=d) for d in (320, 499))
    return {(r.asset_id, r.date): r for r in forecast_bands(prices(spark, *series), first.isoformat(), last.isoformat()).collect()}


def test_later_prices_never_change_a_forecast(spark):
    full = walk(1)
    changed = {d: p * (3 if d > 400 else 1) for d, p in full.items()}
    one, other = forecasts(spark, (1, full)), forecasts(spark, (1, changed))
    assert len(one) == 180
    for (asset, day), row in one.items():
        same = tuple(row)[3:] == tuple(other[asset, day])[3:]
        assert same == ((day - DAY_ONE).days <= 407), day


def test_bands_hold_four_prices_in_five(spark):
    rows = forecasts(spark, *((k, walk(k)) for k in range(20))).values()
    assert all(0 < r.low <= r.forecast <= r.high for r in rows)
    assert 0.7 <= np.mean([r.low <= r.price <= r.high for r in rows]) <= 0.9


def test_flat_short_and_worthless_series(spark):
    flat, short, worthless = dict.fromkeys(range(400), 1.0), {d: 1.0 for d in range(300, 400)}, {d: float(d) for d in range(400)}
    found = forecasts(spark, (1, flat), (2, short), (3, worthless))
    assert {asset for asset, _ in found} == {1} and len(found) == 80
    assert {tuple(r)[2:] for r in found.values()} == {(1.0,) * 4}


def test_the_lag_of_a_leading_feed_is_found(spark):
    change = {0: 1.0, 1: -2.0, 2: 4.0, 3: 0.5, 5: 3.0}
    day = lambda d: DAY_ONE + dt.timedelta(days=d)
    changes = [("leads", day(d), x) for d, x in change.items()] + [("constant", day(d), 2.0) for d in range(6)]
    returns = [(1, day(d + 2), x / 100) for d, x in change.items()] + [(2, day(3), 0.1)]
    found = lagged_correlations(
        spark.createDataFrame(returns, "asset_id long, date date, daily_return double"),
        spark.createDataFrame(changes, "factor string, date date, change double"), lags=4,
    )
    rows = {(r.asset_id, r.factor, r.lag_days): (r.pairs, r.correlation) for r in found.collect()}
    assert rows[1, "leads", 2] == (5, pytest.approx(1.0))
    assert rows[1, "leads", 1] == (3, pytest.approx(np.corrcoef([-2, 4, 0.5], [1, -2, 4])[0, 1]))
    assert rows[1, "constant", 2] == (5, None)
    assert not any(asset == 2 for asset, *_ in rows)


def test_forecasts_of_landed_prices_are_calibrated(spark, sf001):
    rows = research.price_band_forecast(spark, sf001).toPandas()
    assert len(rows) > 1000
    assert 0.7 <= ((rows.low <= rows.price) & (rows.price <= rows.high)).mean() <= 0.9
