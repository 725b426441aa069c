"""Research over whole daily series: crossover strategies, forecast bands and lagged correlations.

A daily series is bounded by the calendar, so each runs in one grouped kernel call and moves
only its own rows. Kernels import numpy and pandas alone, so workers need no other package.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.smoothing import EMA_SPANS, ema_kernel

CLOSE_CALL = 1e-9
SWEEP_COLUMNS = "fast int, slow int, equity double, buy_hold double, trades long, max_drawdown double"
BAND_COLUMNS = "date date, price double, forecast double, low double, high double"
LAG_COLUMNS = "factor string, lag_days int, pairs long, correlation double"


def _schema(series: DataFrame, key: str, columns: str) -> str:
    return f"{key} {series.schema[key].dataType.simpleString()}, {columns}"


def _sweep_kernel(key: str, spans: Sequence[int], close_call: float):
    averages = ema_kernel("date", "price", spans)

    def kernel(pdf):
        import numpy as np
        import pandas as pd

        rows = averages(pdf)
        price = rows["price"].to_numpy(dtype="float64")
        out = []
        if len(price) > 1 and (price > 0).all():
            growth = price[1:] / price[:-1]
            for fast in spans:
                for slow in (s for s in spans if s > fast):
                    quick, steady = (rows[f"ema_{s}"].to_numpy()[:-1] for s in (fast, slow))
                    held = quick - steady > close_call * steady
                    equity = np.cumprod(np.concatenate([[1.0], np.where(held, growth, 1.0)]))
                    bought = held & ~np.concatenate([[False], held[:-1]])
                    drawdown = (1 - equity / np.maximum.accumulate(equity)).max()
                    out.append((rows[key].iloc[0], fast, slow, equity[-1], price[-1] / price[0], bought.sum(), drawdown))
        return pd.DataFrame(out, columns=[key, "fast", "slow", "equity", "buy_hold", "trades", "max_drawdown"])

    return kernel


def crossover_sweep(series: DataFrame, key: str = "asset_id", spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Backtest each pair of exponential averages as a strategy: hold while the fast one is above the slow one.

    ``series`` has ``(key, date, price)``. What is held from one row to the next is decided on the
    earlier row. Averages closer than a billionth count as equal. Equity starts at 1, without
    fees. Series of one row, or with a price of 0 or less, have no result.
    """
    kernel = _sweep_kernel(key, sorted(spans), CLOSE_CALL)
    return series.select(key, "date", "price").groupBy(key).applyInPandas(kernel, _schema(series, key, SWEEP_COLUMNS))


def _band_kernel(key: str, first: str, last: str, ahead: int, least: int, span: int, calm: float):
    def kernel(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("date", kind="mergesort")
        price = pdf["price"].to_numpy(dtype="float64")
        if (price <= 0).any():
            return pd.DataFrame(columns=[key, "date", "price", "forecast", "low", "high"], dtype="object")
        day = pdf["date"].to_numpy(dtype="datetime64[D]")
        log = np.log(price)
        daily = np.diff(log) ** 2 / np.diff(day).astype("int64")
        pace = calm + np.sqrt(pd.Series(np.concatenate([[0.0], daily])).ewm(span=span).mean().to_numpy())

        # each row's base: the last row that was known ``ahead`` days earlier
        base = np.searchsorted(day, day - np.timedelta64(ahead, "D"), side="right") - 1
        moves = np.where(base >= 0, (log - log[base]) / pace[base], np.nan)
        out = []
        for i in np.flatnonzero((day >= np.datetime64(first)) & (day <= np.datetime64(last)) & (base + 1 >= least)):
            b = base[i]
            past = moves[: b + 1]
            band = np.quantile(past[~np.isnan(past)], (0.5, 0.1, 0.9))
            out.append((pdf[key].iloc[0], pdf["date"].iloc[i], price[i], *(price[b] * np.exp(band * pace[b]))))
        return pd.DataFrame(out, columns=[key, "date", "price", "forecast", "low", "high"])

    return kernel


def forecast_bands(
    series: DataFrame, first: str, last: str, key: str = "asset_id", ahead: int = 7, least: int = 100, span: int = 50, calm: float = 1e-4
) -> DataFrame:
    """Forecast each price from ``first`` to ``last`` as of ``ahead`` days earlier, with an 80 percent band.

    Past moves over ``ahead`` days are measured in units of the pace before them: the exponential
    average (``span``) of squared daily changes, plus ``calm``, which keeps flat series finite. Their
    10, 50 and 90 percent quantiles, times today's pace, give the band, so it widens in
    restless markets. Rows with fewer than ``least`` known ones before them, and series with a price of
    0 or less, have no forecast.
    """
    kernel = _band_kernel(key, first, last, ahead, least, span, calm)
    return series.select(key, "date", "price").groupBy(key).applyInPandas(kernel, _schema(series, key, BAND_COLUMNS))


def _lag_kernel(key: str, names: Sequence[str], start, changes, lags: int):
    def kernel(pdf):
        import numpy as np
        import pandas as pd

        at = (pdf["date"].to_numpy(dtype="datetime64[D]") - start).astype("int64")
        inside = (at >= 0) & (at < changes.shape[1] + lags)
        returns = np.full(changes.shape[1] + lags, np.nan)
        returns[at[inside]] = pdf["daily_return"].to_numpy(dtype="float64")[inside]
        out = []
        for lag in range(lags + 1):
            later = returns[lag : lag + changes.shape[1]]
            for name, own in zip(names, changes, strict=True):
                both = ~np.isnan(own) & ~np.isnan(later)
                x, y = own[both], later[both]
                if len(x) > 1:
                    flat = x.min() == x.max() or y.min() == y.max()
                    dx, dy = x - x.mean(), y - y.mean()
                    found = None if flat else float(dx @ dy / np.sqrt((dx @ dx) * (dy @ dy)))
                    out.append((pdf[key].iloc[0], name, lag, len(x), found))
        return pd.DataFrame(out, columns=[key, "factor", "lag_days", "pairs", "correlation"])

    return kernel


def lagged_correlations(returns: DataFrame, changes: DataFrame, key: str = "asset_id", lags: int = 30) -> DataFrame:
    """Correlate each factor's change on a day with each series' return 0 to ``lags`` days later.

    ``returns`` has ``(key, date, daily_return)``, ``changes`` ``(factor, date, change)`` for a few
    factors, with one row per day at most. The changes are sent to every task once: they are as long as the
    calendar, however many series there are. Pairs of days of which one has no value are left out, and
    so are lags with fewer than two pairs. The correlation is null where all changes or all
    returns are equal.
    """
    table = changes.where(F.col("change").isNotNull()).toPandas()
    if table.empty:
        return changes.sparkSession.createDataFrame([], _schema(returns, key, LAG_COLUMNS))
    table["date"] = pd.to_datetime(table["date"])
    wide = table.pivot(index="factor", columns="date", values="change")
    wide = wide.reindex(columns=pd.date_range(wide.columns.min(), wide.columns.max()))
    start = wide.columns[0].to_datetime64().astype("datetime64[D]")
    kernel = _lag_kernel(key, list(wide.index), start, wide.to_numpy(dtype="float64"), lags)
    rows = returns.where(F.col("daily_return").isNotNull()).select(key, "date", "daily_return")
    return rows.groupBy(key).applyInPandas(kernel, _schema(returns, key, LAG_COLUMNS))
