"""Row-frame indicators computed with window functions.

Frames count rows of each key's series ordered by date, never calendar days.
All frames over the same partitioning and order share one exchange and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def sma(df: DataFrame, spans: Sequence[int] = (10, 20, 50), keys: Sequence[str] = ("asset_id",),
        order: str = "date", value: str = "price", prefix: str = "sma_") -> DataFrame:
    """Mean of the row and up to n-1 rows before it; short frames at the start, never null.

    The mean of equal values is that value: a rounded sum must not put a flat price above
    its own average.
    """
    w = series_window(keys, order)

    def mean(n: int) -> Column:
        frame = w.rowsBetween(1 - n, 0)
        least = F.min(value).over(frame)
        return F.when(least == F.max(value).over(frame), least).otherwise(F.avg(value).over(frame))

    return df.withColumns({f"{prefix}{n}": mean(n) for n in spans})


def strict_rolling_mean(value: Column | str, n: int, keys: Sequence[str], order: str = "date") -> Column:
    """Mean over the row and the n-1 before it, null until the frame holds n non-null values."""
    f = series_window(keys, order).rowsBetween(1 - n, 0)
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(v).over(f) == n, F.avg(v).over(f))


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0, keys: Sequence[str] = ("asset_id",),
              order: str = "date", value: str = "price") -> DataFrame:
    """Bollinger bands on a strict n-row frame: middle ± k sample deviations.

    ``bb_width`` is the absolute band width; ``percent_b`` is unclamped and null
    when the width is zero.
    """
    f = series_window(keys, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(f) == n
    out = df.withColumns({
        "middle_band": F.when(full, F.avg(value).over(f)),
        "_sd": F.when(full, F.stddev_samp(value).over(f)),
    })
    out = out.withColumns({
        "upper_band": F.col("middle_band") + k * F.col("_sd"),
        "lower_band": F.col("middle_band") - k * F.col("_sd"),
    })
    out = out.withColumn("bb_width", F.col("upper_band") - F.col("lower_band"))
    out = out.withColumn(
        "percent_b",
        F.when(F.col("bb_width") != 0, (F.col(value) - F.col("lower_band")) / F.col("bb_width")),
    )
    return out.drop("_sd")


def trailing_mean(df: DataFrame, value: str, n: int, out: str, keys: Sequence[str] = ("asset_id",),
                  order: str = "date") -> DataFrame:
    """Mean of the non-null values over the row and up to n-1 rows before it."""
    return df.withColumn(out, F.avg(value).over(series_window(keys, order).rowsBetween(1 - n, 0)))


def previous(value: str, keys: Sequence[str], order: str = "date", offset: int = 1) -> Column:
    return F.lag(value, offset).over(series_window(keys, order))


def following(value: str, keys: Sequence[str], order: str = "date", offset: int = 1) -> Column:
    return F.lead(value, offset).over(series_window(keys, order))


def gain_loss(df: DataFrame, value: str = "price", keys: Sequence[str] = ("asset_id",), order: str = "date") -> DataFrame:
    """Change from the previous row split into non-negative ``gain`` and ``loss``; both 0 on a series' first row."""
    change = F.col(value) - F.lag(value).over(series_window(keys, order))
    return df.withColumns({
        "gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
        "loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
    })
