"""Daily tables from intraday observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import clean_double, closing_date, latest_value

MARKET_MEASURES = ("price", "market_cap", "total_volume")


def clean_points(points: DataFrame, measures: Sequence[str] = MARKET_MEASURES) -> DataFrame:
    """Turn NaN measures into null so that every later comparison follows SQL rules."""
    return points.withColumns({m: clean_double(m) for m in measures})


def daily_close(
    points: DataFrame,
    keys: Sequence[str] = ("asset_id",),
    ts: str = "ts_ms",
    measures: Sequence[str] = MARKET_MEASURES,
) -> DataFrame:
    """One row per key and closing date (UTC date of ``ts`` minus one day).

    Each measure is taken from the latest point of the day that has a value
    (neither null nor NaN); equal timestamps take the greatest value. The
    aggregate is mergeable, so each map task first reduces its points to one row
    per key and day and only those rows are shuffled; a hot asset is spread over
    its days rather than landing in one task.
    """
    return points.groupBy(*keys, closing_date(ts).alias("date")).agg(
        *[latest_value(clean_double(m), ts).alias(m) for m in measures]
    )


def price_series(daily: DataFrame, as_of: str, value: str = "price") -> DataFrame:
    """Closed days before ``as_of`` that have a value: the input of every indicator."""
    return daily.where(F.col(value).isNotNull() & (F.col("date") < F.lit(as_of).cast("date")))


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Per key, the whole row (``columns``) with the greatest ``order`` tuple.

    A single mergeable max over ``struct(order…, columns…)``: map tasks keep one
    candidate per key, so a key holding a third of the rows costs no more than
    any other.
    """
    packed = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*columns).alias("_row")))
    return df.groupBy(*keys).agg(packed.alias("_best")).select(*keys, "_best._row.*")


def within(df: DataFrame, start: str | None = None, end: str | None = None, column: str = "date") -> DataFrame:
    """Rows whose ``column`` lies between ``start`` and ``end`` (both inclusive; either may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return df.where(cond)


def lookback(df: DataFrame, as_of: str, days: int, column: str = "date") -> DataFrame:
    """The ``days`` closed days before ``as_of``: ``as_of - days`` to ``as_of - 1``."""
    end = F.lit(as_of).cast("date")
    return df.where(F.col(column).between(F.date_sub(end, days), F.date_sub(end, 1)))


def sort_by_date(df: DataFrame, keys: Sequence[str] = ("asset_id",), descending: bool = False) -> DataFrame:
    """Order output rows by date and key; meant for the output edge (exports, displays) only.

    Spark sorts by ranges, so files written from the result continue each other in the order of their names.
    """
    order = F.col("date").desc() if descending else F.col("date").asc()
    return df.orderBy(order, *keys)
