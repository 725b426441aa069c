"""Shared inputs of the jobs and the location of their stored tables."""

from __future__ import annotations

import hashlib
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.scalars import MS_PER_DAY
from candlewick.operators.daily import MARKET_MEASURES, daily_close, within
from candlewick.session import apply_recommended_conf, warehouse
from candlewick.sources.tables import read_table

POINT_COLUMNS = ("asset_id", "ts_ms", "price", "market_cap", "total_volume", "fetched_at")


def namespace(spark: SparkSession, root: str) -> str:
    """Warehouse folder for tables derived from one landing root."""
    digest = hashlib.sha1(os.path.abspath(root).encode() if "://" not in root else root.encode()).hexdigest()[:10]
    base = os.path.basename(root.rstrip("/")) or "root"
    return f"{warehouse(spark)}/{base}-{digest}"


def stored_path(spark: SparkSession, root: str, table: str) -> str:
    return f"{namespace(spark, root)}/{table}"


def prepare(spark: SparkSession) -> None:
    apply_recommended_conf(spark)


def chart_points(spark: SparkSession, root: str, columns=("asset_id", "ts_ms", *MARKET_MEASURES)) -> DataFrame:
    return read_table(spark, root, "chart_points", columns)


_STORED_DAILY: dict[str, DataFrame] = {}


def daily_closes(spark: SparkSession, root: str, before: str | None = None, since: str | None = None) -> DataFrame:
    """Daily close, market cap and volume per asset from every landed point.

    With ``before`` or ``since``, only closing dates before or from that day are built, and the
    equivalent bound on ``ts_ms`` reaches the Parquet scan, so other row groups
    are skipped. Inside :func:`reuse_daily_close` the stored table is scanned
    instead, so a refresh aggregates the raw points once for all of its
    derived tables.
    """
    prepare(spark)
    if root in _STORED_DAILY:
        daily = within(_STORED_DAILY[root], start=since)
        return daily if before is None else daily.where(F.col("date") < F.lit(before).cast("date"))
    points = chart_points(spark, root)
    for day, later in ((before, False), (since, True)):
        if day is not None:
            # closing date d < day  <=>  ts_ms < (days(day) + 1) * ms per day
            bound = (F.unix_date(F.lit(day).cast("date")).cast("bigint") + 1) * MS_PER_DAY
            points = points.where(F.col("ts_ms") >= bound if later else F.col("ts_ms") < bound)
    return daily_close(points)


@contextmanager
def reuse_daily_close(root: str, stored: DataFrame):
    """Let every job over ``root`` read ``stored`` as its daily-close table."""
    _STORED_DAILY[root] = stored
    try:
        yield
    finally:
        _STORED_DAILY.pop(root, None)


# --- reference SQL (DuckDB) over the landed tables registered as views --------

# Run date the check queries assume; equal to the jobs' default.
SQL_AS_OF = "DATE '2025-01-01'"


def sql_double(x: float) -> str:
    """A double literal that parses to exactly ``x``."""
    return f"CAST('{x!r}' AS DOUBLE)"


def sql_closing_date(ms: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER) - 1 AS DATE)"


def sql_latest(value: str, order: str) -> str:
    """Value at the greatest ``order`` among rows with a value; ties take the greatest value."""
    return f"first({value} ORDER BY {order} DESC, {value} DESC) FILTER (WHERE {value} IS NOT NULL)"


def _clean(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


DAILY_CLOSE_SQL = f"""
SELECT asset_id, date,
       {sql_latest('price', 'ts_ms')} AS price,
       {sql_latest('market_cap', 'ts_ms')} AS market_cap,
       {sql_latest('total_volume', 'ts_ms')} AS total_volume
FROM (SELECT asset_id, ts_ms, {sql_closing_date('ts_ms')} AS date,
             {_clean('price')} AS price, {_clean('market_cap')} AS market_cap, {_clean('total_volume')} AS total_volume
      FROM chart_points)
GROUP BY asset_id, date
"""


# Descriptions written with every stored table's schema (Parquet keeps them as column comments).
COLUMN_DESCRIPTIONS = {
    "asset_id": "Asset identifier",
    "date": "Calendar day of the row (closing day for market data, UTC)",
    "price": "Closing price, USD",
    "market_cap": "Closing market capitalisation, USD",
    "total_volume": "Traded volume over the day, USD",
    "sma_10": "Mean close of the row and up to 9 rows before it",
    "sma_20": "Mean close of the row and up to 19 rows before it",
    "sma_50": "Mean close of the row and up to 49 rows before it",
    "ema_9": "Exponential average of the close, span 9, seeded at the first row",
    "ema_12": "Exponential average of the close, span 12, seeded at the first row",
    "ema_20": "Exponential average of the close, span 20, seeded at the first row",
    "ema_26": "Exponential average of the close, span 26, seeded at the first row",
    "ema_50": "Exponential average of the close, span 50, seeded at the first row",
    "ema_200": "Exponential average of the close, span 200, seeded at the first row",
    "macd_line": "EMA-12 minus EMA-26",
    "signal_line": "Span-9 exponential average of the MACD line",
    "histogram": "MACD line minus signal line",
    "rsi_14": "Relative strength index from span-14 averages of gains and losses",
    "middle_band": "20-row mean close; null until 20 rows",
    "upper_band": "Middle band plus two sample deviations",
    "lower_band": "Middle band minus two sample deviations",
    "bb_width": "Upper minus lower band",
    "percent_b": "Position of the close between the bands; null for zero width",
    "others_dominance": "Share of assets other than the two largest, percent",
    "total_three_divided_btc": "Market cap outside the two largest assets divided by the largest asset's cap",
    "total_transactions": "Transactions in distinct blocks of the day",
    "sma50_close": "Mean weekly close over 50 complete weeks",
    "mvrv": "Market value to realised value ratio",
    "value": "Observation value",
    "value_classification": "Sentiment label as delivered",
    "numeric_sentiment": "Sentiment label as an ordinal from 1 (extreme fear) to 5 (extreme greed)",
    "close": "Closing price",
    "ticker": "Exchange ticker",
    "series_id": "Macro series identifier",
    "chain": "Ledger chain name",
}


def store(df: DataFrame, spark: SparkSession, root: str, table: str, partition_by=None, rebalance: bool = False) -> DataFrame:
    """Replace a stored table of ``root``'s namespace, writing the column descriptions with its schema."""
    from candlewick.sinks import replace_table, with_descriptions

    return replace_table(with_descriptions(df, COLUMN_DESCRIPTIONS), stored_path(spark, root, table), partition_by, rebalance)
