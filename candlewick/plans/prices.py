"""Daily price tables from intraday chart points, and audits of those points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions import clean_double, closing_date, latest_value
from candlewick.operators.daily import MARKET_MEASURES, daily_close
from candlewick.operators.smoothing import blocked_ema
from candlewick.operators.windows import previous, series_window
from candlewick.plans.common import (
    DAILY_CLOSE_SQL,
    POINT_COLUMNS,
    chart_points,
    daily_closes,
    prepare,
    sql_closing_date,
    sql_double,
    sql_latest,
    store,
    stored_path,
)
from candlewick.sinks import write_csv
from candlewick.sources.tables import read_csv, read_table

DAILY_COLUMNS = ("asset_id", "date", *MARKET_MEASURES)
DAILY_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
])


def daily_close_from_points(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing price, market cap and volume per asset, stored partitioned by date.

    Every landed point counts, late ones included; see
    :func:`candlewick.operators.daily.daily_close` for the closing rule.
    """
    daily = daily_closes(spark, root)
    return store(daily, spark, root, "daily_close", ["date"]).select(*DAILY_COLUMNS)


def dedupe_chart_points(spark: SparkSession, root: str) -> DataFrame:
    """Clean landed points: NaN measures become null and exact repeated deliveries are kept once.

    Stored partitioned by the point's UTC date. Points sharing ``(asset_id,
    ts_ms)`` with any other difference (fetched_at included) all stay.
    """
    prepare(spark)
    pts = read_table(spark, root, "chart_points", POINT_COLUMNS)
    clean = pts.withColumns({m: clean_double(m) for m in MARKET_MEASURES}).dropDuplicates(list(POINT_COLUMNS))
    clean = clean.withColumn("point_date", F.date_add(closing_date("ts_ms"), 1))
    out = store(clean, spark, root, "chart_points_clean", ["point_date"], rebalance=True)
    return out.select(*POINT_COLUMNS)


def late_point_revisions(spark: SparkSession, root: str, cutoff_hours: int = 24) -> DataFrame:
    """Daily closes that points landing more than ``cutoff_hours`` late changed.

    Both versions come from one aggregation: the on-time close only looks at
    points whose ``fetched_at`` is within the cutoff of their own instant.
    """
    prepare(spark)
    pts = chart_points(spark, root, ("asset_id", "ts_ms", "price", "fetched_at"))
    on_time = F.unix_micros("fetched_at") <= (F.col("ts_ms") * 1000 + cutoff_hours * 3_600_000_000)
    price = clean_double("price")
    both = pts.groupBy("asset_id", closing_date("ts_ms").alias("date")).agg(
        latest_value(F.when(on_time, price), "ts_ms").alias("on_time_price"),
        latest_value(price, "ts_ms").alias("final_price"),
    )
    return both.where(~F.col("on_time_price").eqNullSafe(F.col("final_price")))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing calendar days inside each asset's daily price series."""
    daily = daily_closes(spark, root).where(F.col("price").isNotNull()).select("asset_id", "date")
    prev = daily.withColumn("prev_date", previous("date", ["asset_id"]))
    gaps = prev.where(F.datediff("date", "prev_date") > 1)
    return gaps.select(
        "asset_id",
        F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev_date") - 1).cast("int").alias("missing_days"),
    )


def approx_volume_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each asset's daily traded volume.

    ``percentile_approx`` keeps a mergeable sketch per asset, so a hot asset is
    summarised map-side; with ``accuracy`` 10,000 the rank error is at most
    0.01% of the asset's days.
    """
    daily = daily_closes(spark, root).where(F.col("total_volume").isNotNull())
    q = F.percentile_approx("total_volume", [0.5, 0.95], accuracy)
    return daily.groupBy("asset_id").agg(F.count("*").alias("days"), q.alias("_q")).select(
        "asset_id", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """``daily_return`` of each asset's price against the calendar day before, where both have one."""
    daily = daily_closes(spark, root).where(F.col("price").isNotNull()).select("asset_id", "date", "price")
    w = series_window(["asset_id"])
    ret = daily.withColumns({"prev_price": F.lag("price").over(w), "prev_date": F.lag("date").over(w)})
    ret = ret.where((F.datediff("date", "prev_date") == 1) & (F.col("prev_price") != 0))
    return ret.withColumn("daily_return", F.col("price") / F.col("prev_price") - 1)


def daily_top_movers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` assets by one-day price gain on each day (ties: smaller asset_id).

    A return needs prices on the day and on the calendar day before. The per-day
    ranking is a window limit, which Spark trims to ``top`` rows per day before
    the shuffle.
    """
    ret = daily_returns(spark, root)
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("daily_return"), F.asc("asset_id")))
    return ret.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "date", F.col("rank").cast("int").alias("rank"), "asset_id", "daily_return"
    )


def prices_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the daily price table as CSV with a header row; returns the files read back."""
    daily = daily_closes(spark, root).select(*DAILY_COLUMNS)
    path = stored_path(spark, root, "exports/daily_prices_csv")
    write_csv(daily, path)
    return read_prices_csv(spark, path)


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported price CSV with its header and the declared column types."""
    return read_csv(spark, path, DAILY_SCHEMA)


def dashboard_chart_window(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The newest ``n`` rows of each asset's exported price table (the data behind a chart)."""
    exported = prices_csv_export(spark, root)
    rn = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("date")))
    return exported.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close of each asset and UTC hour, from every priced point.

    Points of one instant count as one tick; the greatest of their prices opens or
    closes the hour. One shuffle by asset and hour serves both aggregates, and a hot
    asset is spread over its hours.
    """
    prepare(spark)
    hour = F.timestamp_millis(F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000).alias("hour")
    pts = chart_points(spark, root, ("asset_id", "ts_ms", "price")).select("asset_id", hour, "ts_ms", clean_double("price").alias("price"))
    pts = pts.where(F.col("price").isNotNull()).repartition("asset_id", "hour")
    ticks = pts.groupBy("asset_id", "hour", "ts_ms").agg(F.max("price").alias("most"), F.min("price").alias("least"))
    candles = ticks.groupBy("asset_id", "hour").agg(
        F.min_by("most", "ts_ms").alias("open"), F.max("most").alias("high"), F.min("least").alias("low"),
        F.max_by("most", "ts_ms").alias("close"), F.count("*").alias("ticks"),
    )
    return store(candles, spark, root, "hourly_candles")


def tick_ema(spark: SparkSession, root: str, span: int = 20, block_ms: int | None = None) -> DataFrame:
    """Exponential average over every intraday point of each asset, in time blocks.

    Points are the distinct ``(asset_id, ts_ms, price)`` with a usable price,
    ordered by time then price.
    """
    prepare(spark)
    pts = chart_points(spark, root, ("asset_id", "ts_ms", "price"))
    pts = pts.where(F.col("price").isNotNull() & ~F.isnan("price"))
    return blocked_ema(pts, span=span, keys=("asset_id",), ts="ts_ms", value="price", block_size=block_ms)


__all__ = [
    "approx_volume_quantiles",
    "daily_close",
    "daily_close_from_points",
    "daily_top_movers",
    "dashboard_chart_window",
    "dedupe_chart_points",
    "hourly_candles",
    "late_point_revisions",
    "prices_csv_export",
    "series_gaps",
    "tick_ema",
]


# --- reference SQL (DuckDB) ---------------------------------------------------

SERIES_GAPS_SQL = f"""
SELECT asset_id, prev_date + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev_date - 1 AS INTEGER) AS missing_days
FROM (SELECT asset_id, date, lag(date) OVER (PARTITION BY asset_id ORDER BY date) AS prev_date
      FROM ({DAILY_CLOSE_SQL}) WHERE price IS NOT NULL)
WHERE date - prev_date > 1
"""

LATE_POINT_REVISIONS_SQL = f"""
SELECT asset_id, date, on_time_price, final_price FROM (
  SELECT asset_id, date,
         first(price ORDER BY ts_ms DESC, price DESC) FILTER (WHERE price IS NOT NULL AND on_time) AS on_time_price,
         {sql_latest('price', 'ts_ms')} AS final_price
  FROM (SELECT asset_id, ts_ms, {sql_closing_date('ts_ms')} AS date,
               CASE WHEN NOT isnan(price) THEN price END AS price,
               epoch_us(fetched_at) <= ts_ms * 1000 + 24 * 3600000000 AS on_time
        FROM chart_points)
  GROUP BY asset_id, date)
WHERE on_time_price IS DISTINCT FROM final_price
"""

DAILY_TOP_MOVERS_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, asset_id, daily_return FROM (
  SELECT d.date, d.asset_id, d.price / p.price - 1 AS daily_return,
         row_number() OVER (PARTITION BY d.date ORDER BY d.price / p.price - 1 DESC, d.asset_id) AS rank
  FROM ({DAILY_CLOSE_SQL}) d JOIN ({DAILY_CLOSE_SQL}) p ON p.asset_id = d.asset_id AND p.date = d.date - 1
  WHERE d.price IS NOT NULL AND p.price IS NOT NULL AND p.price <> 0)
WHERE rank <= 10
"""

HOURLY_CANDLES_SQL = """
SELECT asset_id, make_timestamp(CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000000) AS hour,
       first(price ORDER BY ts_ms, price DESC) AS open, max(price) AS high, min(price) AS low,
       first(price ORDER BY ts_ms DESC, price DESC) AS close, count(DISTINCT ts_ms) AS ticks
FROM chart_points WHERE price IS NOT NULL AND NOT isnan(price)
GROUP BY 1, 2
"""

DEDUPE_CHART_POINTS_SQL = """
SELECT DISTINCT asset_id, ts_ms, CASE WHEN NOT isnan(price) THEN price END AS price,
       CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
       CASE WHEN NOT isnan(total_volume) THEN total_volume END AS total_volume, fetched_at
FROM chart_points
"""

PRICES_CSV_EXPORT_SQL = DAILY_CLOSE_SQL

DASHBOARD_CHART_WINDOW_SQL = f"""
SELECT asset_id, date, price, market_cap, total_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS k FROM ({DAILY_CLOSE_SQL}))
WHERE k <= 100
"""

_TICK_A = 2.0 / 21
TICK_EMA_SQL = f"""
WITH RECURSIVE p AS (
  SELECT asset_id, ts_ms, price, row_number() OVER (PARTITION BY asset_id ORDER BY ts_ms, price) AS rn
  FROM (SELECT DISTINCT asset_id, ts_ms, price FROM chart_points WHERE price IS NOT NULL AND NOT isnan(price))
), r AS (
  SELECT asset_id, rn, ts_ms, price, price AS ema FROM p WHERE rn = 1
  UNION ALL
  SELECT p.asset_id, p.rn, p.ts_ms, p.price, {sql_double(1.0 - _TICK_A)} * r.ema + {sql_double(_TICK_A)} * p.price
  FROM r JOIN p ON p.asset_id = r.asset_id AND p.rn = r.rn + 1
)
SELECT asset_id, ts_ms, price, ema FROM r
"""

APPROX_VOLUME_DAYS_SQL = f"""
SELECT asset_id, count(*) AS days FROM ({DAILY_CLOSE_SQL}) WHERE total_volume IS NOT NULL GROUP BY asset_id
"""
