"""Keep stored history right without rebuilding it: repair what late data changed, reload a range of days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import clean_double, closing_date, utc_date
from candlewick.operators.daily import MARKET_MEASURES, daily_close, price_series, within
from candlewick.plans.common import DAILY_CLOSE_SQL, POINT_COLUMNS, SQL_AS_OF, chart_points, daily_closes, prepare, sql_closing_date, sql_latest, stored_path
from candlewick.plans.feeds import (
    INGEST_ASSET_METRIC_SQL,
    INGEST_DAILY_CLOSES_SQL,
    INGEST_MACRO_SERIES_SQL,
    INGEST_SENTIMENT_INDEX_SQL,
    asset_metric_rows,
    current_vintage,
    exchange_closes,
    latest_readings,
    macro_rows,
    sentiment_frame,
    sentiment_readings,
)
from candlewick.plans.indicators import BAND_COLUMNS, EMA_COLUMNS, MACD_COLUMNS, RECURSIVE_SQL, SMA_COLUMNS, indicators, series
from candlewick.session import months_before, resolve_as_of
from candlewick.sinks import compact_versions, current_copy, current_rows, merge_versions
from candlewick.sources.tables import stored_exists

DAY_KEYS = ("asset_id", "date")
INDICATOR_COLUMNS = (*DAY_KEYS, "price", *SMA_COLUMNS, *EMA_COLUMNS, "rsi_14", *MACD_COLUMNS, *BAND_COLUMNS)
FEED_KEYS = ("feed", "series", "date")
VERSION_KEYS = (*DAY_KEYS, "known_on")


def days_before(as_of: str, days: int) -> str:
    return (date.fromisoformat(as_of) - timedelta(days=days)).isoformat()


def first_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Per asset, the first day of ``now`` whose price ``before`` lacks: ``(asset_id, since)``."""
    fresh = now.select(*DAY_KEYS, "price").join(before.select(*DAY_KEYS, "price"), [*DAY_KEYS, "price"], "left_anti")
    return fresh.groupBy("asset_id").agg(F.min("date").alias("since"))


def repair_late_indicators(spark: SparkSession, root: str, as_of: str | None = None, loaded_until: str | None = None) -> DataFrame:
    """Bring stored indicators up to date after late points revised past closes.

    The stored table holds the indicators of all points that had landed by ``loaded_until``
    (default: a week before the run date); a namespace without it gets it built so. An
    asset needs repair from the first day whose close the table lacks. Only such assets are
    computed again, and only their rows from that day on are written. Returns, for every
    asset that changed since ``loaded_until``, its rows from its first changed day on.
    """
    prepare(spark)
    as_of = resolve_as_of(spark, as_of)
    until = F.lit(loaded_until or f"{days_before(as_of, 7)} 00:00:00").cast("timestamp")
    path = stored_path(spark, root, "repaired_indicators")
    points = chart_points(spark, root, ("asset_id", "ts_ms", "price", "fetched_at"))
    early = price_series(daily_close(points.where(F.col("fetched_at") <= until), measures=("price",)), as_of)
    now = series(spark, root, as_of).select(*DAY_KEYS, "price")

    if not stored_exists(spark, path):
        merge_versions(indicators(early).select(*INDICATOR_COLUMNS), path, DAY_KEYS, lambda stored: stored)
    stored = current_rows(spark.read.parquet(path), DAY_KEYS) if stored_exists(spark, path) else early  # no early points
    stale = first_changes(now, stored)
    affected = indicators(now.join(stale.select("asset_id"), "asset_id", "left_semi")).select(*INDICATOR_COLUMNS)

    def from_first_change(rows: DataFrame) -> DataFrame:
        return rows.join(stale, "asset_id").where(F.col("date") >= F.col("since")).drop("since")

    table = merge_versions(from_first_change(affected), path, DAY_KEYS, from_first_change)
    return table.join(first_changes(now, early), "asset_id").where(F.col("date") >= F.col("since")).select(*INDICATOR_COLUMNS)


def feed_values(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The daily feeds side by side, one value for each feed, series and date, from ``start`` to ``end``."""
    before = days_before(end, -1) if end else None
    feeds = (
        ("price", "asset_id", "price", daily_closes(spark, root, before=before, since=start)),
        ("sentiment", "index_name", "value", latest_readings(sentiment_readings(sentiment_frame(spark, root)))),
        ("mvrv", "asset", "mvrv", asset_metric_rows(spark, root)),
        ("macro", "series_id", "value", current_vintage(macro_rows(spark, root))),
        ("close", "ticker", "close", exchange_closes(spark, root)),
    )
    out = None
    for feed, name, value, rows in feeds:
        part = within(rows, start, end).select(F.lit(feed).alias("feed"), F.col(name).cast("string").alias("series"), "date", F.col(value).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def backfill_feeds(spark: SparkSession, root: str, start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Reload the daily feeds from ``start_date`` to ``end_date`` (both inclusive) into the stored history.

    The default is the 30 days before the run date. Afterwards the history holds for these days exactly
    what the feeds hold now; stored rows that they no longer have are removed, and other days stay
    as they are. Returns the range's rows.
    """
    prepare(spark)
    as_of = resolve_as_of(spark, None)
    start, end = start_date or days_before(as_of, 30), end_date or days_before(as_of, 1)

    def in_range(rows: DataFrame) -> DataFrame:
        return within(rows, start, end)

    history = merge_versions(feed_values(spark, root, start, end), stored_path(spark, root, "feed_history"), FEED_KEYS, in_range)
    return in_range(history)


def feed_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """How many readings each series of each feed has before ``as_of``, and how many days the last one lies back."""
    prepare(spark)
    as_of = resolve_as_of(spark, as_of)
    valued = F.when(F.col("value").isNotNull(), F.col("date"))
    found = feed_values(spark, root, end=days_before(as_of, 1)).groupBy("feed", "series").agg(F.count(valued).alias("readings"), F.max(valued).alias("last_date"))
    return found.withColumn("days_behind", F.datediff(F.lit(as_of).cast("date"), "last_date"))


def close_versions(points: DataFrame) -> DataFrame:
    """Each daily close as it was known over time: a row for each day on whose points it first existed or changed.

    Points are first reduced to one row per asset, closing day and landing day, so the running
    maximum that carries the latest value on passes over a few rows for each close.
    """
    latest = [F.max(F.struct(F.when(clean_double(m).isNotNull(), F.col("ts_ms")).alias("ts"), clean_double(m).alias("value"))).alias(m) for m in MARKET_MEASURES]
    landed = points.groupBy("asset_id", closing_date("ts_ms").alias("date"), utc_date("fetched_at").alias("known_on")).agg(*latest)
    by_day = Window.partitionBy(*DAY_KEYS).orderBy("known_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = landed.select(*DAY_KEYS, "known_on", *[F.max(m).over(so_far)["value"].alias(m) for m in MARKET_MEASURES])
    now = F.struct(*MARKET_MEASURES)
    return known.withColumn("_before", F.lag(now).over(by_day)).where(~now.eqNullSafe(F.col("_before"))).drop("_before")


def without_superseded(versions: DataFrame, keep_from: str) -> DataFrame:
    """All versions from ``keep_from`` on, and of the older ones the newest per asset and day."""
    recent = F.col("known_on") >= F.lit(keep_from).cast("date")
    newest = F.max(F.when(~recent, F.col("known_on"))).over(Window.partitionBy(*DAY_KEYS))
    return versions.withColumn("_newest", newest).where(recent | (F.col("known_on") == F.col("_newest"))).drop("_newest")


def compact_price_versions(spark: SparkSession, root: str, keep_from: str | None = None) -> DataFrame:
    """Store how each daily close was known over time, and merge out old versions that nobody can ask for.

    New versions are appended first; only days since the last stored one are compared. Then all versions known
    since ``keep_from`` (default: a month before the run date) stay, and of the older ones the newest per
    asset and day. So from the day before ``keep_from`` on, the newest version known by a day is still
    the close as known then. Readers find every kept version at any moment, see ``compact_versions``.
    """
    prepare(spark)
    keep_from = keep_from or months_before(resolve_as_of(spark, None), 1)
    path, columns = stored_path(spark, root, "price_knowledge"), [*VERSION_KEYS, *MARKET_MEASURES]
    current = current_copy(spark, path)
    last = spark.read.parquet(current).agg(F.max("known_on")).first()[0] if stored_exists(spark, current) else None

    def since(versions: DataFrame) -> DataFrame:
        return within(versions, start=last and last.isoformat(), column="known_on")

    versions = since(close_versions(chart_points(spark, root, POINT_COLUMNS)))
    appended = merge_versions(versions.select(*columns), current, VERSION_KEYS, since)
    if not stored_exists(spark, current):  # no point has ever landed
        return appended
    return compact_versions(spark, path, VERSION_KEYS, lambda rows: without_superseded(rows, keep_from)).select(*columns)


# --- reference SQL (DuckDB) ---------------------------------------------------

REPAIR_LATE_INDICATORS_SQL = RECURSIVE_SQL + f"""
, early AS (
  SELECT asset_id, date, price
  FROM ({DAILY_CLOSE_SQL.replace("FROM chart_points", f"FROM chart_points WHERE fetched_at <= {SQL_AS_OF} - INTERVAL 7 DAY")})
  WHERE price IS NOT NULL),
since AS (
  SELECT s.asset_id, min(s.date) AS since FROM s LEFT JOIN early e ON e.asset_id = s.asset_id AND e.date = s.date AND e.price = s.price
  WHERE e.asset_id IS NULL GROUP BY s.asset_id)
SELECT {', '.join(f'f.{c}' for c in INDICATOR_COLUMNS)} FROM full_ind f JOIN since ON since.asset_id = f.asset_id AND f.date >= since.since
"""
FEED_VALUES_SQL = f"""
SELECT 'price' AS feed, CAST(asset_id AS VARCHAR) AS series, date, price AS value FROM ({DAILY_CLOSE_SQL})
UNION ALL SELECT 'sentiment', index_name, date, value FROM ({INGEST_SENTIMENT_INDEX_SQL})
UNION ALL SELECT 'mvrv', asset, date, mvrv FROM ({INGEST_ASSET_METRIC_SQL})
UNION ALL SELECT 'macro', series_id, date, value FROM ({INGEST_MACRO_SERIES_SQL})
UNION ALL SELECT 'close', ticker, date, close FROM ({INGEST_DAILY_CLOSES_SQL})
"""
BACKFILL_FEEDS_SQL = f"SELECT * FROM ({FEED_VALUES_SQL}) WHERE date BETWEEN {SQL_AS_OF} - INTERVAL 30 DAY AND {SQL_AS_OF} - INTERVAL 1 DAY"
FEED_FRESHNESS_SQL = f"""
SELECT feed, series, count(value) AS readings, max(date) FILTER (WHERE value IS NOT NULL) AS last_date,
       CAST({SQL_AS_OF} - max(date) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS days_behind
FROM ({FEED_VALUES_SQL}) WHERE date < {SQL_AS_OF} GROUP BY feed, series
"""

_CLEAN = ", ".join(f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in MARKET_MEASURES)
_AS_KNOWN = ", ".join(f"{sql_latest('p.' + m, 'p.ts_ms')} AS {m}" for m in MARKET_MEASURES)

PRICE_VERSIONS_SQL = f"""
WITH p AS (
  SELECT asset_id, ts_ms, {sql_closing_date('ts_ms')} AS date, {_CLEAN},
         CAST(DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER) AS DATE) AS landed
  FROM chart_points),
days AS (SELECT DISTINCT asset_id, date, landed AS known_on FROM p),
known AS (
  SELECT d.asset_id, d.date, d.known_on, {_AS_KNOWN}
  FROM days d JOIN p ON p.asset_id = d.asset_id AND p.date = d.date AND p.landed <= d.known_on GROUP BY ALL),
versions AS (
  SELECT * FROM known WINDOW w AS (PARTITION BY asset_id, date ORDER BY known_on)
  QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
       OR market_cap IS DISTINCT FROM lag(market_cap) OVER w OR total_volume IS DISTINCT FROM lag(total_volume) OVER w)
SELECT * FROM versions
QUALIFY known_on >= {SQL_AS_OF} - INTERVAL 1 MONTH
     OR row_number() OVER (PARTITION BY asset_id, date, known_on >= {SQL_AS_OF} - INTERVAL 1 MONTH ORDER BY known_on DESC) = 1
"""
