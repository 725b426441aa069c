"""Weekly closes of exchange tickers and their strict 50-week average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import latest_value, week_ending_sunday
from candlewick.operators.windows import strict_rolling_mean
from candlewick.plans.common import DAILY_CLOSE_SQL, daily_closes, prepare, sql_latest, store
from candlewick.plans.feeds import INGEST_DAILY_CLOSES_SQL, exchange_closes


def weekly_close(daily: DataFrame, key: str = "ticker", value: str = "close") -> DataFrame:
    """Last non-null close of each Monday-to-Sunday week, labelled by its Sunday, empty weeks as null.

    Weeks come from a per-key spine from the first to the last week, so a week
    without data is a row with a null close rather than a missing row.
    """
    weeks = daily.withColumn("week_end", week_ending_sunday("date"))
    closes = weeks.groupBy(key, "week_end").agg(latest_value(value, "date").alias(value))
    bounds = weeks.groupBy(key).agg(F.min("week_end").alias("_lo"), F.max("week_end").alias("_hi"))
    spine = bounds.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return spine.join(closes, [key, "week_end"], "left")


def weekly_closes(spark: SparkSession, root: str) -> DataFrame:
    """Last close of each Monday-to-Sunday week per ticker, labelled by its Sunday."""
    prepare(spark)
    return weekly_close(exchange_closes(spark, root)).select("ticker", "week_end", "close")


def fifty_week_table(spark: SparkSession, root: str) -> DataFrame:
    """Strict 50-week moving average of weekly closes: one empty week blanks the next 50 outputs."""
    prepare(spark)
    weekly = weekly_close(exchange_closes(spark, root))
    out = weekly.select("ticker", F.col("week_end").alias("date"), strict_rolling_mean("close", 50, ["ticker"], "week_end").alias("sma50_close"))
    return store(out, spark, root, "fifty_week")


def weekly_closes_from_points(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closes of each asset's daily close, with their strict 50-week average."""
    weekly = weekly_close(daily_closes(spark, root).select("asset_id", "date", F.col("price").alias("close")), "asset_id")
    average = strict_rolling_mean("close", 50, ["asset_id"], "week_end")
    return store(weekly.select("asset_id", "week_end", "close", average.alias("sma50_close")), spark, root, "weekly_closes_from_points")


# --- reference SQL (DuckDB) ---------------------------------------------------

WEEKLY_CLOSES_SQL = f"""
WITH d AS (SELECT ticker, date, close, CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS week_end FROM ({INGEST_DAILY_CLOSES_SQL})),
w AS (SELECT ticker, week_end, {sql_latest('close', 'date')} AS close FROM d GROUP BY ticker, week_end),
spine AS (
  SELECT ticker, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM d GROUP BY ticker)
SELECT s.ticker, s.week_end, w.close FROM spine s LEFT JOIN w USING (ticker, week_end)
"""

FIFTY_WEEK_TABLE_SQL = f"""
SELECT ticker, week_end AS date,
       CASE WHEN count(close) OVER f = 50 THEN avg(close) OVER f END AS sma50_close
FROM ({WEEKLY_CLOSES_SQL})
WINDOW f AS (PARTITION BY ticker ORDER BY week_end ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

WEEKLY_CLOSES_FROM_POINTS_SQL = f"""
WITH d AS (SELECT asset_id, date, price, CAST(date + CAST(7 - isodow(date) AS INTEGER) AS DATE) AS week_end FROM ({DAILY_CLOSE_SQL})),
w AS (SELECT asset_id, week_end, {sql_latest('price', 'date')} AS close FROM d GROUP BY asset_id, week_end),
spine AS (
  SELECT asset_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM d GROUP BY asset_id)
SELECT asset_id, week_end, close, CASE WHEN count(close) OVER f = 50 THEN avg(close) OVER f END AS sma50_close
FROM spine LEFT JOIN w USING (asset_id, week_end)
WINDOW f AS (PARTITION BY asset_id ORDER BY week_end ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""
