"""Market context of each price: what the other feeds said up to that day, and no later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.daily import latest_by
from candlewick.plans.common import DAILY_CLOSE_SQL
from candlewick.plans.feeds import (
    INGEST_ASSET_METRIC_SQL,
    INGEST_DAILY_CLOSES_SQL,
    INGEST_SENTIMENT_INDEX_SQL,
    MACRO_ROWS_SQL,
    asset_metric_rows,
    exchange_closes,
    latest_readings,
    macro_rows,
    sentiment_frame,
    sentiment_readings,
)
from candlewick.plans.prices import daily_close_from_points

SENTIMENT_INDEX, VALUED_ASSET, INDEX_TICKER, INFLATION_SERIES = "crypto_fear_greed", "btc", "MKT500", "CORE_PRICES_SA"


def carried_forward(days: DataFrame, readings: DataFrame, value: str) -> DataFrame:
    """For each of ``days``, the newest non-null ``value`` dated on or before it, however old: ``(date, value)``.

    An as-of join of one series with the calendar: both have a row per day at most, so the
    window that carries values on holds some thousand rows, however large the feeds are.
    """
    both = days.select("date", F.lit(None).cast(readings.schema[value].dataType).alias(value), F.lit(True).alias("_day"))
    rows = both.unionByName(readings.where(F.col(value).isNotNull()).select("date", value, F.lit(False).alias("_day")))
    # a reading of the same day counts for it, so it comes first
    up_to = Window.partitionBy(F.lit(0)).orderBy("date", "_day")
    return rows.withColumn(value, F.last(value, ignorenulls=True).over(up_to)).where("_day").drop("_day")


def published_values(days: DataFrame, vintages: DataFrame) -> DataFrame:
    """For each of ``days``, the newest month with a value in the vintages then in force: ``(date, value, month)``.

    ``vintages`` are the rows of one monthly series. Each is spread over the days on which it
    was in force, so the days find theirs by an equal date; months times days bound the rows.
    """
    last_day = F.lit(days.agg(F.max("date")).first()[0]).cast("date")
    start, end = F.greatest("realtime_start", "date"), F.least(F.to_date("realtime_end"), last_day)
    in_force = vintages.where(start <= end).select(F.explode(F.sequence(start, end)).alias("_on"), F.col("date").alias("month"), "realtime_start", "value")
    known = latest_by(in_force, ["_on", "month"], ["realtime_start", "value"], ["value"]).where(F.col("value").isNotNull())
    newest = latest_by(known, ["_on"], ["month"], ["value", "month"]).withColumnRenamed("_on", "date")
    return days.select("date").join(newest, "date", "left")


def market_context_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's daily price with the newest sentiment, valuation, index and inflation readings up to that day.

    Inflation counts as it was published by then, so neither later readings nor later
    revisions ever change a row.
    """
    prices = daily_close_from_points(spark, root).where(F.col("price").isNotNull()).select("asset_id", "date", "price")
    days = prices.select("date").distinct()
    sentiment = latest_readings(sentiment_readings(sentiment_frame(spark, root))).where(F.col("index_name") == SENTIMENT_INDEX)
    valuation = asset_metric_rows(spark, root).where(F.col("asset") == VALUED_ASSET)
    index = exchange_closes(spark, root).where(F.col("ticker") == INDEX_TICKER)
    inflation = macro_rows(spark, root).where(F.col("series_id") == INFLATION_SERIES)

    context = carried_forward(days, sentiment, "numeric_sentiment").withColumnRenamed("numeric_sentiment", "fear_greed")
    context = context.join(carried_forward(days, valuation, "mvrv"), "date")
    context = context.join(carried_forward(days, index, "close").withColumnRenamed("close", "index_close"), "date")
    context = context.join(published_values(days, inflation).toDF("date", "core_prices", "core_prices_month"), "date")
    return prices.join(context, "date").select("asset_id", "date", "price", "fear_greed", "mvrv", "index_close", "core_prices", "core_prices_month")


# --- reference SQL (DuckDB) ---------------------------------------------------

MARKET_CONTEXT_SQL = f"""
WITH p AS (SELECT asset_id, date, price FROM ({DAILY_CLOSE_SQL}) WHERE price IS NOT NULL),
d AS (SELECT DISTINCT date FROM p),
fg AS (SELECT date, numeric_sentiment AS v FROM ({INGEST_SENTIMENT_INDEX_SQL}) WHERE index_name = '{SENTIMENT_INDEX}' AND numeric_sentiment IS NOT NULL),
mv AS (SELECT date, mvrv AS v FROM ({INGEST_ASSET_METRIC_SQL}) WHERE asset = '{VALUED_ASSET}' AND mvrv IS NOT NULL),
ix AS (SELECT date, close AS v FROM ({INGEST_DAILY_CLOSES_SQL}) WHERE ticker = '{INDEX_TICKER}' AND close IS NOT NULL),
vintages AS (
  SELECT d.date AS known_on, m.date AS month, m.value,
         row_number() OVER (PARTITION BY d.date, m.date ORDER BY m.realtime_start DESC, m.value DESC NULLS LAST) AS k
  FROM d JOIN ({MACRO_ROWS_SQL}) m ON m.series_id = '{INFLATION_SERIES}' AND m.date <= d.date
   AND m.realtime_start <= d.date AND CAST(m.realtime_end AS DATE) >= d.date),
cp AS (SELECT known_on, max(month) AS month, arg_max(value, month) AS v FROM vintages WHERE k = 1 AND value IS NOT NULL GROUP BY known_on)
SELECT p.asset_id, p.date, p.price, fg.v AS fear_greed, mv.v AS mvrv, ix.v AS index_close, cp.v AS core_prices, cp.month AS core_prices_month
FROM p ASOF LEFT JOIN fg ON fg.date <= p.date ASOF LEFT JOIN mv ON mv.date <= p.date ASOF LEFT JOIN ix ON ix.date <= p.date
LEFT JOIN cp ON cp.known_on = p.date
"""
