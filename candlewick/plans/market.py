"""Market-wide measures: dominance, cap ratios, daily global metrics and the joined daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import latest_value
from candlewick.operators.daily import latest_by
from candlewick.plans.common import DAILY_CLOSE_SQL, daily_closes, prepare, sql_latest, store
from candlewick.plans.feeds import (
    GLOBAL_COLUMNS,
    GLOBAL_ROWS_SQL,
    INGEST_ASSET_METRIC_SQL,
    INGEST_SENTIMENT_INDEX_SQL,
    asset_metric_frame,
    global_metric_rows,
    latest_readings,
    sentiment_frame,
    sentiment_readings,
)
from candlewick.sources.payloads import SNAPSHOT_COLUMNS

LEADER, RUNNER_UP = 1, 2  # asset ids of the two largest assets (BTC, ETH)
SENTIMENT_INDEX = "crypto_fear_greed"
VALUATION_ASSET = "btc"


def parsed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Accepted snapshots with their instant (``status_ts``)."""
    return global_metric_rows(spark, root).where(F.col("reason").isNull()).select(*GLOBAL_COLUMNS, "status_ts")


def others_dominance(spark: SparkSession, root: str) -> DataFrame:
    """Share of all assets other than the two largest, per snapshot: 100 - (eth + btc) percent."""
    prepare(spark)
    rows = parsed_snapshots(spark, root).select("snapshot_id", "date", "data_eth_dominance", "data_btc_dominance")
    out = rows.withColumn("others_dominance", 100 - (F.col("data_eth_dominance") + F.col("data_btc_dominance")))
    return store(out, spark, root, "others_dominance")


def leader_caps(daily: DataFrame) -> DataFrame:
    """Per date, the market caps of the two largest assets (one conditional aggregate, no join)."""
    two = daily.where(F.col("asset_id").isin(LEADER, RUNNER_UP))
    return two.groupBy("date").agg(
        F.max(F.when(F.col("asset_id") == LEADER, F.col("market_cap"))).alias("cap1"),
        F.max(F.when(F.col("asset_id") == RUNNER_UP, F.col("market_cap"))).alias("cap2"),
    )


def altcoin_cap_ratio(spark: SparkSession, root: str) -> DataFrame:
    """(total cap - (leader + runner-up caps)) / leader cap per snapshot, matched by date label."""
    prepare(spark)
    snaps = parsed_snapshots(spark, root).select("snapshot_id", "date", "data_quote_USD_total_market_cap")
    caps = leader_caps(daily_closes(spark, root))
    joined = snaps.join(caps, "date", "left")
    ratio = F.when(
        F.col("cap1") != 0,
        (F.col("data_quote_USD_total_market_cap") - (F.col("cap1") + F.col("cap2"))) / F.col("cap1"),
    )
    out = joined.select("snapshot_id", "date", ratio.alias("total_three_divided_btc"))
    return store(out, spark, root, "altcoin_cap_ratio")


def global_daily(rows: DataFrame) -> DataFrame:
    """One row per date; each measure from the latest instant that has it (ties: greatest value)."""
    return rows.groupBy("date").agg(*[latest_value(c, "status_ts").alias(c) for c in SNAPSHOT_COLUMNS])


def daily_global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One global-market row per day from all snapshots, each measure from the latest snapshot with it."""
    prepare(spark)
    return global_daily(parsed_snapshots(spark, root))


def snapshot_reruns(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot instants delivered more than once (compared as instants, whatever the digits)."""
    prepare(spark)
    rows = parsed_snapshots(spark, root)
    grouped = rows.groupBy("status_ts").agg(
        F.first("date").alias("date"), F.count("*").alias("snapshots"), F.min("snapshot_id").alias("first_snapshot_id")
    )
    return grouped.where(F.col("snapshots") >= 2)


def cap_dominance_from_points(spark: SparkSession, root: str) -> DataFrame:
    """Daily total market cap and the dominance of the two largest assets, from per-asset closes."""
    daily = daily_closes(spark, root)
    agg = daily.groupBy("date").agg(
        F.sum("market_cap").alias("total_market_cap"),
        F.count("market_cap").alias("_caps"),
        F.max(F.when(F.col("asset_id") == LEADER, F.col("market_cap"))).alias("_cap1"),
        F.max(F.when(F.col("asset_id") == RUNNER_UP, F.col("market_cap"))).alias("_cap2"),
    ).where(F.col("_caps") > 0)
    out = agg.select(
        "date", "total_market_cap",
        F.try_divide(100 * F.col("_cap1"), "total_market_cap").alias("btc_dominance"),
        F.try_divide(100 * F.col("_cap2"), "total_market_cap").alias("eth_dominance"),
    )
    return out.withColumn("others_dominance", 100 - (F.col("btc_dominance") + F.col("eth_dominance")))


def daily_market_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per day joining leader prices, market totals, sentiment and the valuation ratio.

    Every source is already one row per date, so the full outer joins are
    between small daily tables.
    """
    prepare(spark)
    daily = daily_closes(spark, root).where(F.col("asset_id").isin(LEADER, RUNNER_UP))
    prices = daily.groupBy("date").agg(
        F.max(F.when(F.col("asset_id") == LEADER, F.col("price"))).alias("btc_price"),
        F.max(F.when(F.col("asset_id") == RUNNER_UP, F.col("price"))).alias("eth_price"),
    )
    totals = global_daily(parsed_snapshots(spark, root)).select(
        "date",
        F.col("data_quote_USD_total_market_cap").alias("total_market_cap"),
        F.col("data_btc_dominance").alias("btc_dominance"),
    )
    readings = sentiment_readings(sentiment_frame(spark, root)).where(F.col("index_name") == SENTIMENT_INDEX)
    fear = latest_readings(readings).select("date", F.col("numeric_sentiment").alias("fear_greed"))
    metric = asset_metric_frame(spark, root).where(
        (F.col("asset") == VALUATION_ASSET) & F.col("mvrv").isNotNull() & F.col("date").isNotNull()
    )
    mvrv = latest_by(metric, ["asset", "date"], ["fetched_at", "mvrv"], ["mvrv"]).select("date", "mvrv")
    out = prices.join(totals, "date", "full").join(fear, "date", "full").join(mvrv, "date", "full")
    return out.select("date", "btc_price", "eth_price", "total_market_cap", "btc_dominance", "fear_greed", "mvrv")


# --- reference SQL (DuckDB) ---------------------------------------------------

OTHERS_DOMINANCE_SQL = f"""
SELECT snapshot_id, date, data_eth_dominance, data_btc_dominance,
       100 - (data_eth_dominance + data_btc_dominance) AS others_dominance
FROM ({GLOBAL_ROWS_SQL})
"""

_LEADER_CAPS_SQL = f"""
SELECT date, max(market_cap) FILTER (WHERE asset_id = {LEADER}) AS cap1,
       max(market_cap) FILTER (WHERE asset_id = {RUNNER_UP}) AS cap2
FROM ({DAILY_CLOSE_SQL}) WHERE asset_id IN ({LEADER}, {RUNNER_UP}) GROUP BY date
"""

ALTCOIN_CAP_RATIO_SQL = f"""
SELECT g.snapshot_id, g.date,
       CASE WHEN c.cap1 <> 0 THEN (g.data_quote_USD_total_market_cap - (c.cap1 + c.cap2)) / c.cap1 END AS total_three_divided_btc
FROM ({GLOBAL_ROWS_SQL}) g LEFT JOIN ({_LEADER_CAPS_SQL}) c ON c.date = g.date
"""

DAILY_GLOBAL_METRICS_SQL = f"""
SELECT date, {", ".join(f"{sql_latest(c, 'status_ts')} AS {c}" for c in SNAPSHOT_COLUMNS)}
FROM ({GLOBAL_ROWS_SQL}) GROUP BY date
"""

SNAPSHOT_RERUNS_SQL = f"""
SELECT status_ts, min(date) AS date, count(*) AS snapshots, min(snapshot_id) AS first_snapshot_id
FROM ({GLOBAL_ROWS_SQL}) GROUP BY status_ts HAVING count(*) >= 2
"""

CAP_DOMINANCE_SQL = f"""
SELECT date, total, 100 * cap1 / total AS btc_dominance, 100 * cap2 / total AS eth_dominance,
       100 - (100 * cap1 / total + 100 * cap2 / total) AS others_dominance
FROM (SELECT date, sum(market_cap) AS total, count(market_cap) AS caps,
             max(market_cap) FILTER (WHERE asset_id = {LEADER}) AS cap1,
             max(market_cap) FILTER (WHERE asset_id = {RUNNER_UP}) AS cap2
      FROM ({DAILY_CLOSE_SQL}) GROUP BY date)
WHERE caps > 0
""".replace("SELECT date, total,", "SELECT date, total AS total_market_cap,")

DAILY_MARKET_TABLE_SQL = f"""
WITH prices AS (
  SELECT date, max(price) FILTER (WHERE asset_id = {LEADER}) AS btc_price,
         max(price) FILTER (WHERE asset_id = {RUNNER_UP}) AS eth_price
  FROM ({DAILY_CLOSE_SQL}) WHERE asset_id IN ({LEADER}, {RUNNER_UP}) GROUP BY date),
totals AS (
  SELECT date, data_quote_USD_total_market_cap AS total_market_cap, data_btc_dominance AS btc_dominance
  FROM ({DAILY_GLOBAL_METRICS_SQL})),
fear AS (
  SELECT date, numeric_sentiment AS fear_greed FROM ({INGEST_SENTIMENT_INDEX_SQL}) WHERE index_name = '{SENTIMENT_INDEX}'),
mvrv AS (SELECT date, mvrv FROM ({INGEST_ASSET_METRIC_SQL}) WHERE asset = '{VALUATION_ASSET}'),
dates AS (SELECT date FROM prices UNION SELECT date FROM totals UNION SELECT date FROM fear UNION SELECT date FROM mvrv)
SELECT d.date, p.btc_price, p.eth_price, t.total_market_cap, t.btc_dominance, f.fear_greed, m.mvrv
FROM dates d LEFT JOIN prices p USING (date) LEFT JOIN totals t USING (date)
     LEFT JOIN fear f USING (date) LEFT JOIN mvrv m USING (date)
"""
