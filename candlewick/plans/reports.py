"""Signals, votes and reports over the indicator panel of every asset."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.signals import report_log_entry, report_text, with_interpretations, with_signals, with_votes
from candlewick.operators.windows import following, previous
from candlewick.plans.common import stored_path
from candlewick.plans.indicators import RECURSIVE_SQL, panel_frame, with_volume_average
from candlewick.session import resolve_as_of
from candlewick.sinks import append_table
from candlewick.sources.tables import read_table

SIGNAL_COLUMNS = ("sma_signal", "ema_signal", "rsi_signal", "macd_signal", "bollinger_signal", "volume_signal")


def scored_panel(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Every panel row with its seven-row volume average, six family labels and votes."""
    return scored_rows(panel_frame(spark, root, as_of))


def scored_rows(panel: DataFrame) -> DataFrame:
    """Any panel's rows with their labels and votes."""
    return with_votes(with_signals(with_volume_average(panel)))


def latest_rows(df: DataFrame) -> DataFrame:
    """Each asset's most recent row (the frame is already partitioned by asset)."""
    rn = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("date")))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def indicator_analysis(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each asset's latest panel row scored into the six signal families of the report."""
    scored = scored_panel(spark, root, resolve_as_of(spark, as_of))
    return latest_rows(scored).select("asset_id", "date", "price", *SIGNAL_COLUMNS)


def signal_history(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Family votes, bullish percentage and overall sentiment for every panel row."""
    scored = scored_panel(spark, root, resolve_as_of(spark, as_of))
    return scored.select(
        "asset_id", "date", F.col("bullish").cast("int").alias("bullish"),
        F.col("bearish").cast("int").alias("bearish"), F.col("bullish_pct").cast("double").alias("bullish_pct"), "sentiment",
    )


def sentiment_changes(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Days on which an asset's overall sentiment differs from its previous panel day."""
    history = signal_history(spark, root, as_of).withColumn("previous_sentiment", previous("sentiment", ["asset_id"]))
    changed = history.where(F.col("previous_sentiment").isNotNull() & (F.col("previous_sentiment") != F.col("sentiment")))
    return changed.select("asset_id", "date", "previous_sentiment", "sentiment")


def signal_backtest(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """How each asset's price moved on its next closed day after each overall sentiment.

    The panel holds every closed day of its window, so the next series row of a
    panel row is the next panel row; the last one has no next day before
    ``as_of`` and drops out.
    """
    scored = scored_panel(spark, root, resolve_as_of(spark, as_of))
    moved = scored.withColumn("_next", following("price", ["asset_id"]))
    moved = moved.where(F.col("_next").isNotNull() & (F.col("price") != 0))
    moved = moved.withColumn("next_return", F.col("_next") / F.col("price") - 1)
    return moved.groupBy("asset_id", "sentiment").agg(
        F.count("*").alias("days"),
        F.count(F.when(F.col("next_return") > 0, 1)).alias("up_days"),
        F.avg("next_return").alias("mean_next_return"),
    )


def analysed(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Latest scored row per asset with formatted values and the asset's display name."""
    latest = with_interpretations(latest_rows(scored_panel(spark, root, as_of)))
    assets = read_table(spark, root, "assets", ["asset_id", "symbol", "name"])
    title = F.coalesce(F.nullif(F.trim("name"), F.lit("")), F.trim("symbol"), F.col("asset_id").cast("string"))
    return latest.join(assets.select("asset_id", title.alias("title")), "asset_id", "left")


def indicator_report_text(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each asset's latest analysis rendered as the fixed-layout text report."""
    rows = analysed(spark, root, resolve_as_of(spark, as_of))
    return rows.select("asset_id", "date", report_text(F.coalesce("title", F.lit("Asset"))).alias("report"))


def report_log_append(spark: SparkSession, root: str, as_of: str | None = None, run_time: str | None = None) -> DataFrame:
    """Append this run's reports, stamped with the run time, to the log; returns the whole log as lines of text.

    The log holds one entry per run and asset, written by all tasks, and is put in the order of
    both when it is read.
    """
    run_time = run_time or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    rows = analysed(spark, root, resolve_as_of(spark, as_of))
    entry = report_log_entry(F.coalesce("title", F.lit("Asset")), F.lit(run_time))
    log = append_table(rows.select(F.lit(run_time).alias("run_time"), "asset_id", entry.alias("entry")), stored_path(spark, root, "report_entries"))
    return log.orderBy("run_time", "asset_id").select(F.explode(F.split("entry", "\n")).alias("value"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_VOTES_SQL = """
, scored AS (
  SELECT *,
    CASE WHEN price > sma_10 THEN 'BULLISH (above SMA-10)' ELSE 'BEARISH (below SMA-10)' END || '; ' ||
    CASE WHEN price > sma_20 THEN 'BULLISH (above SMA-20)' ELSE 'BEARISH (below SMA-20)' END || '; ' ||
    CASE WHEN price > sma_50 THEN 'BULLISH (above SMA-50)' ELSE 'BEARISH (below SMA-50)' END AS sma_signal,
    CASE WHEN price > ema_20 THEN 'BULLISH (above EMA-20)' ELSE 'BEARISH (below EMA-20)' END || '; ' ||
    CASE WHEN ema_12 > ema_26 THEN 'BULLISH (EMA-12 > EMA-26)' ELSE 'BEARISH (EMA-12 < EMA-26)' END AS ema_signal,
    CASE WHEN rsi_14 > 70 THEN 'BEARISH (Overbought)' WHEN rsi_14 < 30 THEN 'BULLISH (Oversold)'
         WHEN rsi_14 > 50 THEN 'BULLISH (Above midline)' ELSE 'BEARISH (Below midline)' END AS rsi_signal,
    CASE WHEN macd_line > signal_line THEN 'BULLISH (MACD above signal)' ELSE 'BEARISH (MACD below signal)' END || '; ' ||
    CASE WHEN histogram > 0 THEN 'BULLISH (Positive histogram)' ELSE 'BEARISH (Negative histogram)' END AS macd_signal,
    CASE WHEN percent_b > 0.8 THEN 'BEARISH (Near upper band - overbought)'
         WHEN percent_b < 0.2 THEN 'BULLISH (Near lower band - oversold)'
         WHEN percent_b > 0.5 THEN 'BULLISH (Above middle band)' ELSE 'BEARISH (Below middle band)' END AS bollinger_signal,
    CASE WHEN total_volume > volume_avg_7 THEN 'BULLISH (Above average volume)'
         ELSE 'BEARISH (Below average volume)' END AS volume_signal
  FROM panel_vol
), voted AS (
  SELECT *,
    (CAST(contains(sma_signal, 'BULLISH') AS INTEGER) + CAST(contains(ema_signal, 'BULLISH') AS INTEGER)
     + CAST(contains(rsi_signal, 'BULLISH') AS INTEGER) + CAST(contains(macd_signal, 'BULLISH') AS INTEGER)
     + CAST(contains(bollinger_signal, 'BULLISH') AS INTEGER) + CAST(contains(volume_signal, 'BULLISH') AS INTEGER)) AS bullish,
    (CAST(contains(sma_signal, 'BEARISH') AS INTEGER) + CAST(contains(ema_signal, 'BEARISH') AS INTEGER)
     + CAST(contains(rsi_signal, 'BEARISH') AS INTEGER) + CAST(contains(macd_signal, 'BEARISH') AS INTEGER)
     + CAST(contains(bollinger_signal, 'BEARISH') AS INTEGER) + CAST(contains(volume_signal, 'BEARISH') AS INTEGER)) AS bearish
  FROM scored
), history AS (
  SELECT *, 100.0 * bullish / (bullish + bearish) AS bullish_pct,
    CASE WHEN 100.0 * bullish / (bullish + bearish) >= 70 THEN 'STRONGLY BULLISH'
         WHEN 100.0 * bullish / (bullish + bearish) >= 60 THEN 'BULLISH'
         WHEN 100.0 * bullish / (bullish + bearish) >= 40 THEN 'NEUTRAL'
         WHEN 100.0 * bullish / (bullish + bearish) >= 30 THEN 'BEARISH'
         ELSE 'STRONGLY BEARISH' END AS sentiment
  FROM voted
)
"""

SIGNAL_HISTORY_SQL = RECURSIVE_SQL + _VOTES_SQL + (
    "SELECT asset_id, date, bullish, bearish, bullish_pct, sentiment FROM history"
)
LATEST_SIGNALS_SQL = RECURSIVE_SQL + _VOTES_SQL + """
SELECT asset_id, date, price, bullish, bearish, bullish_pct, sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS k FROM history) WHERE k = 1
"""
INDICATOR_ANALYSIS_SQL = RECURSIVE_SQL + _VOTES_SQL + """
SELECT asset_id, date, price, sma_signal, ema_signal, rsi_signal, macd_signal, bollinger_signal, volume_signal
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS k FROM history) WHERE k = 1
"""
SENTIMENT_CHANGES_SQL = RECURSIVE_SQL + _VOTES_SQL + """
SELECT asset_id, date, previous_sentiment, sentiment FROM (
  SELECT asset_id, date, sentiment, lag(sentiment) OVER (PARTITION BY asset_id ORDER BY date) AS previous_sentiment
  FROM history)
WHERE previous_sentiment IS NOT NULL AND previous_sentiment <> sentiment
"""
SIGNAL_BACKTEST_SQL = RECURSIVE_SQL + _VOTES_SQL + """
, moves AS (
  SELECT h.asset_id, h.sentiment, n.price / h.price - 1 AS next_return
  FROM history h JOIN s n ON n.asset_id = h.asset_id AND n.rn = h.rn + 1
  WHERE h.price <> 0
)
SELECT asset_id, sentiment, count(*) AS days, count(*) FILTER (WHERE next_return > 0) AS up_days,
       avg(next_return) AS mean_next_return
FROM moves GROUP BY asset_id, sentiment
"""


def analysis_records(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each asset's latest analysis as one record: date, price, the six families in report order, summary."""
    from candlewick.operators.signals import analysis_record

    rows = with_interpretations(latest_rows(scored_panel(spark, root, resolve_as_of(spark, as_of))))
    return rows.select("asset_id", "date", "price", analysis_record().alias("indicators"), "summary")
