"""Research jobs on the collected feeds: strategy tests, price forecasts and what moves before prices."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.research import crossover_sweep, forecast_bands, lagged_correlations
from candlewick.operators.smoothing import EMA_SPANS
from candlewick.operators.windows import series_window
from candlewick.plans.common import DAILY_CLOSE_SQL, daily_closes
from candlewick.plans.context import INDEX_TICKER, SENTIMENT_INDEX, VALUED_ASSET
from candlewick.plans.feeds import (
    INGEST_ASSET_METRIC_SQL,
    INGEST_DAILY_CLOSES_SQL,
    INGEST_SENTIMENT_INDEX_SQL,
    asset_metric_rows,
    exchange_closes,
    latest_readings,
    sentiment_frame,
    sentiment_readings,
)
from candlewick.plans.indicators import EMA_COLUMNS, RECURSIVE_SQL, series
from candlewick.plans.ledger import BLOCK_TOTALS_SQL, daily_transaction_totals
from candlewick.plans.prices import daily_returns
from candlewick.session import resolve_as_of
from candlewick.sources.tables import read_table

STABLECOIN = 3
FORECAST_DAYS = 180


def crossover_strategy_sweep(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """What each pair of exponential averages would have earned as a crossover strategy, for each asset.

    One row per asset and pair: final equity, what buying and holding gave, the number of
    purchases and the deepest fall from a peak.
    """
    return crossover_sweep(series(spark, root, resolve_as_of(spark, as_of)))


def price_band_forecast(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each asset's price as forecast seven days ahead with an 80 percent band, beside the actual one.

    Covers the last 180 closed days, so the band can be judged. A forecast rests on prices that were
    known seven days before its date, so later ones never change it.
    """
    as_of = resolve_as_of(spark, as_of)
    first, last = (date.fromisoformat(as_of) - timedelta(days=n) for n in (FORECAST_DAYS, 1))
    return forecast_bands(series(spark, root, as_of), first.isoformat(), last.isoformat())


def factor_values(spark: SparkSession, root: str) -> DataFrame:
    """The feeds that may lead prices, one value per factor and day: ``(factor, date, value)``."""
    sentiment = latest_readings(sentiment_readings(sentiment_frame(spark, root))).where(F.col("index_name") == SENTIMENT_INDEX)
    blocks = read_table(spark, root, "blocks", ["block_hash", "chain", "timestamp", "transaction_count"])
    factors = {
        "fear_greed": (sentiment, "value"),
        "mvrv": (asset_metric_rows(spark, root).where(F.col("asset") == VALUED_ASSET), "mvrv"),
        "index": (exchange_closes(spark, root).where(F.col("ticker") == INDEX_TICKER), "close"),
        "transactions": (daily_transaction_totals(blocks).groupBy("date").agg(F.sum("total_transactions").alias("total")), "total"),
        "stablecoin": (daily_closes(spark, root).where(F.col("asset_id") == STABLECOIN), "market_cap"),
    }
    rows = [frame.select(F.lit(name).alias("factor"), "date", F.col(value).cast("double").alias("value")) for name, (frame, value) in factors.items()]
    return reduce(DataFrame.unionByName, rows).where(F.col("value").isNotNull())


def feed_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """How each feed's daily change correlates with each asset's return on the same day and up to 30 days later."""
    by_day = series_window(["factor"])
    change = F.when(F.datediff("date", F.lag("date").over(by_day)) == 1, F.col("value") - F.lag("value").over(by_day))
    changes = factor_values(spark, root).select("factor", "date", change.alias("change"))
    return lagged_correlations(daily_returns(spark, root), changes)


# --- reference SQL (DuckDB) ---------------------------------------------------

CROSSOVER_SWEEP_SQL = RECURSIVE_SQL + f"""
, averages AS (
  SELECT asset_id, date, price, unnest({sorted(EMA_SPANS)}) AS span, unnest([{', '.join(EMA_COLUMNS)}]) AS ema
  FROM full_ind WHERE asset_id IN (SELECT asset_id FROM s GROUP BY asset_id HAVING min(price) > 0 AND count(*) > 1)),
steps AS (
  SELECT q.asset_id, q.span AS fast, t.span AS slow, q.date, q.price, q.ema - t.ema > 1e-9 * t.ema AS above,
         lead(q.price) OVER (PARTITION BY q.asset_id, q.span, t.span ORDER BY q.date) AS later
  FROM averages q JOIN averages t ON t.asset_id = q.asset_id AND t.date = q.date AND q.span < t.span),
held AS (
  SELECT *, lag(above) OVER w AS before, product(CASE WHEN above THEN later / price ELSE 1 END) OVER w AS equity
  FROM steps WHERE later IS NOT NULL WINDOW w AS (PARTITION BY asset_id, fast, slow ORDER BY date)),
peaks AS (SELECT *, greatest(1, max(equity) OVER (PARTITION BY asset_id, fast, slow ORDER BY date)) AS peak FROM held)
SELECT asset_id, fast, slow, last(equity ORDER BY date) AS equity, last(later ORDER BY date) / first(price ORDER BY date) AS buy_hold,
       count(*) FILTER (WHERE above AND before IS NOT TRUE) AS trades, max(1 - equity / peak) AS max_drawdown
FROM peaks GROUP BY asset_id, fast, slow
"""

FEED_LEAD_LAG_SQL = f"""
WITH closes AS ({DAILY_CLOSE_SQL}),
factors AS (
  SELECT 'fear_greed' AS factor, date, CAST(value AS DOUBLE) AS v FROM ({INGEST_SENTIMENT_INDEX_SQL}) WHERE index_name = '{SENTIMENT_INDEX}'
  UNION ALL SELECT 'mvrv', date, mvrv FROM ({INGEST_ASSET_METRIC_SQL}) WHERE asset = '{VALUED_ASSET}'
  UNION ALL SELECT 'index', date, close FROM ({INGEST_DAILY_CLOSES_SQL}) WHERE ticker = '{INDEX_TICKER}'
  UNION ALL SELECT 'transactions', date, sum(total_transactions) FROM ({BLOCK_TOTALS_SQL}) GROUP BY date
  UNION ALL SELECT 'stablecoin', date, market_cap FROM closes WHERE asset_id = {STABLECOIN}),
changes AS (SELECT b.factor, b.date, b.v - a.v AS x FROM factors a JOIN factors b ON b.factor = a.factor AND b.date = a.date + 1 WHERE b.v - a.v IS NOT NULL),
returns AS (
  SELECT b.asset_id, b.date, b.price / a.price - 1 AS y FROM closes a JOIN closes b ON b.asset_id = a.asset_id AND b.date = a.date + 1
  WHERE a.price <> 0 AND b.price IS NOT NULL),
lags AS (SELECT factor, unnest(range(31)) AS lag_days, date, x FROM changes)
SELECT asset_id, factor, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM lags JOIN returns ON returns.date = lags.date + CAST(lag_days AS INTEGER)
GROUP BY asset_id, factor, lag_days HAVING count(*) > 1
"""
