"""The whole daily dataflow: ingest every feed, rebuild base and derived tables, analyse and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlewick.plans import feeds, indicators, ledger, market, prices, reports, weekly
from candlewick.plans.common import reuse_daily_close
from candlewick.session import resolve_as_of

# Jobs in dependency order: feeds, then the daily price table every derived
# table reads, then indicators and market measures, then signals and reports.
FEED_JOBS = (
    ("market_chart_daily", feeds.ingest_market_chart),
    ("stablecoin_daily", feeds.ingest_stablecoin),
    ("price_history", feeds.price_history_upsert),
    ("global_metrics", feeds.ingest_global_metrics),
    ("sentiment_index", feeds.ingest_sentiment_index),
    ("asset_metric", feeds.ingest_asset_metric),
    ("macro_series", feeds.ingest_macro_series),
    ("daily_closes", feeds.ingest_daily_closes),
    ("blocks", ledger.land_blocks),
)
DERIVED_JOBS = (
    ("moving_averages", indicators.moving_averages_table),
    ("ema", indicators.ema_table),
    ("macd", indicators.macd_table),
    ("rsi", indicators.rsi_table),
    ("bollinger", indicators.bollinger_table),
    ("fifty_week", weekly.fifty_week_table),
    ("others_dominance", market.others_dominance),
    ("altcoin_cap_ratio", market.altcoin_cap_ratio),
    ("daily_transactions", ledger.daily_transactions),
    ("prices_csv", prices.prices_csv_export),
)
TAKES_AS_OF = {"moving_averages", "ema", "macd", "rsi", "bollinger", "daily_transactions"}


def daily_refresh(spark: SparkSession, root: str, as_of: str | None = None, run_time: str | None = None) -> DataFrame:
    """Run every job once and return ``(step, table, rows)`` for what was written.

    The raw points are aggregated once into the stored daily-close table; every
    derived job then reads that table. Row counts are the only values that
    reach the driver.
    """
    as_of = resolve_as_of(spark, as_of)
    results = []
    for table, job in FEED_JOBS:
        results.append(("ingest", table, job(spark, root).count()))
    daily = prices.daily_close_from_points(spark, root)
    results.append(("base", "daily_close", daily.count()))
    with reuse_daily_close(root, daily):
        for table, job in DERIVED_JOBS:
            out = job(spark, root, as_of=as_of) if table in TAKES_AS_OF else job(spark, root)
            results.append(("derived", table, out.count()))
        results.append(("report", "report_log", reports.report_log_append(spark, root, as_of=as_of, run_time=run_time).count()))
    schema = T.StructType([
        T.StructField("step", T.StringType()), T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())
    ])
    return spark.createDataFrame(results, schema)


__all__ = ["daily_refresh"]
