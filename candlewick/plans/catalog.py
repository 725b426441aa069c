"""Reference SQL of each job, with the key its rows are unique on.

Used by the test-suite to check each job against DuckDB over the same landed
tables; jobs whose result is approximate, learned or free-form text have none.
"""

from __future__ import annotations

from candlewick.plans import common, context, dashboard, feeds, indicators, ledger, macro, market, prices, reports, research, upkeep, weekly
from candlewick.streaming import jobs as streams

REFERENCE_SQL = {
    "daily_close_from_points": (prices.daily_close_from_points, common.DAILY_CLOSE_SQL, ["asset_id", "date"]),
    "moving_averages_table": (indicators.moving_averages_table, indicators.MOVING_AVERAGES_SQL, ["asset_id", "date"]),
    "ema_table": (indicators.ema_table, indicators.EMA_TABLE_SQL, ["asset_id", "date"]),
    "macd_table": (indicators.macd_table, indicators.MACD_TABLE_SQL, ["asset_id", "date"]),
    "rsi_table": (indicators.rsi_table, indicators.RSI_TABLE_SQL, ["asset_id", "date"]),
    "bollinger_table": (indicators.bollinger_table, indicators.BOLLINGER_TABLE_SQL, ["asset_id", "date"]),
    "weekly_closes": (weekly.weekly_closes, weekly.WEEKLY_CLOSES_SQL, ["ticker", "week_end"]),
    "fifty_week_table": (weekly.fifty_week_table, weekly.FIFTY_WEEK_TABLE_SQL, ["ticker", "date"]),
    "trailing_volume_mean": (indicators.trailing_volume_mean, indicators.TRAILING_VOLUME_SQL, ["asset_id", "date"]),
    "indicator_panel": (indicators.indicator_panel, indicators.INDICATOR_PANEL_SQL, ["asset_id", "date"]),
    "stored_indicator_panel": (indicators.stored_indicator_panel, indicators.INDICATOR_PANEL_SQL, ["asset_id", "date"]),
    "ingest_market_chart": (feeds.ingest_market_chart, feeds.INGEST_MARKET_CHART_SQL, ["asset_id", "date"]),
    "ingest_stablecoin": (feeds.ingest_stablecoin, feeds.INGEST_STABLECOIN_SQL, ["asset_id", "date"]),
    "ingest_global_metrics": (feeds.ingest_global_metrics, feeds.INGEST_GLOBAL_METRICS_SQL, ["snapshot_id"]),
    "ingest_sentiment_index": (feeds.ingest_sentiment_index, feeds.INGEST_SENTIMENT_INDEX_SQL, ["index_name", "date"]),
    "ingest_asset_metric": (feeds.ingest_asset_metric, feeds.INGEST_ASSET_METRIC_SQL, ["asset", "date"]),
    "ingest_macro_series": (feeds.ingest_macro_series, feeds.INGEST_MACRO_SERIES_SQL, ["series_id", "date"]),
    "ingest_daily_closes": (feeds.ingest_daily_closes, feeds.INGEST_DAILY_CLOSES_SQL, ["ticker", "date"]),
    "daily_transactions": (ledger.daily_transactions, ledger.DAILY_TRANSACTIONS_SQL, ["chain", "date"]),
    "payload_quarantine": (feeds.payload_quarantine, feeds.PAYLOAD_QUARANTINE_SQL, ["feed", "record_id"]),
    "price_history_upsert": (feeds.price_history_upsert, feeds.PRICE_HISTORY_UPSERT_SQL, ["asset_id", "date"]),
    "others_dominance": (market.others_dominance, market.OTHERS_DOMINANCE_SQL, ["snapshot_id"]),
    "altcoin_cap_ratio": (market.altcoin_cap_ratio, market.ALTCOIN_CAP_RATIO_SQL, ["snapshot_id"]),
    "daily_global_metrics": (market.daily_global_metrics, market.DAILY_GLOBAL_METRICS_SQL, ["date"]),
    "snapshot_reruns": (market.snapshot_reruns, market.SNAPSHOT_RERUNS_SQL, ["status_ts"]),
    "cap_dominance_from_points": (market.cap_dominance_from_points, market.CAP_DOMINANCE_SQL, ["date"]),
    "daily_market_table": (market.daily_market_table, market.DAILY_MARKET_TABLE_SQL, ["date"]),
    "yoy_percent_change": (macro.yoy_percent_change, macro.YOY_PERCENT_CHANGE_SQL, ["series_id", "date"]),
    "first_n_observations": (macro.first_n_observations, macro.FIRST_N_OBSERVATIONS_SQL, ["series_id", "date"]),
    "latest_sentiment_readings": (feeds.latest_sentiment_readings, feeds.LATEST_SENTIMENT_READINGS_SQL, ["index_name", "date"]),
    "macro_vintage_as_of": (macro.macro_vintage_as_of, macro.MACRO_VINTAGE_AS_OF_SQL, ["series_id", "date"]),
    "dedupe_chart_points": (
        prices.dedupe_chart_points, prices.DEDUPE_CHART_POINTS_SQL,
        ["asset_id", "ts_ms", "price", "market_cap", "total_volume", "fetched_at"],
    ),
    "late_point_revisions": (prices.late_point_revisions, prices.LATE_POINT_REVISIONS_SQL, ["asset_id", "date"]),
    "series_gaps": (prices.series_gaps, prices.SERIES_GAPS_SQL, ["asset_id", "gap_start"]),
    "block_reorgs": (ledger.block_reorgs, ledger.BLOCK_REORGS_SQL, ["chain", "number"]),
    "land_blocks": (ledger.land_blocks, ledger.LAND_BLOCKS_SQL, ["block_hash"]),
    "prices_csv_export": (prices.prices_csv_export, prices.PRICES_CSV_EXPORT_SQL, ["asset_id", "date"]),
    "dashboard_chart_window": (prices.dashboard_chart_window, prices.DASHBOARD_CHART_WINDOW_SQL, ["asset_id", "date"]),
    "stream_snapshots": (streams.stream_snapshots, streams.STREAM_SNAPSHOTS_SQL, ["snapshot_id"]),
    "stream_daily_close": (streams.stream_daily_close, streams.STREAM_DAILY_CLOSE_SQL, ["asset_id", "date"]),
    "stream_daily_transactions": (
        streams.stream_daily_transactions, streams.STREAM_DAILY_TRANSACTIONS_SQL, ["chain", "date"]
    ),
    "stream_sentiment_readings": (
        streams.stream_sentiment_readings, streams.STREAM_SENTIMENT_READINGS_SQL, ["index_name", "date"]
    ),
    "stream_point_landing": (
        streams.stream_point_landing, streams.STREAM_POINT_LANDING_SQL,
        ["asset_id", "ts_ms", "price", "market_cap", "total_volume", "fetched_at"],
    ),
    "ema_incremental_update": (indicators.ema_incremental_update, indicators.EMA_INCREMENTAL_SQL, ["asset_id", "date"]),
    "tick_ema": (prices.tick_ema, prices.TICK_EMA_SQL, ["asset_id", "ts_ms", "price"]),
    "indicator_analysis": (reports.indicator_analysis, reports.INDICATOR_ANALYSIS_SQL, ["asset_id"]),
    "signal_history": (reports.signal_history, reports.SIGNAL_HISTORY_SQL, ["asset_id", "date"]),
    "sentiment_changes": (reports.sentiment_changes, reports.SENTIMENT_CHANGES_SQL, ["asset_id", "date"]),
    "ema_crossovers": (indicators.ema_crossovers, indicators.EMA_CROSSOVERS_SQL, ["asset_id", "date"]),
    "signal_backtest": (reports.signal_backtest, reports.SIGNAL_BACKTEST_SQL, ["asset_id", "sentiment"]),
    "market_breadth": (indicators.market_breadth, indicators.MARKET_BREADTH_SQL, ["date"]),
    "daily_top_movers": (prices.daily_top_movers, prices.DAILY_TOP_MOVERS_SQL, ["date", "rank"]),
    "hourly_candles": (prices.hourly_candles, prices.HOURLY_CANDLES_SQL, ["asset_id", "hour"]),
    "vintage_revisions": (macro.vintage_revisions, macro.VINTAGE_REVISIONS_SQL, ["series_id", "date", "realtime_start"]),
    "stablecoin_supply_changes": (feeds.stablecoin_supply_changes, feeds.STABLECOIN_SUPPLY_CHANGES_SQL, ["asset_id", "date"]),
    "market_context_as_of": (context.market_context_as_of, context.MARKET_CONTEXT_SQL, ["asset_id", "date"]),
    "repair_late_indicators": (upkeep.repair_late_indicators, upkeep.REPAIR_LATE_INDICATORS_SQL, ["asset_id", "date"]),
    "backfill_feeds": (upkeep.backfill_feeds, upkeep.BACKFILL_FEEDS_SQL, ["feed", "series", "date"]),
    "feed_freshness": (upkeep.feed_freshness, upkeep.FEED_FRESHNESS_SQL, ["feed", "series"]),
    "dashboard_pages_export": (dashboard.dashboard_pages_export, dashboard.DASHBOARD_PAGES_SQL, ["page", "asset_id", "date", "measure"]),
    "crossover_strategy_sweep": (research.crossover_strategy_sweep, research.CROSSOVER_SWEEP_SQL, ["asset_id", "fast", "slow"]),
    "compact_price_versions": (upkeep.compact_price_versions, upkeep.PRICE_VERSIONS_SQL, ["asset_id", "date", "known_on"]),
    "feed_lead_lag": (research.feed_lead_lag, research.FEED_LEAD_LAG_SQL, ["asset_id", "factor", "lag_days"]),
    "stream_live_signals": (streams.stream_live_signals, streams.STREAM_LIVE_SIGNALS_SQL, ["asset_id"]),
    "weekly_closes_from_points": (weekly.weekly_closes_from_points, weekly.WEEKLY_CLOSES_FROM_POINTS_SQL, ["asset_id", "week_end"]),
}
