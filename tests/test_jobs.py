"""Jobs whose result is approximate, learned, rendered or stateful, checked by their properties."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from candlewick.plans import feeds, indicators, learning, ledger, prices, refresh, reports
from candlewick.plans.common import DAILY_CLOSE_SQL
from tests.compare import duckdb_result


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = prices.approx_volume_quantiles(spark, sf001).toPandas().set_index("asset_id")
    daily = duckdb_result(sf001, DAILY_CLOSE_SQL)
    daily = daily[daily.total_volume.notna()]
    assert set(got.index) == set(daily.asset_id)
    for asset, vols in daily.groupby("asset_id").total_volume:
        ordered = sorted(vols)
        n = len(ordered)
        assert got.loc[asset, "days"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got.loc[asset, col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9


def test_direction_classifier_scores_held_out_days(spark, sf001):
    out = learning.direction_classifier(spark, sf001).toPandas()
    assert len(out) > 0
    assert out.probability_up.between(0, 1).all()
    assert (out.date >= pd.Timestamp("2024-07-05").date()).all()
    assert set(out.predicted_up.unique()) <= {0, 1}
    assert ((out.predicted_up == out.actual_up) == out.correct).all()


def test_report_text_layout(spark, sf0001):
    rep = reports.indicator_report_text(spark, sf0001).collect()
    analysis = reports.indicator_analysis(spark, sf0001).collect()
    assert len(rep) == len(analysis) > 0
    text = rep[0]["report"]
    lines = text.split("\n")
    assert lines[0].endswith("Technical Analysis Report")
    assert lines[1].startswith("Date: ") and lines[2].startswith("Current Price: $")
    assert lines[3] == "=" * 80
    for title in ("MOVING AVERAGES:", "EXPONENTIAL MOVING AVERAGES:", "RSI:", "MACD:", "BOLLINGER BANDS:", "VOLUME:"):
        assert title in lines
    assert any(line.startswith("SUMMARY: Technical analysis shows ") for line in lines)
    assert lines[-1] == "=" * 80


def test_report_log_keeps_earlier_runs(spark, sf0001, fresh_warehouse):
    first = reports.report_log_append(spark, sf0001, run_time="2025-01-01 09:00:00").count()
    log = reports.report_log_append(spark, sf0001, run_time="2025-01-02 09:00:00")
    assert log.count() == 2 * first
    titles = [r["value"] for r in log.collect() if r["value"].startswith(("Analysis Date: ", "SUMMARY: "))]
    assert [t.split(":")[0] for t in titles] == ["Analysis Date", "SUMMARY"] * (len(titles) // 2)
    assert titles[::2] == sorted(titles[::2])
    stamps = {r["value"] for r in log.where(F.col("value").startswith("Analysis Date: ")).collect()}
    assert stamps == {"Analysis Date: 2025-01-01 09:00:00", "Analysis Date: 2025-01-02 09:00:00"}


def test_reruns_change_nothing(spark, sf0001, fresh_warehouse):
    for job in (feeds.ingest_global_metrics, ledger.land_blocks, feeds.price_history_upsert):
        first = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        again = sorted(map(tuple, job(spark, sf0001).collect()), key=str)
        assert first == again, job.__name__


def test_incremental_ema_equals_full_recompute(spark, sf0001, fresh_warehouse):
    new = indicators.ema_incremental_update(spark, sf0001, old_as_of="2024-06-01", new_as_of="2025-01-01")
    full = indicators.ema_frame(spark, sf0001, "2025-01-01").where(F.col("date") >= "2024-06-01")
    a = new.orderBy("asset_id", "date").toPandas()
    b = full.orderBy("asset_id", "date").toPandas()
    assert len(a) == len(b) > 0
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True), rtol=1e-12)


def test_csv_export_round_trip(spark, sf0001, fresh_warehouse):
    exported = prices.prices_csv_export(spark, sf0001)
    direct = prices.daily_closes(spark, sf0001)
    assert exported.exceptAll(direct.select(*exported.columns)).count() == 0
    assert direct.select(*exported.columns).exceptAll(exported).count() == 0


def test_daily_refresh_writes_every_table(spark, sf0001, fresh_warehouse):
    summary = {r["table"]: r["rows"] for r in refresh.daily_refresh(spark, sf0001, run_time="2025-01-01 09:00:00").collect()}
    for table in ("daily_close", "ema", "bollinger", "global_metrics", "sentiment_index", "blocks", "report_log"):
        assert summary[table] > 0, table


def test_empty_panel_keeps_schema(spark, sf0001):
    empty = reports.indicator_analysis(spark, sf0001, as_of="2019-01-01")
    assert empty.count() == 0
    assert empty.columns == reports.indicator_analysis(spark, sf0001).columns


def test_panel_from_stored_tables_equals_one_pass(spark, sf0001, fresh_warehouse):
    prices.daily_close_from_points(spark, sf0001)
    for job in (indicators.moving_averages_table, indicators.ema_table, indicators.rsi_table,
                indicators.macd_table, indicators.bollinger_table):
        job(spark, sf0001)
    joined = indicators.panel_from_stored(spark, sf0001)
    one_pass = indicators.indicator_panel(spark, sf0001)
    a = joined.orderBy("asset_id", "date").toPandas()
    b = one_pass.orderBy("asset_id", "date").toPandas()
    assert len(a) == len(b) > 0
    pd.testing.assert_frame_equal(a, b, rtol=1e-12)


def test_analysis_records_follow_report_order(spark, sf0001):
    rec = reports.analysis_records(spark, sf0001).first()
    names = [x["name"] for x in rec["indicators"]]
    assert names == ["Moving Averages", "Exponential Moving Averages", "RSI", "MACD", "Bollinger Bands", "Volume"]
    assert all(x["signal"].startswith(("BULLISH", "BEARISH")) for x in rec["indicators"])
    assert rec["summary"].startswith("Technical analysis shows ")


def test_stored_tables_carry_column_descriptions(spark, sf0001, fresh_warehouse):
    from candlewick.plans.common import stored_path

    indicators.ema_table(spark, sf0001)
    schema = spark.read.parquet(stored_path(spark, sf0001, "ema")).schema
    assert schema["ema_200"].metadata["comment"].startswith("Exponential average of the close, span 200")
    assert schema["asset_id"].metadata["comment"] == "Asset identifier"
