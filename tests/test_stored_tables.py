"""What jobs leave in storage: readable by later sessions, complete after a stop, and read instead of recomputed."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlewick.plans import indicators, prices
from candlewick.plans.common import stored_path
from candlewick.plans.feeds import price_history_upsert
from candlewick.session import months_before
from candlewick.sinks import append_table, append_versions, newest_versions

REPORT = """
import sys
from candlewick.plans.reports import report_log_append
from candlewick.session import local_session
spark = local_session(cores=2, shuffle_partitions=2)
spark.conf.set("candlewick.as_of", "2025-01-01")
print("lines", report_log_append(spark, sys.argv[1]).count())
"""


def test_a_new_session_finds_the_stored_log(sf0001):
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    environment["PYSPARK_SUBMIT_ARGS"] = f"--conf spark.checkpoint.dir={shared} pyspark-shell"
    counts = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", REPORT, sf0001], env=environment, capture_output=True, text=True, timeout=300)
        assert done.returncode == 0, done.stderr[-2000:]
        counts.append(int(done.stdout.split("lines ")[1]))
    assert counts[1] == 2 * counts[0] > 0


def test_replaced_table_is_read_from_storage(spark, sf0001, fresh_warehouse):
    out = prices.daily_close_from_points(spark, sf0001)
    files = out.inputFiles()
    assert files and all("/daily_close/" in f for f in files)
    assert out.exceptAll(prices.daily_closes(spark, sf0001).select(*out.columns)).isEmpty()


def test_an_empty_first_append_reads_back_empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    empty = spark.createDataFrame([], "id long, date date")
    assert append_table(empty, path, ["date"]).count() == 0
    assert append_table(spark.range(1).withColumn("date", F.lit("2024-01-01").cast("date")), path, ["date"]).count() == 1


def test_newest_version_wins_and_replays_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"

    def rows(*values):
        return spark.createDataFrame(values, "k long, v long, day string").withColumn("day", F.col("day").cast("date"))

    append_versions(rows((1, 10, "2024-01-01"), (2, 20, "2024-01-01")), path, 0, "day")
    for _ in range(2):
        append_versions(rows((1, 5, "2024-01-01")), path, 1, "day")
    stored = spark.read.parquet(path)
    assert sorted((r.k, r.v) for r in newest_versions(stored, ["k", "day"]).collect()) == [(1, 5), (2, 20)]
    assert sorted((r.k, r.v) for r in newest_versions(stored, ["k", "day"], ["v"]).collect()) == [(1, 10), (2, 20)]


def test_later_ema_update_only_appends(spark, sf0001, fresh_warehouse):
    indicators.ema_incremental_update(spark, sf0001, "2024-06-01", "2024-09-01")
    before = set(indicators.ema_incremental_update(spark, sf0001, "2024-06-01", "2024-09-01").inputFiles())
    after = indicators.ema_incremental_update(spark, sf0001, "2024-06-01", "2025-01-01")
    assert before <= set(after.inputFiles())
    full = indicators.ema_frame(spark, sf0001, "2025-01-01").where("date >= '2024-06-01'")
    assert after.count() == full.count() > 0
    both = after.join(full.select("asset_id", "date", F.col("ema_200").alias("expected")), ["asset_id", "date"])
    assert both.where("abs(ema_200 - expected) <= 1e-9 * abs(expected)").count() == full.count()


def test_ema_update_after_a_long_pause_leaves_no_gap(spark, sf0001, fresh_warehouse):
    indicators.ema_incremental_update(spark, sf0001, "2024-03-01", "2024-06-01")
    got = indicators.ema_incremental_update(spark, sf0001, "2024-09-01", "2025-01-01")
    full = indicators.ema_frame(spark, sf0001, "2025-01-01").where("date >= '2024-09-01'")
    both = got.join(full.select("asset_id", "date", F.col("ema_200").alias("expected")), ["asset_id", "date"])
    assert got.count() == full.count() == both.where("abs(ema_200 - expected) <= 1e-9 * abs(expected)").count() > 0


def test_months_before():
    assert [months_before("2025-01-01", 3), months_before("2024-05-31", 3), months_before("2024-12-31", 12)] == ["2024-10-01", "2024-02-29", "2023-12-31"]


def test_a_later_fetch_replaces_its_days_only(spark, fresh_warehouse):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "landing"
    (root / "chart_payloads.parquet").mkdir(parents=True)
    days = [int(dt.datetime(2024, 2, d, tzinfo=dt.UTC).timestamp()) * 1000 for d in (1, 2, 3)]

    def land(payload: int, fetched: int, points: list[tuple[int, float | None]]):
        array = [[ms, v] for ms, v in points]
        body = json.dumps(dict.fromkeys(("prices", "market_caps", "total_volumes"), array))
        row = {"payload_id": payload, "asset_id": 1, "symbol": "x", "days": 1, "fetched_at": dt.datetime(2024, 3, fetched, tzinfo=dt.UTC), "body": body}
        schema = pa.schema([("payload_id", pa.int64()), ("asset_id", pa.int64()), ("symbol", pa.string()), ("days", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string())])
        pq.write_table(pa.Table.from_pylist([row], schema), root / "chart_payloads.parquet" / f"{payload}.parquet")
        spark.catalog.clearCache()
        return [(str(r.date), r.price, r.source_payload_id) for r in price_history_upsert(spark, str(root)).orderBy("date").collect()]

    assert land(1, 5, [(days[0], 1.0), (days[1], 2.0)]) == [("2024-01-31", 1.0, 1), ("2024-02-01", 2.0, 1)]
    merged = [("2024-01-31", 1.0, 1), ("2024-02-01", None, 2), ("2024-02-02", 3.0, 2)]
    assert land(2, 6, [(days[1], None), (days[2], 3.0)]) == merged
    # an older fetch that comes late changes nothing, and writes nothing
    files = len(spark.read.parquet(stored_path(spark, str(root), "price_versions")).inputFiles())
    assert land(3, 4, [(days[0], 9.0), (days[1], 9.0)]) == merged
    assert len(spark.read.parquet(stored_path(spark, str(root), "price_versions")).inputFiles()) == files
