"""Streaming jobs over landed feeds.

Each job reads its feed as a file stream, keeps its progress in a checkpoint
under the shared checkpoint folder, and runs with ``availableNow`` so a call
processes everything that has landed and stops; calling again resumes from the
checkpoint and adds nothing for input already seen. No input is dropped for
lateness: a revision is a new version of its row, and readers take the newest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import clean_double, closing_date, latest_value, sentiment_ordinal, utc_date
from candlewick.operators.daily import MARKET_MEASURES, latest_by, price_series
from candlewick.plans.common import DAILY_CLOSE_SQL, POINT_COLUMNS, namespace, prepare
from candlewick.plans.feeds import (
    GLOBAL_COLUMNS,
    INGEST_GLOBAL_METRICS_SQL,
    INGEST_SENTIMENT_INDEX_SQL,
    SENTIMENT_COLUMNS,
    quarantine_rows,
    sentiment_readings,
)
from candlewick.plans.indicators import panel_of
from candlewick.plans.ledger import BLOCK_TOTALS_SQL
from candlewick.plans.prices import DEDUPE_CHART_POINTS_SQL
from candlewick.plans.reports import LATEST_SIGNALS_SQL, latest_rows, scored_rows
from candlewick.session import resolve_as_of
from candlewick.sinks import append_versions, by_partition, newest_versions
from candlewick.sources.payloads import SNAPSHOT_COLUMNS, parse_sentiment_payloads, parse_snapshots
from candlewick.sources.tables import stored_exists, table_location


def read_feed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared (batch-read) schema.

    A landed table is either a folder of Parquet files or a single file
    ``<name>.parquet``; the latter is streamed from its folder with a name filter.
    """
    location = table_location(root, name)
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in location and os.path.isfile(location):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(location)


DAY_KEYS = ["asset_id", "date"]
LIVE_COLUMNS = ("asset_id", "date", "price", "bullish", "bearish", "bullish_pct", "sentiment")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _use_disk_state(spark: SparkSession) -> None:
    """Keep deduplication and aggregation state in RocksDB: it spills to local disk and is
    snapshotted to the checkpoint, so state larger than executor memory is fine."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _paths(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    base = namespace(spark, root)
    return f"{base}/streams/{job}", f"{base}/_checkpoints/{job}"


def _landed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has stored; no rows while it has accepted none."""
    return spark.read.parquet(path) if stored_exists(spark, path) else spark.createDataFrame([], schema)


SNAPSHOT_SCHEMA = "snapshot_id long, date date, " + ", ".join(f"{c} double" for c in SNAPSHOT_COLUMNS)
DAILY_SCHEMA = "asset_id long, date date, price double, market_cap double, total_volume double, _batch long"
TRANSACTION_SCHEMA = "chain string, date date, total_transactions long, _batch long"
SENTIMENT_SCHEMA = (
    "index_name string, date date, value long, value_classification string, numeric_sentiment long, "
    "fetched_at timestamp, payload_id long, _batch long"
)
POINT_SCHEMA = "asset_id long, ts_ms long, price double, market_cap double, total_volume double, fetched_at timestamp"
SIGNAL_SCHEMA = "asset_id long, date date, price double, bullish int, bearish int, bullish_pct double, sentiment string, _batch long"


def stream_snapshots(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each newly landed global-market snapshot to the date-partitioned history.

    Each micro-batch appends only snapshot ids not yet stored, so a batch
    replayed after a failure adds nothing twice; unparseable bodies go to a
    quarantine table.
    """
    prepare(spark)
    out, checkpoint = _paths(spark, root, "snapshots")
    quarantine = out + "_quarantine"

    def write_batch(batch: DataFrame, _epoch: int) -> None:
        parsed = parse_snapshots(batch.select("snapshot_id", "body")).persist()
        rejected = quarantine_rows(parsed.where(F.col("reason").isNotNull()), "snapshot", "snapshot_id")
        rows = parsed.where(F.col("reason").isNull()).select(*GLOBAL_COLUMNS)
        if stored_exists(spark, out):
            rows = rows.join(spark.read.parquet(out).select("snapshot_id"), "snapshot_id", "left_anti")
        if stored_exists(spark, quarantine):
            rejected = rejected.join(spark.read.parquet(quarantine).select("record_id"), "record_id", "left_anti")
        rejected.write.mode("append").parquet(quarantine)
        rows.write.mode("append").partitionBy("date").parquet(out)
        parsed.unpersist()

    stream = read_feed_stream(spark, root, "market_snapshots", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return _landed(spark, out, SNAPSHOT_SCHEMA).select(*GLOBAL_COLUMNS)


def _streamed_closes(points: DataFrame) -> DataFrame:
    """Daily closes as a streaming aggregate, whose state is the latest valued point of each measure and day."""
    return points.groupBy("asset_id", closing_date("ts_ms").alias("date")).agg(
        *[latest_value(clean_double(m), "ts_ms").alias(m) for m in MARKET_MEASURES]
    )


def stream_daily_close(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily closes per asset current from the stream of intraday points.

    A streaming aggregation holds, per asset and day, the latest valued point of
    each measure in the state store; every micro-batch emits the days it changed
    (update mode) and appends them as new versions, of which readers take the
    latest, so late points revise their day.
    """
    prepare(spark)
    _use_disk_state(spark)
    out, checkpoint = _paths(spark, root, "daily_close")
    points = read_feed_stream(spark, root, "chart_points", max_files_per_trigger)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        append_versions(batch, out, epoch, "date")

    _run(_streamed_closes(points).writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return newest_versions(_landed(spark, out, DAILY_SCHEMA), DAY_KEYS).select("asset_id", "date", *MARKET_MEASURES)


def stream_live_signals(spark: SparkSession, root: str, as_of: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each asset's latest technical signals current while intraday points stream in.

    A micro-batch stores the daily closes that it changed and scores the assets that they
    belong to again, from all their stored closes: a late point changes the averages behind the
    latest day just as if it had come in time. Each asset's row is stored as a new
    version, so a batch that is replayed after a stop ends with the same rows.
    """
    prepare(spark)
    _use_disk_state(spark)
    as_of = resolve_as_of(spark, as_of)
    out, checkpoint = _paths(spark, root, f"live_signals/{as_of}")
    closes = out + "_closes"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        append_versions(batch.withColumn("month", F.trunc("date", "month")), closes, epoch, "month")
        if not stored_exists(spark, closes):
            return
        stored = spark.read.parquet(closes)
        changed = stored.where(F.col("_batch") == epoch).select("asset_id").distinct()
        daily = newest_versions(stored.drop("month").join(changed, "asset_id", "left_semi"), DAY_KEYS)
        scored = scored_rows(panel_of(price_series(daily, as_of), as_of))
        append_versions(latest_rows(scored).select(*LIVE_COLUMNS), out, epoch, "date")

    points = read_feed_stream(spark, root, "chart_points", max_files_per_trigger)
    _run(_streamed_closes(points).writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return newest_versions(_landed(spark, out, SIGNAL_SCHEMA), ["asset_id"]).select(*LIVE_COLUMNS)


def stream_daily_transactions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily transaction totals per chain current from the stream of arriving blocks.

    Streaming deduplication on ``block_hash`` lets each block count once however
    often it arrives; each micro-batch appends the days it
    changed as new versions, of which readers take the latest.
    """
    prepare(spark)
    _use_disk_state(spark)
    out, checkpoint = _paths(spark, root, "daily_transactions")
    blocks = read_feed_stream(spark, root, "blocks", max_files_per_trigger)
    totals = (
        blocks.select("block_hash", "chain", "timestamp", "transaction_count")
        .dropDuplicates(["block_hash"])
        .groupBy("chain", utc_date("timestamp").alias("date"))
        .agg(F.sum("transaction_count").alias("total_transactions"))
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        append_versions(batch, out, epoch, "date")

    _run(totals.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return newest_versions(_landed(spark, out, TRANSACTION_SCHEMA), ["chain", "date"]).select("chain", "date", "total_transactions")


def stream_sentiment_readings(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one sentiment reading per index and day, the latest fetch winning whatever the arrival order.

    Stored rows keep the fetch time and payload id of their source, and each
    reader takes the first by that order; invalid readings and error payloads are
    quarantined.
    """
    prepare(spark)
    out, checkpoint = _paths(spark, root, "sentiment_readings")
    quarantine = out + "_quarantine"
    keys, order = ["index_name", "date"], ["fetched_at", "payload_id", "value", "value_classification"]
    rest = ["value", "value_classification", "numeric_sentiment", "fetched_at", "payload_id"]

    def write_batch(batch: DataFrame, epoch: int) -> None:
        parsed = parse_sentiment_payloads(batch).persist()
        readings = sentiment_readings(parsed)
        bad = quarantine_rows(parsed.where(F.col("reason").isNotNull()), "sentiment", "payload_id").unionByName(
            readings.where(~F.col("valid")).select(
                F.lit("sentiment_reading").alias("feed"), F.col("payload_id").cast("bigint").alias("record_id"),
                F.lit("invalid_reading").alias("reason"), "body",
            )
        )
        if stored_exists(spark, quarantine):
            bad = bad.join(spark.read.parquet(quarantine).select("feed", "record_id"), ["feed", "record_id"], "left_anti")
        bad.dropDuplicates(["feed", "record_id"]).write.mode("append").parquet(quarantine)
        good = readings.where("valid").select(
            "index_name", "date", "value", "value_classification",
            sentiment_ordinal("value_classification").alias("numeric_sentiment"), "fetched_at", "payload_id",
        )
        append_versions(latest_by(good, keys, order, rest), out, epoch, "date")
        parsed.unpersist()

    stream = read_feed_stream(spark, root, "sentiment_payloads", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint)
    return newest_versions(_landed(spark, out, SENTIMENT_SCHEMA), keys, order).select(*SENTIMENT_COLUMNS)


def stream_point_landing(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land intraday points continuously: NaN as null, each distinct delivery once.

    Streaming deduplication over all six columns plus the file sink's commit log
    make the landing exactly-once across stops and restarts.
    """
    prepare(spark)
    _use_disk_state(spark)
    out, checkpoint = _paths(spark, root, "point_landing")
    points = read_feed_stream(spark, root, "chart_points", max_files_per_trigger).select(*POINT_COLUMNS)
    clean = points.withColumns({m: clean_double(m) for m in MARKET_MEASURES}).dropDuplicates(list(POINT_COLUMNS))
    clean = clean.withColumn("point_date", F.date_add(closing_date("ts_ms"), 1))
    # one writer task per day within a micro-batch, instead of every state task writing every day
    clean = by_partition(clean, ["point_date"])
    writer = clean.writeStream.format("parquet").option("path", out).partitionBy("point_date").outputMode("append")
    _run(writer, checkpoint)
    return _landed(spark, out, POINT_SCHEMA).select(*POINT_COLUMNS)


# --- reference SQL (DuckDB): once all input is processed, each stream equals its batch job -----

STREAM_SNAPSHOTS_SQL = INGEST_GLOBAL_METRICS_SQL
STREAM_LIVE_SIGNALS_SQL = LATEST_SIGNALS_SQL
STREAM_DAILY_CLOSE_SQL = DAILY_CLOSE_SQL
STREAM_SENTIMENT_READINGS_SQL = INGEST_SENTIMENT_INDEX_SQL
STREAM_POINT_LANDING_SQL = DEDUPE_CHART_POINTS_SQL
STREAM_DAILY_TRANSACTIONS_SQL = BLOCK_TOTALS_SQL
