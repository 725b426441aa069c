"""Block ledger: landing, daily transaction totals and reorganisation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import utc_date
from candlewick.plans.common import prepare, store, stored_path
from candlewick.sinks import append_table, replace_table
from candlewick.sources.tables import read_table, stored_exists

BLOCK_COLUMNS = ("block_hash", "number", "chain", "timestamp", "timestamp_month", "transaction_count", "size")


def month_floor(as_of: str, months_back: int = 3) -> F.Column:
    """First day of the month ``months_back`` months before ``as_of``'s month."""
    return F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -months_back)


def daily_transaction_totals(blocks: DataFrame) -> DataFrame:
    """Per chain and UTC day, the sum of transaction counts over distinct blocks.

    Repeated deliveries of a block are removed per (chain, day, hash) first;
    the second aggregate then only moves partial sums.
    """
    day = utc_date("timestamp")
    distinct_blocks = blocks.groupBy("chain", day.alias("date"), "block_hash").agg(F.max("transaction_count").alias("tc"))
    return distinct_blocks.groupBy("chain", "date").agg(F.sum("tc").alias("total_transactions"))


def daily_transactions(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Daily transaction totals per chain for the current month and the three before it.

    The month filter sits on ``timestamp_month`` so it reaches the scan (row-group
    statistics, or partition pruning on the landed month-partitioned table).
    """
    from candlewick.session import resolve_as_of

    prepare(spark)
    as_of = resolve_as_of(spark, as_of)
    blocks = read_table(spark, root, "blocks", ["block_hash", "chain", "timestamp", "timestamp_month", "transaction_count"])
    recent = blocks.where(F.col("timestamp_month") >= month_floor(as_of))
    out = daily_transaction_totals(recent).select("chain", F.date_format("date", "yyyy-MM-dd").alias("date"), "total_transactions")
    return store(out, spark, root, "daily_transactions")


def block_reorgs(spark: SparkSession, root: str) -> DataFrame:
    """Heights holding more than one distinct block; first_hash is the earliest (ties: smallest hash)."""
    prepare(spark)
    blocks = read_table(spark, root, "blocks", ["block_hash", "chain", "number", "timestamp"])
    per_hash = blocks.groupBy("chain", "number", "block_hash").agg(F.min("timestamp").alias("ts"))
    per_height = per_hash.groupBy("chain", "number").agg(
        F.count("*").alias("blocks"), F.min(F.struct("ts", "block_hash"))["block_hash"].alias("first_hash")
    )
    return per_height.where(F.col("blocks") >= 2)


def land_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Land the ledger month-partitioned with each block once.

    Blocks already landed are skipped by an anti-join restricted to the months
    the new rows touch, so reruns and restarts never duplicate a block.
    """
    prepare(spark)
    path = stored_path(spark, root, "blocks")
    incoming = read_table(spark, root, "blocks", BLOCK_COLUMNS).dropDuplicates(["block_hash"])
    if stored_exists(spark, path):
        months = incoming.select("timestamp_month").distinct()
        landed = spark.read.parquet(path).select("block_hash", "timestamp_month").join(months, "timestamp_month", "left_semi")
        incoming = incoming.join(landed, ["block_hash", "timestamp_month"], "left_anti")
        return append_table(incoming, path, ["timestamp_month"], rebalance=True).select(*BLOCK_COLUMNS)
    return replace_table(incoming, path, ["timestamp_month"], rebalance=True).select(*BLOCK_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------

_UTC_DAY = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER) AS DATE)"

DAILY_TRANSACTIONS_SQL = f"""
SELECT chain, strftime(day, '%Y-%m-%d') AS date, sum(transaction_count) AS total_transactions
FROM (SELECT DISTINCT block_hash, chain, {_UTC_DAY} AS day, transaction_count
      FROM blocks WHERE timestamp_month >= DATE '2024-10-01')
GROUP BY chain, day
"""

BLOCK_TOTALS_SQL = """
SELECT chain, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(timestamp) / 86400000000) AS INTEGER) AS DATE) AS date,
       sum(transaction_count) AS total_transactions
FROM (SELECT DISTINCT block_hash, chain, timestamp, transaction_count FROM blocks)
GROUP BY 1, 2
"""

BLOCK_REORGS_SQL = """
SELECT chain, number, count(*) AS blocks, first(block_hash ORDER BY ts, block_hash) AS first_hash
FROM (SELECT chain, number, block_hash, min(timestamp) AS ts FROM blocks GROUP BY chain, number, block_hash)
GROUP BY chain, number HAVING count(*) >= 2
"""

LAND_BLOCKS_SQL = "SELECT DISTINCT block_hash, number, chain, timestamp, timestamp_month, transaction_count, size FROM blocks"
