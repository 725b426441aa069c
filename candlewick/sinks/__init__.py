"""Writers for stored tables.

Every writer returns a fresh scan of what it wrote, so callers continue from the
stored table (lineage cut at the write) rather than from the plan that built it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.daily import latest_by
from candlewick.sources.tables import stored_exists


def with_descriptions(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as ``comment`` metadata; Parquet keeps them in the schema."""
    cols = []
    for field in df.schema.fields:
        if field.name in descriptions:
            meta = dict(field.metadata)
            meta["comment"] = descriptions[field.name]
            cols.append(F.col(field.name).alias(field.name, metadata=meta))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], descriptions: Mapping[str, str] | None = None) -> DataFrame:
    """Select the declared columns in order, cast to the declared types, with descriptions."""
    out = df.select(*[F.col(name).cast(type_name).alias(name) for name, type_name in schema])
    return with_descriptions(out, descriptions) if descriptions else out


def _writer(df: DataFrame, partition_by: Sequence[str] | None):
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def _read_back(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, with the columns and types of ``df`` even while it holds no row."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


MIN_PARTITION_WRITERS = 64


def by_partition(df: DataFrame, cols: Sequence[str], rebalance: bool = False) -> DataFrame:
    """Lay rows out for a partitioned write.

    Bounded partitions (a daily table holds one row per asset and day) are
    clustered so each is written by one task, with at least
    ``MIN_PARTITION_WRITERS`` tasks so thousands of small partitions are not
    written by a handful of tasks one file after another. Unbounded ones (a day
    of raw points) use the ``rebalance`` hint: adaptive execution splits a
    partition that is too large over several tasks and merges small ones.
    """
    if rebalance:
        return df.hint("rebalance", *cols)
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_PARTITION_WRITERS)
    return df.repartition(n, *cols)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, rebalance: bool = False) -> DataFrame:
    """Replace the whole table (static overwrite: partitions absent from ``df`` disappear).

    Returns the stored table, so whatever follows reads it instead of computing ``df`` again.
    """
    out = by_partition(df, partition_by, rebalance) if partition_by else df
    _writer(out, partition_by).mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    return _read_back(df, path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, rebalance: bool = False) -> DataFrame:
    """Append rows to the table, creating it on first use."""
    out = by_partition(df, partition_by, rebalance) if partition_by else df
    _writer(out, partition_by).mode("append").save(path)
    return _read_back(df, path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export as CSV: a header line, dates as YYYY-MM-DD, nulls as empty fields.

    Doubles are written in Java's shortest round-trip form, so they read back equal.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", "")
        .csv(path)
    )


VERSION = "_batch"


def append_versions(updates: DataFrame, path: str, batch: int, partition_col: str) -> None:
    """Append a micro-batch's rows as new versions, marked with the batch's number.

    Nothing stored is rewritten, so a stop during the write loses no row. A batch that is
    replayed after a stop adds equal versions, which :func:`newest_versions` reads as one.
    """
    rows = updates.withColumn(VERSION, F.lit(batch).cast("bigint"))
    by_partition(rows, [partition_col]).write.mode("append").partitionBy(partition_col).parquet(path)


def newest_versions(stored: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the one with the greatest ``order``, and among those the latest batch's."""
    rest = [c for c in stored.columns if c not in (*keys, VERSION)]
    return latest_by(stored, keys, [*order, VERSION], rest)


GONE = "_gone"


def current_rows(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each row of a table that :func:`merge_versions` keeps, without removed rows."""
    return newest_versions(stored, keys).where(~F.col(GONE)).drop(GONE)


def merge_versions(rows: DataFrame, path: str, keys: Sequence[str], scope: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Make the stored rows within ``scope`` equal ``rows``, and return the table's current rows.

    Only differences are written, as new versions: rows that are new or have another value,
    and marks for stored rows that ``rows`` lacks. Rows outside ``scope`` stay as they are, a stop
    halfway loses nothing, and a repeat writes nothing. ``keys`` include ``date``, by whose month
    the table is partitioned.
    """
    spark = rows.sparkSession
    measures = [c for c in rows.columns if c not in keys]
    new = rows.select(*keys, F.struct(*measures).alias("_new"))
    batch = 0
    if stored_exists(spark, path):
        stored = spark.read.parquet(path)
        batch = (stored.agg(F.max(VERSION)).first()[0] or 0) + 1
        old = scope(current_rows(stored, keys)).select(*keys, F.struct(*measures).alias("_old"))
        new = new.join(old, list(keys), "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
    changes = new.select(*keys, *[F.col("_new")[c].alias(c) for c in measures], F.col("_new").isNull().alias(GONE))
    append_versions(changes.withColumn("month", F.trunc("date", "month")), path, batch, "month")
    if not stored_exists(spark, path):  # no row was ever written
        return spark.createDataFrame([], rows.schema)
    return current_rows(spark.read.parquet(path), keys).select(*rows.columns)


COPIES = ("copy-a", "copy-b")


def current_copy(spark: SparkSession, path: str) -> str:
    """Folder with the valid copy of a table that :func:`compact_versions` rewrites.

    It is the one whose last write ended latest, so a copy that is still being written, or whose
    writing was stopped, is never read.
    """
    ended = {}
    for copy in COPIES:
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{copy}/_SUCCESS")
        files = marker.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(marker):
            ended[files.getFileStatus(marker).getModificationTime()] = copy
    return f"{path}/{ended[max(ended)] if ended else COPIES[0]}"


def compact_versions(spark: SparkSession, path: str, keys: Sequence[str], keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rewrite a table that :func:`merge_versions` keeps, with only the current rows that ``keep`` returns.

    The rows go to the copy not in use, with one file per month however many appends there were. Readers
    change over once it is complete, and those that began before still find the old copy, which stays
    until the next compaction. A stop halfway leaves the old copy valid. Only one job may write to
    the table at a time.
    """
    old = current_copy(spark, path)
    new = next(f"{path}/{copy}" for copy in COPIES if not old.endswith(copy))
    stored = spark.read.parquet(old)
    kept = keep(current_rows(stored, keys)).withColumns({GONE: F.lit(False), VERSION: F.lit(0).cast("bigint")}).select(*stored.columns)
    replace_table(kept, new, ["month"])
    return current_rows(spark.read.schema(stored.schema).parquet(new), keys)
