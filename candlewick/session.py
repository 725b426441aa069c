"""Session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import os
import tempfile
from calendar import monthrange
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast of small measured sides), and
# Arrow batches for the few pandas kernels.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}

AS_OF_CONF = "candlewick.as_of"
WAREHOUSE_CONF = "candlewick.warehouse"

AS_OF_VARIABLE = "CANDLEWICK_AS_OF"


def local_session(app: str = "candlewick", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session with the recommended settings (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on (UTC days above all)."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        spark.conf.set(key, value)


def resolve_as_of(spark: SparkSession, as_of: str | None) -> str:
    """The run date: the argument, else ``candlewick.as_of``, else CANDLEWICK_AS_OF, else the current UTC day."""
    if as_of:
        return str(as_of)
    named = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE)
    return named or datetime.now(UTC).date().isoformat()


def months_before(as_of: str, months: int) -> str:
    """The same day of the month, ``months`` earlier (the month's last day where it is shorter)."""
    day = date.fromisoformat(as_of)
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1])).isoformat()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a single-machine session without one gets a
    fresh private folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor. The folder is the
    same in every session with the same setting, so stored tables are found again.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if sc.getCheckpointDir():
        # Spark works in a new subfolder of the folder it was given; the next session gets another one
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="candlewick-ckpt-")
    sc.setCheckpointDir(path)
    return path


def warehouse(spark: SparkSession) -> str:
    """Root folder of the stored tables: ``candlewick.warehouse``, else under the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = checkpoint_dir(spark) + "/warehouse"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse(spark)}/{name}"
