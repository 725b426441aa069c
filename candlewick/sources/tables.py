"""Landed raw tables: one Parquet dataset per feed under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_location(root: str, name: str) -> str:
    """Landed tables live at ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a landed table, projecting only ``columns`` so the Parquet reader prunes the rest."""
    df = spark.read.parquet(table_location(root, name))
    return df.select(*columns) if columns else df


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table written by a job (plain Parquet folder, possibly partitioned)."""
    return spark.read.parquet(path)


def stored_exists(spark: SparkSession, path: str) -> bool:
    """Whether a job has written a table at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as exc:  # missing folder or no data files yet
        said = str(exc)
        if any(x in said for x in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema", "does not exist")):
            return False
        raise
    return True


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported CSV folder with its header row and a declared schema (no inference)."""
    return (
        spark.read.option("header", "true").option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
        .option("mode", "FAILFAST").schema(schema).csv(path)
    )
