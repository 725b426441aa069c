"""Exports behind the dashboard pages: one folder of CSV files per page, in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.daily import sort_by_date
from candlewick.plans.common import stored_path
from candlewick.plans.indicators import (
    BAND_COLUMNS,
    BOLLINGER_TABLE_SQL,
    EMA_COLUMNS,
    EMA_TABLE_SQL,
    MACD_COLUMNS,
    MACD_TABLE_SQL,
    MOVING_AVERAGES_SQL,
    RSI_TABLE_SQL,
    SMA_COLUMNS,
    bollinger_table,
    ema_table,
    macd_table,
    moving_averages_table,
    rsi_table,
)
from candlewick.session import resolve_as_of
from candlewick.sinks import write_csv
from candlewick.sources.tables import read_csv

PAGES = {
    "calculate_bollinger_bands": bollinger_table,
    "calculate_ema": ema_table,
    "calculate_ma": moving_averages_table,
    "calculate_macd": macd_table,
    "calculate_rsi": rsi_table,
}


def dashboard_pages_export(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Write each page's table as CSV, so that the end of its last file is its newest data.

    Each table is stored first and then sorted by ranges of date and asset, so no task holds
    a whole table and the files continue each other in the order of their names. Returns what was
    written, one row per page, asset, date and measure.
    """
    as_of = resolve_as_of(spark, as_of)
    out = None
    for page, table in PAGES.items():
        rows = table(spark, root, as_of=as_of)
        path = stored_path(spark, root, f"pages/{page}")
        write_csv(sort_by_date(rows), path)
        measures = [c for c in rows.columns if c not in ("asset_id", "date")]
        named = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in measures]))
        part = read_csv(spark, path, rows.schema).select("asset_id", "date", named.alias("_m"))
        part = part.select(F.lit(page).alias("page"), "asset_id", "date", "_m.measure", "_m.value")
        out = part if out is None else out.unionByName(part)
    return out


# --- reference SQL (DuckDB) ---------------------------------------------------

_PAGE_SQL = {
    "calculate_bollinger_bands": (BOLLINGER_TABLE_SQL, ("price", *BAND_COLUMNS)),
    "calculate_ema": (EMA_TABLE_SQL, ("price", *EMA_COLUMNS)),
    "calculate_ma": (MOVING_AVERAGES_SQL, ("price", *SMA_COLUMNS)),
    "calculate_macd": (MACD_TABLE_SQL, MACD_COLUMNS),
    "calculate_rsi": (RSI_TABLE_SQL, ("rsi_14",)),
}
DASHBOARD_PAGES_SQL = " UNION ALL ".join(
    f"SELECT '{page}' AS page, asset_id, date, measure, value FROM (SELECT * FROM ({sql})) UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(columns)}))"
    for page, (sql, columns) in _PAGE_SQL.items()
)
