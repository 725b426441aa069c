"""Monthly macro series: year-on-year change, capped history and vintage restatement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.daily import latest_by
from candlewick.plans.common import prepare
from candlewick.plans.feeds import INGEST_MACRO_SERIES_SQL, MACRO_ROWS_SQL, current_vintage, macro_rows
from candlewick.session import months_before, resolve_as_of


def month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def yoy_percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Percent change of each monthly series from the same calendar month a year earlier.

    A range frame on a month index finds exactly the month twelve months back,
    so missing months never shift the comparison.
    """
    prepare(spark)
    rows = current_vintage(macro_rows(spark, root)).withColumn("_m", month_index(F.col("date")))
    w = Window.partitionBy("series_id").orderBy("_m").rangeBetween(-12, -12)
    prev = F.first("value").over(w)
    yoy = F.when(prev != 0, 100 * (F.col("value") / prev - 1))
    return rows.select("series_id", "date", "value", yoy.alias("yoy_pct"))


def first_n_observations(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` oldest current-vintage observations of each series."""
    prepare(spark)
    rows = current_vintage(macro_rows(spark, root))
    rn = F.row_number().over(Window.partitionBy("series_id").orderBy("date"))
    return rows.withColumn("_rn", rn).where(F.col("_rn") <= n).select("series_id", "date", "value")


def macro_vintage_as_of(spark: SparkSession, root: str, known_on: str | None = None) -> DataFrame:
    """Observations as known on ``known_on``: rows in force that day, latest realtime_start winning.

    The default is the day before the date six months earlier than the run date.
    """
    prepare(spark)
    rows = macro_rows(spark, root)
    day = F.lit(known_on).cast("date") if known_on else F.date_sub(F.lit(months_before(resolve_as_of(spark, None), 6)).cast("date"), 1)
    in_force = rows.where((F.col("realtime_start") <= day) & (F.to_date("realtime_end") >= day))
    return latest_by(in_force, ["series_id", "date"], ["realtime_start", "value"], ["value", "realtime_start"]).select(
        "series_id", "date", "value", "realtime_start"
    )


def vintage_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Change of each series and month from one vintage to the next; a missing value is a vintage too."""
    prepare(spark)
    vintages = macro_rows(spark, root).groupBy("series_id", "date", "realtime_start").agg(F.max("value").alias("value"))
    w = Window.partitionBy("series_id", "date").orderBy("realtime_start")
    rows = vintages.withColumns({"previous_value": F.lag("value").over(w), "_k": F.row_number().over(w)}).where("_k > 1")
    return rows.select("series_id", "date", "realtime_start", "previous_value", "value", (F.col("value") - F.col("previous_value")).alias("revision"))


# --- reference SQL (DuckDB) ---------------------------------------------------

YOY_PERCENT_CHANGE_SQL = f"""
WITH cur AS ({INGEST_MACRO_SERIES_SQL})
SELECT c.series_id, c.date, c.value,
       CASE WHEN p.value <> 0 THEN 100 * (c.value / p.value - 1) END AS yoy_pct
FROM cur c LEFT JOIN cur p ON p.series_id = c.series_id AND p.date = CAST(c.date - INTERVAL 12 MONTH AS DATE)
"""

FIRST_N_OBSERVATIONS_SQL = f"""
SELECT series_id, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS n FROM ({INGEST_MACRO_SERIES_SQL}))
WHERE n <= 1000
"""

VINTAGE_REVISIONS_SQL = f"""
SELECT series_id, date, realtime_start, previous_value, value, value - previous_value AS revision FROM (
  SELECT *, lag(value) OVER w AS previous_value, row_number() OVER w AS k
  FROM (SELECT series_id, date, realtime_start, max(value) AS value FROM ({MACRO_ROWS_SQL}) GROUP BY 1, 2, 3)
  WINDOW w AS (PARTITION BY series_id, date ORDER BY realtime_start))
WHERE k > 1
"""

MACRO_VINTAGE_AS_OF_SQL = f"""
SELECT series_id, date, value, realtime_start FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start DESC, value DESC NULLS LAST) AS k
  FROM ({MACRO_ROWS_SQL})
  WHERE realtime_start <= DATE '2024-06-30' AND CAST(realtime_end AS DATE) >= DATE '2024-06-30')
WHERE k = 1
"""
