"""Technical indicator tables over each asset's daily closing-price series.

Frame indicators (moving averages, Bollinger bands) run first as window
functions; the recursive ones (EMA, MACD, RSI) then run in one grouped pass that
reuses the same per-asset partitioning, so the whole panel costs one shuffle of
daily rows after the daily close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.daily import latest_by, lookback, price_series
from candlewick.operators.smoothing import EMA_SPANS, ema_family, extend_ema
from candlewick.operators.windows import bollinger, previous, sma, trailing_mean
from candlewick.plans.common import DAILY_CLOSE_SQL, SQL_AS_OF, daily_closes, reuse_daily_close, sql_double, store, stored_path
from candlewick.session import checkpoint_dir, months_before, resolve_as_of
from candlewick.sinks import append_table, replace_table
from candlewick.sources.tables import stored_exists

KEYS = ("asset_id",)
SMA_COLUMNS = ("sma_10", "sma_20", "sma_50")
EMA_COLUMNS = tuple(f"ema_{s}" for s in sorted(EMA_SPANS))
PANEL_EMA_COLUMNS = ("ema_9", "ema_12", "ema_26", "ema_20", "ema_50", "ema_200")
MACD_COLUMNS = ("macd_line", "signal_line", "histogram")
BAND_COLUMNS = ("middle_band", "upper_band", "lower_band", "bb_width", "percent_b")
PANEL_COLUMNS = (
    "asset_id", "date", "price", "market_cap", "total_volume", *SMA_COLUMNS, *PANEL_EMA_COLUMNS,
    "rsi_14", *MACD_COLUMNS, *BAND_COLUMNS,
)
PANEL_DAYS = 180


def series(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Each asset's closed days before ``as_of`` with a price (the whole history)."""
    return price_series(daily_closes(spark, root, before=as_of), as_of)


def indicators(series_df: DataFrame, frames: bool = True, recursive: bool = True) -> DataFrame:
    """All daily indicators of every series row, in one per-asset pass."""
    out = series_df
    if frames:
        out = bollinger(sma(out, keys=KEYS), keys=KEYS)
    if recursive:
        out = ema_family(out, keys=KEYS)
    return out


def moving_averages_table(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """10, 20 and 50-row simple moving averages of each asset's close; short frames at the start."""
    as_of = resolve_as_of(spark, as_of)
    out = sma(series(spark, root, as_of), keys=KEYS).select("asset_id", "date", "price", *SMA_COLUMNS)
    return store(out, spark, root, "moving_averages")


def ema_frame(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    s = series(spark, root, as_of).select("asset_id", "date", "price")
    return ema_family(s, keys=KEYS, macd=False, rsi=False).select("asset_id", "date", "price", *EMA_COLUMNS)


def ema_table(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Exponential averages (spans 9, 12, 20, 26, 50, 200) of each asset's close, seeded at its first day."""
    as_of = resolve_as_of(spark, as_of)
    return store(ema_frame(spark, root, as_of), spark, root, "ema")


def macd_table(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """MACD line, span-9 signal line and histogram per asset and day."""
    as_of = resolve_as_of(spark, as_of)
    s = series(spark, root, as_of).select("asset_id", "date", "price")
    out = ema_family(s, keys=KEYS, spans=(12, 26), macd=True, rsi=False).select("asset_id", "date", *MACD_COLUMNS)
    return store(out, spark, root, "macd")


def rsi_table(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """14-day relative strength index with span-14 exponential averages of gains and losses."""
    as_of = resolve_as_of(spark, as_of)
    s = series(spark, root, as_of).select("asset_id", "date", "price")
    out = ema_family(s, keys=KEYS, spans=(), macd=False, rsi=True).select("asset_id", "date", "rsi_14")
    return store(out, spark, root, "rsi")


def bollinger_table(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """20-day Bollinger bands, absolute band width and %B per asset and day."""
    as_of = resolve_as_of(spark, as_of)
    out = bollinger(series(spark, root, as_of), keys=KEYS).select("asset_id", "date", "price", *BAND_COLUMNS)
    return store(out, spark, root, "bollinger")


def panel_frame(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Indicators over the whole history, kept for the last ``PANEL_DAYS`` closed days with an SMA-10."""
    return panel_of(series(spark, root, as_of), as_of)


def panel_of(series_df: DataFrame, as_of: str) -> DataFrame:
    """The panel of any price series."""
    full = indicators(series_df)
    end = F.lit(as_of).cast("date")
    window = F.col("date").between(F.date_sub(end, PANEL_DAYS), F.date_sub(end, 1)) & F.col("sma_10").isNotNull()
    return full.where(window).select(*PANEL_COLUMNS)


def indicator_panel(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """All daily indicators of every asset in one wide panel for the last 180 closed days."""
    return panel_frame(spark, root, resolve_as_of(spark, as_of))


def with_volume_average(panel: DataFrame) -> DataFrame:
    """Seven-row mean of non-null volume within the panel's own rows."""
    return trailing_mean(panel, "total_volume", 7, "volume_avg_7", keys=KEYS)


def trailing_volume_mean(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Seven-row average volume within the report window, the basis of the volume signal."""
    as_of = resolve_as_of(spark, as_of)
    days = lookback(series(spark, root, as_of), as_of, PANEL_DAYS)
    return with_volume_average(days.select("asset_id", "date", "total_volume"))


def ema_crossovers(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Days on which an asset's EMA-12 crosses its EMA-26 (direction is the new state)."""
    as_of = resolve_as_of(spark, as_of)
    ema = ema_frame(spark, root, as_of).select("asset_id", "date", "ema_12", "ema_26")
    state = F.when(F.col("ema_12") > F.col("ema_26"), F.lit("up")).otherwise(F.lit("down"))
    staged = ema.withColumn("direction", state)
    staged = staged.withColumn("_prev", previous("direction", KEYS))
    return staged.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("direction"))).select(
        "asset_id", "date", "direction"
    )


def ema_incremental_update(
    spark: SparkSession, root: str, old_as_of: str | None = None, new_as_of: str | None = None
) -> DataFrame:
    """Extend the stored EMA table with days closed since ``old_as_of`` (default: three months earlier).

    Only a namespace without the table gets it built, as of ``old_as_of``. After that, each
    asset's last stored row is its state, and the recursion runs over all later days, however
    long ago the table was last extended.
    Returns the stored rows from ``old_as_of`` on, so a rerun returns the same rows.
    """
    new_as_of = resolve_as_of(spark, new_as_of)
    old_as_of = old_as_of or months_before(new_as_of, 3)
    path = stored_path(spark, root, "ema_incremental")
    if not stored_exists(spark, path):
        replace_table(ema_frame(spark, root, old_as_of), path)
    stored = spark.read.parquet(path)
    state = latest_by(stored, KEYS, ["date"], ["date", *EMA_COLUMNS]).withColumnRenamed("date", "_last")
    later = series(spark, root, new_as_of).select("asset_id", "date", "price")
    later = later.join(state.select(*KEYS, "_last"), list(KEYS), "left")
    later = later.where(F.col("_last").isNull() | (F.col("date") > F.col("_last"))).drop("_last")
    extended = extend_ema(later, state.drop("_last"), keys=KEYS).select("asset_id", "date", "price", *EMA_COLUMNS)
    # saved before the append, because the new rows are computed from the table that grows
    checkpoint_dir(spark)
    table = append_table(extended.checkpoint(), path)
    return table.where((F.col("date") >= F.lit(old_as_of).cast("date")) & (F.col("date") < F.lit(new_as_of).cast("date")))


def market_breadth(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per day: panel assets, how many close above their SMA-50, overbought and oversold counts."""
    panel = panel_frame(spark, root, resolve_as_of(spark, as_of))
    out = panel.groupBy("date").agg(
        F.count("*").alias("assets"),
        F.count(F.when(F.col("price") > F.col("sma_50"), 1)).alias("above_sma_50"),
        F.count(F.when(F.col("rsi_14") > 70, 1)).alias("overbought"),
        F.count(F.when(F.col("rsi_14") < 30, 1)).alias("oversold"),
    )
    return out.withColumn("pct_above_sma_50", 100.0 * F.col("above_sma_50") / F.col("assets"))


# --- reference SQL (DuckDB) ---------------------------------------------------


SERIES_SQL = f"""
SELECT asset_id, date, price, market_cap, total_volume,
       row_number() OVER (PARTITION BY asset_id ORDER BY date) AS rn
FROM ({DAILY_CLOSE_SQL}) WHERE price IS NOT NULL AND date < {SQL_AS_OF}
"""


def _ema_step(prev: str, span: int, x: str) -> str:
    a = 2.0 / (span + 1)
    return f"({sql_double(1.0 - a)} * {prev} + {sql_double(a)} * {x})"


def _sql_mean(n: int) -> str:
    frame = f"OVER (PARTITION BY s.asset_id ORDER BY s.rn ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN min(s.price) {frame} = max(s.price) {frame} THEN s.price ELSE avg(s.price) {frame} END"


_RSI_A = 2.0 / 15
_SIG_A = 2.0 / 10

# The recursion of every exponential indicator, one step per series row.
RECURSIVE_SQL = f"""
WITH RECURSIVE s AS ({SERIES_SQL}),
r AS (
  SELECT asset_id, rn, price AS prev, price AS e9, price AS e12, price AS e20, price AS e26, price AS e50, price AS e200,
         CAST(0 AS DOUBLE) AS sig, CAST(0 AS DOUBLE) AS ag, CAST(0 AS DOUBLE) AS al
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.asset_id, s.rn, s.price,
         {_ema_step('r.e9', 9, 's.price')}, {_ema_step('r.e12', 12, 's.price')}, {_ema_step('r.e20', 20, 's.price')},
         {_ema_step('r.e26', 26, 's.price')}, {_ema_step('r.e50', 50, 's.price')}, {_ema_step('r.e200', 200, 's.price')},
         ({sql_double(1.0 - _SIG_A)} * r.sig + {sql_double(_SIG_A)} * ({_ema_step('r.e12', 12, 's.price')} - {_ema_step('r.e26', 26, 's.price')})),
         ({sql_double(1.0 - _RSI_A)} * r.ag + {sql_double(_RSI_A)} * greatest(s.price - r.prev, 0)),
         ({sql_double(1.0 - _RSI_A)} * r.al + {sql_double(_RSI_A)} * greatest(r.prev - s.price, 0))
  FROM r JOIN s ON s.asset_id = r.asset_id AND s.rn = r.rn + 1
),
ind AS (
  SELECT s.asset_id, s.date, s.rn, s.price, s.market_cap, s.total_volume,
         {_sql_mean(10)} AS sma_10,
         {_sql_mean(20)} AS sma_20,
         {_sql_mean(50)} AS sma_50,
         CASE WHEN count(s.price) OVER w20 = 20 THEN avg(s.price) OVER w20 END AS middle_band,
         CASE WHEN count(s.price) OVER w20 = 20 THEN stddev_samp(s.price) OVER w20 END AS sd,
         r.e9 AS ema_9, r.e12 AS ema_12, r.e20 AS ema_20, r.e26 AS ema_26, r.e50 AS ema_50, r.e200 AS ema_200,
         r.e12 - r.e26 AS macd_line, r.sig AS signal_line, (r.e12 - r.e26) - r.sig AS histogram,
         CASE WHEN r.al = 0 THEN (CASE WHEN r.ag > 0 THEN CAST(100 AS DOUBLE) END)
              ELSE 100 - 100 / (1 + r.ag / r.al) END AS rsi_14
  FROM s JOIN r ON s.asset_id = r.asset_id AND s.rn = r.rn
  WINDOW w20 AS (PARTITION BY s.asset_id ORDER BY s.rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
full_ind AS (
  SELECT *, middle_band + 2 * sd AS upper_band, middle_band - 2 * sd AS lower_band,
         (middle_band + 2 * sd) - (middle_band - 2 * sd) AS bb_width,
         CASE WHEN (middle_band + 2 * sd) - (middle_band - 2 * sd) <> 0
              THEN (price - (middle_band - 2 * sd)) / ((middle_band + 2 * sd) - (middle_band - 2 * sd)) END AS percent_b
  FROM ind
),
panel AS (
  SELECT * FROM full_ind
  WHERE date BETWEEN {SQL_AS_OF} - INTERVAL 180 DAY AND {SQL_AS_OF} - INTERVAL 1 DAY AND sma_10 IS NOT NULL
),
panel_vol AS (
  SELECT *, avg(total_volume) OVER (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volume_avg_7
  FROM panel
)
"""

MOVING_AVERAGES_SQL = RECURSIVE_SQL + "SELECT asset_id, date, price, sma_10, sma_20, sma_50 FROM full_ind"
EMA_TABLE_SQL = RECURSIVE_SQL + "SELECT asset_id, date, price, ema_9, ema_12, ema_20, ema_26, ema_50, ema_200 FROM full_ind"
MACD_TABLE_SQL = RECURSIVE_SQL + "SELECT asset_id, date, macd_line, signal_line, histogram FROM full_ind"
RSI_TABLE_SQL = RECURSIVE_SQL + "SELECT asset_id, date, rsi_14 FROM full_ind"
BOLLINGER_TABLE_SQL = RECURSIVE_SQL + (
    "SELECT asset_id, date, price, middle_band, upper_band, lower_band, bb_width, percent_b FROM full_ind"
)
INDICATOR_PANEL_SQL = RECURSIVE_SQL + f"SELECT {', '.join(PANEL_COLUMNS)} FROM panel"
TRAILING_VOLUME_SQL = RECURSIVE_SQL + "SELECT asset_id, date, total_volume, volume_avg_7 FROM panel_vol"
EMA_CROSSOVERS_SQL = RECURSIVE_SQL + """
SELECT asset_id, date, direction FROM (
  SELECT asset_id, date, CASE WHEN ema_12 > ema_26 THEN 'up' ELSE 'down' END AS direction,
         lag(CASE WHEN ema_12 > ema_26 THEN 'up' ELSE 'down' END) OVER (PARTITION BY asset_id ORDER BY date) AS prev
  FROM full_ind)
WHERE prev IS NOT NULL AND prev <> direction
"""
EMA_INCREMENTAL_SQL = RECURSIVE_SQL + (
    "SELECT asset_id, date, price, ema_9, ema_12, ema_20, ema_26, ema_50, ema_200 FROM full_ind "
    "WHERE date >= DATE '2024-10-01'"
)
MARKET_BREADTH_SQL = RECURSIVE_SQL + """
SELECT date, count(*) AS assets,
       count(*) FILTER (WHERE price > sma_50) AS above_sma_50,
       count(*) FILTER (WHERE rsi_14 > 70) AS overbought,
       count(*) FILTER (WHERE rsi_14 < 30) AS oversold,
       100.0 * count(*) FILTER (WHERE price > sma_50) / count(*) AS pct_above_sma_50
FROM panel GROUP BY date
"""


def panel_from_stored(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The panel rebuilt from the separately stored indicator tables by key joins.

    Reads the daily-close, moving-average, EMA, RSI, MACD and Bollinger tables
    written by their jobs (same ``as_of``), keeps the report window and rows
    with an SMA-10. All joins are on ``(asset_id, date)``, so every side is
    shuffled once on the same key and the date bounds reach each scan.
    """
    as_of = resolve_as_of(spark, as_of)
    end = F.lit(as_of).cast("date")
    window = F.col("date").between(F.date_sub(end, PANEL_DAYS), F.date_sub(end, 1))

    def stored(name: str, cols) -> DataFrame:
        return spark.read.parquet(stored_path(spark, root, name)).select("asset_id", "date", *cols).where(window)

    keys = ["asset_id", "date"]
    base = stored("daily_close", ["price", "market_cap", "total_volume"]).where(F.col("price").isNotNull())
    out = base.join(stored("moving_averages", SMA_COLUMNS), keys, "left")
    out = out.join(stored("ema", PANEL_EMA_COLUMNS), keys, "left")
    out = out.join(stored("rsi", ["rsi_14"]), keys, "left")
    out = out.join(stored("macd", MACD_COLUMNS), keys, "left")
    out = out.join(stored("bollinger", BAND_COLUMNS), keys, "left")
    return out.where(F.col("sma_10").isNotNull()).select(*PANEL_COLUMNS)


def stored_indicator_panel(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Write the daily-close and five indicator tables, then join them into the panel."""
    from candlewick.plans.prices import daily_close_from_points

    as_of = resolve_as_of(spark, as_of)
    with reuse_daily_close(root, daily_close_from_points(spark, root)):
        for job in (moving_averages_table, ema_table, rsi_table, macd_table, bollinger_table):
            job(spark, root, as_of=as_of)
    return panel_from_stored(spark, root, as_of)
