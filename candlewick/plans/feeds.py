"""Feed ingests: raw payloads and paged rows to typed daily tables.

Rejected records never stop a run: they go to a quarantine table with their raw
body and a reason, and every ingest is a pure function of the landed input, so a
rerun after a stop rebuilds the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions import (
    SENTIMENT_ORDINALS,
    closing_date,
    epoch_seconds_date,
    finite_number,
    latest_value,
    sentiment_ordinal,
    strict_integer,
    utc_date,
)
from candlewick.operators.daily import latest_by
from candlewick.plans.common import prepare, sql_closing_date, sql_latest, store, stored_path
from candlewick.session import checkpoint_dir
from candlewick.sinks import append_table, replace_table, with_descriptions
from candlewick.sources.payloads import (
    CHART_ARRAYS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_MEASURES,
    UNPARSEABLE,
    chart_points_long,
    parse_chart_payloads,
    parse_sentiment_payloads,
    parse_snapshots,
)
from candlewick.sources.tables import read_table, stored_exists

STABLECOIN_ARRAYS = ("market_caps", "total_volumes")
ARRAY_MEASURE = {"prices": "price", "market_caps": "market_cap", "total_volumes": "total_volume"}
QUARANTINE_COLUMNS = ("feed", "record_id", "reason", "body")
SENTIMENT_COLUMNS = ("index_name", "date", "value", "value_classification", "numeric_sentiment")
SNAPSHOT_DESCRIPTIONS = {
    "snapshot_id": "Identifier of the raw snapshot the row was parsed from",
    "date": "UTC date of the snapshot's status timestamp",
    "data_eth_dominance": "Ether share of total market capitalisation, percent",
    "data_btc_dominance": "Bitcoin share of total market capitalisation, percent",
    "data_defi_volume_24h": "24-hour DeFi trading volume, USD",
    "data_defi_market_cap": "DeFi market capitalisation, USD",
    "data_stablecoin_volume_24h": "24-hour stablecoin trading volume, USD",
    "data_stablecoin_market_cap": "Stablecoin market capitalisation, USD",
    "data_derivatives_volume_24h": "24-hour derivatives trading volume, USD",
    "data_quote_USD_total_market_cap": "Total market capitalisation, USD",
    "data_quote_USD_total_volume_24h": "Total 24-hour trading volume, USD",
    "data_quote_USD_altcoin_volume_24h": "24-hour trading volume excluding bitcoin, USD",
    "data_quote_USD_altcoin_market_cap": "Market capitalisation excluding bitcoin, USD",
    "data_quote_USD_defi_market_cap": "DeFi market capitalisation as quoted in USD",
}


def quarantine_rows(rejected: DataFrame, feed: str, id_col: str) -> DataFrame:
    return rejected.select(
        F.lit(feed).alias("feed"), F.col(id_col).cast("bigint").alias("record_id"), "reason", "body"
    )


# --- market charts -----------------------------------------------------------

def raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_payloads", ["payload_id", "asset_id", "fetched_at", "body"])


def chart_payloads(spark: SparkSession, root: str) -> DataFrame:
    return parse_chart_payloads(raw_payloads(spark, root))


def daily_from_payload_points(points: DataFrame, arrays=CHART_ARRAYS, keys=("asset_id",)) -> DataFrame:
    """Per key and closing date, each measure at the latest epoch ms with a value (ties: greatest)."""
    aggs = [
        latest_value(F.when(F.col("measure") == a, F.col("value")), "ms").alias(ARRAY_MEASURE[a]) for a in arrays
    ]
    return points.groupBy(*keys, closing_date("ms").alias("date")).agg(*aggs)


def newest_payload_daily(parsed: DataFrame, arrays=CHART_ARRAYS) -> DataFrame:
    """Daily rows of each asset's newest accepted payload (ties: greatest payload_id).

    The newest payload is a mergeable max per asset, so map tasks keep one
    candidate body per asset and a hot asset is not funnelled into one task.
    """
    valid = parsed.where(F.col("reason").isNull())
    chosen = latest_by(valid, ["asset_id"], ["fetched_at", "payload_id"], ["payload_id", "j"])
    return daily_from_payload_points(chart_points_long(chosen, arrays), arrays)


def ingest_market_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's newest valid market-chart payload as its daily close, cap and volume table."""
    prepare(spark)
    parsed = chart_payloads(spark, root)
    replace_table(
        quarantine_rows(parsed.where(F.col("reason").isNotNull()), "chart", "payload_id"),
        stored_path(spark, root, "quarantine/market_chart"),
    )
    daily = newest_payload_daily(parsed)
    return store(daily, spark, root, "market_chart_daily", ["date"]).select(
        "asset_id", "date", "price", "market_cap", "total_volume"
    )


def stablecoin_ids(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose category is exactly 'stablecoin'; asset 3 is always one."""
    assets = read_table(spark, root, "assets", ["asset_id", "category"])
    return assets.where(F.col("category") == "stablecoin").select("asset_id")


def ingest_stablecoin(spark: SparkSession, root: str) -> DataFrame:
    """The market-chart ingest for stablecoins: market cap and volume only; prices are not needed."""
    prepare(spark)
    flagged = raw_payloads(spark, root).join(stablecoin_ids(spark, root).withColumn("_stable", F.lit(True)), "asset_id", "left")
    # other assets' bodies are dropped before anything is parsed
    parsed = parse_chart_payloads(flagged.where(F.col("_stable") | (F.col("asset_id") == 3)).drop("_stable"), STABLECOIN_ARRAYS)
    replace_table(
        quarantine_rows(parsed.where(F.col("reason").isNotNull()), "chart", "payload_id"),
        stored_path(spark, root, "quarantine/stablecoin"),
    )
    daily = newest_payload_daily(parsed, STABLECOIN_ARRAYS)
    return store(daily, spark, root, "stablecoin_daily", ["date"]).select(
        "asset_id", "date", "market_cap", "total_volume"
    )


def stablecoin_supply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of each stablecoin's market cap from the calendar day before; gaps are not bridged."""
    daily = ingest_stablecoin(spark, root)
    day_before = Window.partitionBy("asset_id").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    change = F.col("market_cap") - F.first("market_cap").over(day_before)
    return daily.select("asset_id", "date", "market_cap", change.alias("market_cap_change"))


HISTORY_COLUMNS = ("asset_id", "date", "price", "market_cap", "total_volume", "source_payload_id", "source_fetched_at")


def payload_history_rows(parsed: DataFrame) -> DataFrame:
    """Per asset and date, the daily row of the last payload (by fetched_at, payload_id) holding that date."""
    points = chart_points_long(parsed.where(F.col("reason").isNull()).select("asset_id", "payload_id", "fetched_at", "j"))
    aggs = []
    for a in CHART_ARRAYS:
        hit = F.col("measure") == a
        packed = F.struct(
            "fetched_at", "payload_id",
            F.when(hit & F.col("value").isNotNull(), F.col("ms")).alias("t"),
            F.when(hit, F.col("value")).alias("v"),
        )
        aggs.append(F.max(packed)["v"].alias(ARRAY_MEASURE[a]))
    src = F.max(F.struct("fetched_at", "payload_id"))
    return points.groupBy("asset_id", closing_date("ms").alias("date")).agg(*aggs, src.alias("_src")).select(
        "asset_id", "date", "price", "market_cap", "total_volume",
        F.col("_src.payload_id").alias("source_payload_id"), F.col("_src.fetched_at").alias("source_fetched_at"),
    )


def price_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all market-chart payloads into one daily history; a later fetch overwrites a day.

    A day that comes from a later fetch than the stored one is appended as a new version, and
    readers take the latest fetch. Nothing stored is rewritten, so a stop halfway loses no row,
    and rerunning the same payloads writes nothing. Only the months that the payloads
    touch are compared.
    """
    prepare(spark)
    path = stored_path(spark, root, "price_versions")
    keys, source = ["asset_id", "date"], ["source_fetched_at", "source_payload_id"]
    incoming = payload_history_rows(chart_payloads(spark, root)).withColumn("month", F.trunc("date", "month"))
    if stored_exists(spark, path):
        checkpoint_dir(spark)
        incoming = incoming.checkpoint()
        touched = spark.read.parquet(path).join(incoming.select("month").distinct(), "month", "left_semi")
        known = touched.groupBy(*keys).agg(F.max(F.struct(*source)).alias("_known"))
        newer = F.col("_known").isNull() | (F.struct(*source) > F.col("_known"))
        incoming = incoming.join(known, keys, "left").where(newer).drop("_known")
    history = append_table(incoming, path, ["month"])
    return latest_by(history, keys, source, list(HISTORY_COLUMNS[2:])).select(*HISTORY_COLUMNS[:-1])


# --- global-market snapshots -------------------------------------------------

def global_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed snapshots: id, instant, date, twelve measures and a reject reason."""
    snaps = read_table(spark, root, "market_snapshots", ["snapshot_id", "body"])
    return parse_snapshots(snaps)


GLOBAL_COLUMNS = ("snapshot_id", "date", *SNAPSHOT_COLUMNS)


def ingest_global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every parseable snapshot as one row (UTC date and twelve measures), appended once.

    Snapshot ids already in the history are not appended again, so reruns and
    restarts add nothing; repeated bodies under new ids are kept.
    """
    prepare(spark)
    parsed = global_metric_rows(spark, root)
    replace_table(
        quarantine_rows(parsed.where(F.col("reason").isNotNull()), "snapshot", "snapshot_id"),
        stored_path(spark, root, "quarantine/global_metrics"),
    )
    rows = with_descriptions(parsed.where(F.col("reason").isNull()).select(*GLOBAL_COLUMNS), SNAPSHOT_DESCRIPTIONS)
    path = stored_path(spark, root, "global_metrics")
    if stored_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("snapshot_id"), "snapshot_id", "left_anti")
    return append_table(rows, path, ["date"]).select(*GLOBAL_COLUMNS)


# --- sentiment ----------------------------------------------------------------

def sentiment_readings(parsed: DataFrame) -> DataFrame:
    """One row per reading of every parseable body, with a ``valid`` flag."""
    parseable = F.col("reason").isNull() | (F.col("reason") != UNPARSEABLE)
    readings = parsed.where(parseable & F.col("j.data").isNotNull()).select(
        "payload_id", "index_name", "fetched_at", "body", F.explode("j.data").alias("r")
    )
    value = strict_integer("r.value", "int")
    ts = strict_integer("r.timestamp", "bigint")
    return readings.select(
        "payload_id", "index_name", "fetched_at", "body",
        value.alias("value"), F.col("r.value_classification").alias("value_classification"),
        epoch_seconds_date(ts).alias("date"), (value.isNotNull() & ts.isNotNull()).alias("valid"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per index and day, the reading from the newest payload (ties: greatest payload_id)."""
    best = latest_by(
        readings.where("valid"), ["index_name", "date"], ["fetched_at", "payload_id"],
        ["value", "value_classification"],
    )
    return best.withColumn("numeric_sentiment", sentiment_ordinal("value_classification")).select(*SENTIMENT_COLUMNS)


def sentiment_frame(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "sentiment_payloads", ["payload_id", "index_name", "fetched_at", "body"])
    return parse_sentiment_payloads(payloads)


def ingest_sentiment_index(spark: SparkSession, root: str) -> DataFrame:
    """One fear-and-greed reading per index and day with its label and 1-to-5 ordinal."""
    prepare(spark)
    parsed = sentiment_frame(spark, root)
    readings = sentiment_readings(parsed)
    bad_readings = readings.where(~F.col("valid")).select(
        F.lit("sentiment_reading").alias("feed"), F.col("payload_id").cast("bigint").alias("record_id"),
        F.lit("invalid_reading").alias("reason"), "body",
    )
    bad_payloads = quarantine_rows(parsed.where(F.col("reason").isNotNull()), "sentiment", "payload_id")
    store(bad_payloads.unionByName(bad_readings), spark, root, "quarantine/sentiment")
    return store(latest_readings(readings), spark, root, "sentiment_index")


def latest_sentiment_readings(spark: SparkSession, root: str, n: int = 365) -> DataFrame:
    """The newest ``n`` daily readings of each sentiment index."""
    ingested = ingest_sentiment_index(spark, root)
    rn = F.row_number().over(Window.partitionBy("index_name").orderBy(F.desc("date")))
    return ingested.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")


# --- paged metrics, macro series, exchange bars ---------------------------------

def asset_metric_frame(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "asset_metrics", ["asset", "time", "CapMVRVCur", "fetched_at"])
    return rows.select(
        "asset", "time", "CapMVRVCur", "fetched_at",
        utc_date(F.try_to_timestamp("time")).alias("date"), finite_number("CapMVRVCur").alias("mvrv"),
    )


def asset_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, the ratio of the newest fetch that has a finite one."""
    good = asset_metric_frame(spark, root).where(F.col("mvrv").isNotNull() & F.col("date").isNotNull())
    return latest_by(good, ["asset", "date"], ["fetched_at", "mvrv"], ["mvrv"])


def ingest_asset_metric(spark: SparkSession, root: str) -> DataFrame:
    """Daily market-to-realised value ratio per asset; rows without a finite ratio are quarantined."""
    prepare(spark)
    rows = asset_metric_frame(spark, root)
    bad = rows.where(F.col("mvrv").isNull() | F.col("date").isNull())
    replace_table(
        bad.select(F.lit("asset_metric").alias("feed"), "asset", "time", "CapMVRVCur", "fetched_at"),
        stored_path(spark, root, "quarantine/asset_metric"),
    )
    return store(asset_metric_rows(spark, root), spark, root, "asset_metric", ["date"]).select(
        "asset", "date", "mvrv"
    )


OPEN_VINTAGE = "9999-12-31"


def macro_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "macro_observations", ["series_id", "date", "value", "realtime_start", "realtime_end"])
    return rows.select(
        "series_id", F.to_date("date").alias("date"), finite_number("value").alias("value"),
        F.to_date("realtime_start").alias("realtime_start"), "realtime_end",
    )


def current_vintage(rows: DataFrame) -> DataFrame:
    """Open-vintage observations, one per series and month (latest realtime_start, then greatest value)."""
    open_rows = rows.where(F.col("realtime_end") == OPEN_VINTAGE)
    return latest_by(open_rows, ["series_id", "date"], ["realtime_start", "value"], ["value"])


def ingest_macro_series(spark: SparkSession, root: str) -> DataFrame:
    """Current-vintage monthly macro observations; '.' and other non-numbers become null."""
    prepare(spark)
    out = current_vintage(macro_rows(spark, root))
    return store(out, spark, root, "macro_series", ["date"]).select(
        "series_id", "date", "value"
    )


def exchange_closes(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and exchange-local day, the greatest non-null close (the date's UTC offset is ignored)."""
    bars = read_table(spark, root, "index_bars", ["ticker", "date", "close"])
    day = F.to_date(F.substring("date", 1, 10))
    return bars.groupBy("ticker", day.alias("date")).agg(F.max(clean_close()).alias("close"))


def clean_close():
    return F.when(~F.isnan("close"), F.col("close"))


def ingest_daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing price per exchange ticker, dated by the exchange's own calendar day."""
    prepare(spark)
    out = exchange_closes(spark, root)
    return store(out, spark, root, "daily_closes", ["date"]).select(
        "ticker", "date", "close"
    )


# --- quarantine ---------------------------------------------------------------

def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw payload a feed ingest rejects, with the reason, across the three JSON feeds."""
    prepare(spark)
    chart = quarantine_rows(chart_payloads(spark, root).where(F.col("reason").isNotNull()), "chart", "payload_id")
    snap = quarantine_rows(global_metric_rows(spark, root).where(F.col("reason").isNotNull()), "snapshot", "snapshot_id")
    senti = quarantine_rows(sentiment_frame(spark, root).where(F.col("reason").isNotNull()), "sentiment", "payload_id")
    rejected = chart.unionByName(snap).unionByName(senti)
    stored = store(rejected, spark, root, "quarantine/payloads")
    return stored.select("feed", "record_id", "reason")


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql_chart_valid(arrays) -> str:
    checks = " AND ".join(
        f"coalesce(json_type(body, '$.{a}'), '') = 'ARRAY' AND TRY_CAST(json_extract(body, '$.{a}') AS DOUBLE[][]) IS NOT NULL"
        for a in arrays
    )
    return f"(CASE WHEN json_valid(body) THEN ({checks}) ELSE FALSE END)"


def _sql_chart_points(payloads: str, arrays) -> str:
    """Points of the given payloads matched across ``arrays`` by exact epoch ms."""
    parts = []
    for a in arrays:
        parts.append(
            f"{a} AS (SELECT payload_id, asset_id, fetched_at, CAST(pair[1] AS BIGINT) AS ms, "
            f"CASE WHEN NOT isnan(pair[2]) THEN pair[2] END AS v "
            f"FROM (SELECT payload_id, asset_id, fetched_at, unnest(CAST(json_extract(body, '$.{a}') AS DOUBLE[][])) AS pair "
            f"FROM {payloads}))"
        )
    first = arrays[0]
    joins = " ".join(f"JOIN {a} ON {a}.payload_id = {first}.payload_id AND {a}.ms = {first}.ms" for a in arrays[1:])
    values = ", ".join(f"{a}.v AS {ARRAY_MEASURE[a]}" for a in arrays)
    return (
        ", ".join(parts)
        + f", pts AS (SELECT {first}.payload_id, {first}.asset_id, {first}.fetched_at, {first}.ms, {values} "
        f"FROM {first} {joins})"
    )


def _sql_newest_chart(arrays, payload_filter: str = "TRUE") -> str:
    measures = [ARRAY_MEASURE[a] for a in arrays]
    picks = ", ".join(f"{sql_latest(m, 'ms')} AS {m}" for m in measures)
    return f"""
WITH valid AS (SELECT * FROM chart_payloads WHERE {_sql_chart_valid(arrays)} AND {payload_filter}),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC, payload_id DESC) AS k
                          FROM valid) WHERE k = 1),
{_sql_chart_points('chosen', arrays)}
SELECT asset_id, {sql_closing_date('ms')} AS date, {picks}
FROM pts GROUP BY asset_id, {sql_closing_date('ms')}
"""


INGEST_MARKET_CHART_SQL = _sql_newest_chart(CHART_ARRAYS)
INGEST_STABLECOIN_SQL = _sql_newest_chart(
    STABLECOIN_ARRAYS,
    "(asset_id = 3 OR asset_id IN (SELECT asset_id FROM assets WHERE category = 'stablecoin'))",
)

STABLECOIN_SUPPLY_CHANGES_SQL = f"""
WITH d AS ({INGEST_STABLECOIN_SQL})
SELECT d.asset_id, d.date, d.market_cap, d.market_cap - p.market_cap AS market_cap_change
FROM d LEFT JOIN d p ON p.asset_id = d.asset_id AND p.date = d.date - 1
"""
PRICE_HISTORY_UPSERT_SQL = f"""
WITH valid AS (SELECT * FROM chart_payloads WHERE {_sql_chart_valid(CHART_ARRAYS)}),
{_sql_chart_points('valid', CHART_ARRAYS)},
per_payload AS (
  SELECT asset_id, {sql_closing_date('ms')} AS date, payload_id, fetched_at,
         {sql_latest('price', 'ms')} AS price, {sql_latest('market_cap', 'ms')} AS market_cap,
         {sql_latest('total_volume', 'ms')} AS total_volume
  FROM pts GROUP BY asset_id, {sql_closing_date('ms')}, payload_id, fetched_at
)
SELECT asset_id, date, price, market_cap, total_volume, payload_id AS source_payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id, date ORDER BY fetched_at DESC, payload_id DESC) AS k FROM per_payload)
WHERE k = 1
"""

_ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
_TS = "json_extract_string(body, '$.status.timestamp')"

# Accepted snapshots: instant truncated to microseconds, UTC date and the twelve measures.
GLOBAL_ROWS_SQL = f"""
SELECT snapshot_id,
       make_timestamp(CAST(epoch(CAST(left({_TS}, 19) AS TIMESTAMP)) AS BIGINT) * 1000000
         + CAST(left(rpad(coalesce(regexp_extract({_TS}, '\\.(\\d+)', 1), ''), 9, '0'), 6) AS BIGINT)) AS status_ts,
       CAST(left({_TS}, 10) AS DATE) AS date,
       {", ".join(
           "CASE WHEN NOT isnan(TRY_CAST(json_extract(body, '$." + ".".join(path) + "') AS DOUBLE)) THEN "
           "TRY_CAST(json_extract(body, '$." + ".".join(path) + "') AS DOUBLE) END AS " + name
           for path, name in zip(SNAPSHOT_MEASURES, SNAPSHOT_COLUMNS))}
FROM market_snapshots
WHERE CASE WHEN json_valid(body) THEN regexp_matches(coalesce({_TS}, ''), '{_ISO_RE}') ELSE FALSE END
"""
INGEST_GLOBAL_METRICS_SQL = f"SELECT {', '.join(GLOBAL_COLUMNS)} FROM ({GLOBAL_ROWS_SQL})"

_SENTIMENT_LABEL_SQL = "CASE value_classification " + " ".join(
    f"WHEN '{k}' THEN CAST({v} AS BIGINT)" for k, v in SENTIMENT_ORDINALS.items()
) + " END"

SENTIMENT_READINGS_SQL = """
SELECT payload_id, index_name, fetched_at,
       json_extract_string(r, '$.value') AS value_text, json_extract_string(r, '$.value_classification') AS value_classification,
       json_extract_string(r, '$.timestamp') AS ts_text
FROM (SELECT payload_id, index_name, fetched_at, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
      FROM sentiment_payloads
      WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data'), '') = 'ARRAY' ELSE FALSE END)
"""

INGEST_SENTIMENT_INDEX_SQL = f"""
WITH rd AS ({SENTIMENT_READINGS_SQL}),
ok AS (
  SELECT index_name, payload_id, fetched_at, value_classification, TRY_CAST(value_text AS INTEGER) AS value,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(ts_text AS BIGINT) / 86400) AS INTEGER) AS DATE) AS date
  FROM rd
  WHERE regexp_full_match(coalesce(value_text, ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(ts_text, ''), '[+-]?[0-9]+')
    AND TRY_CAST(value_text AS INTEGER) IS NOT NULL AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
)
SELECT index_name, date, value, value_classification, {_SENTIMENT_LABEL_SQL} AS numeric_sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name, date
                               ORDER BY fetched_at DESC, payload_id DESC, value DESC, value_classification DESC NULLS LAST) AS k
  FROM ok) WHERE k = 1
"""
LATEST_SENTIMENT_READINGS_SQL = f"""
SELECT index_name, date, value, value_classification, numeric_sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY date DESC) AS n FROM ({INGEST_SENTIMENT_INDEX_SQL}))
WHERE n <= 365
"""

INGEST_ASSET_METRIC_SQL = """
SELECT asset, date, mvrv FROM (
  SELECT asset, CAST(left(time, 10) AS DATE) AS date, TRY_CAST(CapMVRVCur AS DOUBLE) AS mvrv,
         row_number() OVER (PARTITION BY asset, CAST(left(time, 10) AS DATE)
                            ORDER BY fetched_at DESC, TRY_CAST(CapMVRVCur AS DOUBLE) DESC) AS k
  FROM asset_metrics WHERE isfinite(TRY_CAST(CapMVRVCur AS DOUBLE)))
WHERE k = 1
"""

MACRO_ROWS_SQL = """
SELECT series_id, CAST(date AS DATE) AS date,
       CASE WHEN NOT isnan(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS value,
       CAST(realtime_start AS DATE) AS realtime_start, realtime_end
FROM macro_observations
"""
INGEST_MACRO_SERIES_SQL = f"""
SELECT series_id, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start DESC, value DESC NULLS LAST) AS k
  FROM ({MACRO_ROWS_SQL}) WHERE realtime_end = '{OPEN_VINTAGE}')
WHERE k = 1
"""

INGEST_DAILY_CLOSES_SQL = """
SELECT ticker, CAST(left(date, 10) AS DATE) AS date, max(CASE WHEN NOT isnan(close) THEN close END) AS close
FROM index_bars GROUP BY ticker, CAST(left(date, 10) AS DATE)
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT 'chart' AS feed, payload_id AS record_id,
       CASE WHEN NOT json_valid(body) THEN 'unparseable' ELSE 'missing_fields' END AS reason
FROM chart_payloads WHERE NOT ({_sql_chart_valid(CHART_ARRAYS)})
UNION ALL
SELECT 'snapshot', snapshot_id, CASE WHEN NOT json_valid(body) THEN 'unparseable' ELSE 'missing_fields' END
FROM market_snapshots
WHERE NOT (CASE WHEN json_valid(body) THEN regexp_matches(coalesce({_TS}, ''), '{_ISO_RE}') ELSE FALSE END)
UNION ALL
SELECT 'sentiment', payload_id, CASE WHEN NOT json_valid(body) THEN 'unparseable' ELSE 'missing_fields' END
FROM sentiment_payloads
WHERE NOT (CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data'), '') = 'ARRAY'
                AND json_extract_string(body, '$.metadata.error') IS NULL ELSE FALSE END)
"""
