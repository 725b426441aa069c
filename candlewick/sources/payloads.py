"""Parsing of raw JSON feed payloads into typed columns.

Each parser keeps the payload's identifying columns, adds the parsed body and a
``reason`` column: null for an accepted payload, else ``'unparseable'`` (the body
is not JSON) or ``'missing_fields'`` (JSON without the fields the feed needs).
Parsing is per row, so it runs inside the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from candlewick.functions import clean_double, flatten_struct, iso_instant, utc_date

CORRUPT = "_corrupt_record"
UNPARSEABLE = "unparseable"
MISSING_FIELDS = "missing_fields"

# Market-chart response: arrays of [epoch_ms, value] pairs.
CHART_ARRAYS = ("prices", "market_caps", "total_volumes")
CHART_BODY_SCHEMA = ", ".join(f"{a} array<array<double>>" for a in CHART_ARRAYS) + f", {CORRUPT} string"

# Global-market snapshot: the twelve measures and their flattened names.
SNAPSHOT_MEASURES = (
    ("data", "eth_dominance"),
    ("data", "btc_dominance"),
    ("data", "defi_volume_24h"),
    ("data", "defi_market_cap"),
    ("data", "stablecoin_volume_24h"),
    ("data", "stablecoin_market_cap"),
    ("data", "derivatives_volume_24h"),
    ("data", "quote", "USD", "total_market_cap"),
    ("data", "quote", "USD", "total_volume_24h"),
    ("data", "quote", "USD", "altcoin_volume_24h"),
    ("data", "quote", "USD", "altcoin_market_cap"),
    ("data", "quote", "USD", "defi_market_cap"),
)
SNAPSHOT_COLUMNS = tuple("_".join(path) for path in SNAPSHOT_MEASURES)
SNAPSHOT_BODY_SCHEMA = (
    "status struct<timestamp: string>, "
    "data struct<eth_dominance: double, btc_dominance: double, defi_volume_24h: double, "
    "defi_market_cap: double, stablecoin_volume_24h: double, stablecoin_market_cap: double, "
    "derivatives_volume_24h: double, quote: struct<USD: struct<total_market_cap: double, "
    "total_volume_24h: double, altcoin_volume_24h: double, altcoin_market_cap: double, "
    f"defi_market_cap: double>>>, {CORRUPT} string"
)

# Fear-and-greed response: string-valued readings, newest first.
SENTIMENT_BODY_SCHEMA = (
    "name string, data array<struct<value: string, value_classification: string, "
    f"timestamp: string, time_until_update: string>>, metadata struct<error: string>, {CORRUPT} string"
)

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def parse_json(body: Column | str, schema: str) -> Column:
    """``from_json`` with a declared schema, keeping malformed text in ``_corrupt_record``."""
    b = F.col(body) if isinstance(body, str) else body
    return F.from_json(b, schema, _JSON_OPTIONS)


def is_json(body: Column | str, parsed: Column) -> Column:
    """True when the body is one well-formed JSON value and nothing else.

    ``from_json`` stops after the first value. With a zero after it, the body must make an array of two.
    A record whose fields merely have unexpected types also lands in the corrupt
    column, so only those rows pay for a second, untyped parse.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit(",0]"))) == 2
    return (
        F.when(parsed.isNull() | ~F.coalesce(alone, F.lit(False)), F.lit(False))
        .when(parsed[CORRUPT].isNull(), F.lit(True))
        .otherwise(F.get_json_object(b, "$").isNotNull())
    )


def _reason(json_ok: Column, fields_ok: Column) -> Column:
    return F.when(~json_ok, F.lit(UNPARSEABLE)).when(~fields_ok, F.lit(MISSING_FIELDS))


def parse_chart_payloads(payloads: DataFrame, arrays: tuple[str, ...] = CHART_ARRAYS) -> DataFrame:
    """Add ``j`` (parsed body) and ``reason``; a payload is accepted when all ``arrays`` are arrays of pairs."""
    df = payloads.withColumn("j", parse_json("body", CHART_BODY_SCHEMA))
    return df.withColumn("reason", _reason(is_json("body", F.col("j")), _fields_ok(arrays)))


def _fields_ok(arrays: tuple[str, ...]) -> Column:
    ok = F.lit(True)
    for a in arrays:
        whole_pairs = F.forall(F.col("j")[a], lambda pair: pair.isNull() | (F.size(pair) > 1))
        ok = ok & F.coalesce(whole_pairs, F.lit(False))
    return ok


def _tag_pair(measure: str):
    """A one-argument lambda (``transform`` reads a second argument as the index)."""
    return lambda p: F.struct(
        F.lit(measure).alias("measure"), F.get(p, 0).cast("bigint").alias("ms"), clean_double(F.get(p, 1)).alias("value")
    )


def chart_points_long(chosen: DataFrame, arrays: tuple[str, ...] = CHART_ARRAYS) -> DataFrame:
    """Explode accepted chart payloads into ``(…, measure, ms, value)`` rows.

    Only epoch milliseconds present in every one of ``arrays`` are kept: an inner
    match of the arrays on the exact timestamp, evaluated within the row. When
    all arrays carry the same timestamp sequence (the usual response) every
    point matches and nothing is filtered; only misaligned payloads pay for the
    set intersection.
    """
    ms_arrays = [F.transform(F.col("j")[a], lambda p: F.get(p, 0).cast("bigint")) for a in arrays]
    aligned = F.lit(True)
    for other in ms_arrays[1:]:
        aligned = aligned & (ms_arrays[0] == other)
    common = F.array_distinct(ms_arrays[0])
    for other in ms_arrays[1:]:
        common = F.array_intersect(common, other)
    pairs = F.concat(*[F.transform(F.col("j")[a], _tag_pair(a)) for a in arrays])
    matched = F.when(F.coalesce(aligned, F.lit(False)), pairs).otherwise(
        F.filter(pairs, lambda x: F.coalesce(F.array_contains(common, x["ms"]), F.lit(False)))
    )
    keep = [c for c in chosen.columns if c not in ("j", "body", "reason")]
    return chosen.select(*keep, F.explode(matched).alias("p")).where(F.col("p.ms").isNotNull()).select(
        *keep, "p.measure", "p.ms", "p.value"
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``status_ts`` (the snapshot instant), ``date``, the twelve flattened measures and ``reason``."""
    j = parse_json("body", SNAPSHOT_BODY_SCHEMA)
    df = snapshots.withColumn("j", j).withColumn("status_ts", iso_instant(F.col("j.status.timestamp")))
    df = df.withColumn("reason", _reason(is_json("body", F.col("j")), F.col("status_ts").isNotNull()))
    data_only = T.StructType([df.schema["j"].dataType["data"]])
    leaves = flatten_struct(data_only, "j")
    measures = [clean_double(leaves[name]).alias(name) for name in SNAPSHOT_COLUMNS]
    return df.select("*", utc_date("status_ts").alias("date"), *measures).drop("j")


def parse_sentiment_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``j`` (parsed body) and ``reason``; error text or no ``data`` array rejects a payload."""
    j = parse_json("body", SENTIMENT_BODY_SCHEMA)
    df = payloads.withColumn("j", j)
    fields_ok = F.col("j.data").isNotNull() & F.col("j.metadata.error").isNull()
    return df.withColumn("reason", _reason(is_json("body", F.col("j")), fields_ok))
