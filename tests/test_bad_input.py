"""One bad row is rejected or reads as null; it never stops a job. All payloads here are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from candlewick.functions import finite_number
from candlewick.operators.windows import sma
from candlewick.plans import feeds, market
from candlewick.sources.payloads import parse_chart_payloads, parse_sentiment_payloads

GOOD = '{"prices": [[1704153600000, 1.5]], "market_caps": [[1704153600000, 2]], "total_volumes": [[1704153600000, 3]]}'


def landing(spark, **tables) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_chart_payload_reasons(spark):
    bodies = {
        GOOD: None,
        GOOD.replace("[1704153600000, 1.5]", "[1704153600000]"): "missing_fields",
        GOOD.replace("[1704153600000, 1.5]", "[]"): "missing_fields",
        GOOD + " xyz": "unparseable",
        GOOD + GOOD: "unparseable",
        GOOD[:-5]: "unparseable",
        '{"error": "busy"}': "missing_fields",
        "": "unparseable",
    }
    found = parse_chart_payloads(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r.body: r.reason for r in found.select("body", "reason").collect()} == bodies


def test_short_pair_does_not_stop_the_chart_ingest(spark, fresh_warehouse):
    rows = [(1, 7, GOOD), (2, 7, GOOD.replace(", 1.5]", "]")), (3, 8, GOOD + " xyz")]
    payloads = spark.createDataFrame(rows, "payload_id long, asset_id long, body string").withColumn("fetched_at", F.lit("2024-01-02").cast("timestamp"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payloads.write.parquet(f"{root}/chart_payloads.parquet")
    expected = [(7, "2024-01-01", 1.5, 2.0, 3.0)]
    for job in (feeds.ingest_market_chart, feeds.price_history_upsert):
        got = job(spark, root).select("asset_id", F.col("date").cast("string"), "price", "market_cap", "total_volume")
        assert [tuple(r) for r in got.collect()] == expected, job.__name__


def test_readings_of_an_unparseable_body_are_not_taken(spark):
    body = '{"data": [{"value": "40", "value_classification": "Fear", "timestamp": "1704153600"}], "metadata": {}}'
    rows = spark.createDataFrame([(1, "i", "t", body), (2, "i", "t", body + "]")], "payload_id long, index_name string, fetched_at string, body string")
    assert [r.payload_id for r in feeds.sentiment_readings(parse_sentiment_payloads(rows)).collect()] == [1]


def test_numbers_are_plain_decimals(spark):
    texts = {"1.5": 1.5, " -2 ": -2.0, ".5": 0.5, "1e3": 1000.0, "1.5d": None, "2f": None, "0x1p3": None, "NaN": None, "Infinity": None, ".": None, "": None, "1e999": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", finite_number("t").alias("v")).collect()
    assert {r.t: r.v for r in got} == texts


def test_snapshots_without_a_parseable_one(spark, fresh_warehouse):
    root = landing(spark, market_snapshots=([(1, "{"), (2, "")], "snapshot_id long, body string"))
    out = feeds.ingest_global_metrics(spark, root)
    assert out.count() == 0 and out.columns == list(feeds.GLOBAL_COLUMNS)


def test_caps_that_sum_to_zero_have_no_dominance(spark):
    points = ([(1, 1704153600000, 1.0, 0.0, 1.0)], "asset_id long, ts_ms long, price double, market_cap double, total_volume double")
    row = market.cap_dominance_from_points(spark, landing(spark, chart_points=points)).first()
    assert row.total_market_cap == 0 and row.btc_dominance is None and row.others_dominance is None


def test_a_flat_price_equals_its_averages(spark):
    rows = spark.range(60).select(F.explode(F.array(F.lit(0.1), F.lit(37.3))).alias("price"), F.col("id").alias("date"))
    flat = sma(rows.withColumn("asset_id", F.col("price")))
    assert flat.where("price <> sma_10 or price <> sma_20 or price <> sma_50").isEmpty()
