"""Hand-worked cases for the operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions import closing_date, finite_number, fmt_fixed, sentiment_ordinal, week_ending_sunday
from candlewick.operators.daily import daily_close
from candlewick.operators.signals import bollinger_signal, rsi_signal, sentiment, with_signals, with_votes
from candlewick.operators.smoothing import blocked_ema, ema_family, time_blocks
from candlewick.operators.windows import bollinger, sma
from candlewick.plans.weekly import weekly_close

D0 = dt.date(2024, 1, 1)


def series(spark, prices, asset=1):
    rows = [(asset, D0 + dt.timedelta(days=i), None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "asset_id bigint, date date, price double")


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_closing_date_and_latest_non_null(spark):
    pts = spark.createDataFrame(
        [(1, 1704153600000, 10.0, 1.0, 1.0), (1, 1704186000000, 11.0, None, float("nan")),
         (1, 1704186000000, 12.0, 2.0, 3.0)],
        "asset_id bigint, ts_ms bigint, price double, market_cap double, total_volume double",
    )
    out = daily_close(pts).collect()
    assert len(out) == 1
    row = out[0]
    assert row["date"] == dt.date(2024, 1, 1)
    # equal timestamps take the greatest value; NaN never wins
    assert (row["price"], row["market_cap"], row["total_volume"]) == (12.0, 2.0, 3.0)
    assert spark.range(1).select(closing_date(F.lit(1704153600000)).alias("d")).first()["d"] == dt.date(2024, 1, 1)


def test_last_non_null_when_latest_is_null(spark):
    pts = spark.createDataFrame(
        [(1, 1704153600000, 10.0), (1, 1704186000000, None)], "asset_id bigint, ts_ms bigint, price double"
    )
    assert daily_close(pts, measures=["price"]).first()["price"] == 10.0


def test_sma_short_frames(spark):
    out = sma(series(spark, [1, 2, 3, 4]), spans=[3])
    assert col(out, "sma_3") == [1.0, 1.5, 2.0, 3.0]


def test_ema_seed_and_recursion(spark):
    out = ema_family(series(spark, [10, 20, 30]), spans=[4], macd=False, rsi=False)
    assert all(close(a, b) for a, b in zip(col(out, "ema_4"), [10, 14, 20.4]))


def test_rsi_cases(spark):
    up = ema_family(series(spark, [10, 11, 10]), spans=[], macd=False, rsi=True)
    assert [close(a, b) for a, b in zip(col(up, "rsi_14"), [None, 100.0, 46.428571])] == [True] * 3
    falling = ema_family(series(spark, [3, 2, 1]), spans=[], macd=False, rsi=True)
    assert col(falling, "rsi_14") == [None, 0.0, 0.0]
    flat = ema_family(series(spark, [5, 5, 5]), spans=[], macd=False, rsi=True)
    assert col(flat, "rsi_14") == [None, None, None]


def test_macd(spark):
    out = ema_family(series(spark, [10, 20]), spans=[12, 26], macd=True, rsi=False).orderBy("date").collect()
    assert (out[0]["macd_line"], out[0]["signal_line"], out[0]["histogram"]) == (0.0, 0.0, 0.0)
    assert close(out[1]["macd_line"], 0.797721) and close(out[1]["signal_line"], 0.159544)
    assert close(out[1]["histogram"], 0.638177)


def test_bollinger(spark):
    out = bollinger(series(spark, list(range(1, 21)))).orderBy("date").collect()
    assert all(r["middle_band"] is None for r in out[:19])
    last = out[19]
    assert close(last["middle_band"], 10.5) and close(last["upper_band"], 22.332160)
    assert close(last["lower_band"], -1.332160) and close(last["percent_b"], 0.901448)
    flat = bollinger(series(spark, [5] * 20)).orderBy("date").collect()[19]
    assert flat["bb_width"] == 0.0 and flat["percent_b"] is None


@pytest.mark.parametrize("value,label", [(70.0, "BULLISH"), (50.0, "BEARISH"), (30.0, "BEARISH"), (None, "BEARISH")])
def test_rsi_thresholds(spark, value, label):
    df = spark.createDataFrame([(value,)], "rsi_14 double")
    assert df.select(rsi_signal().alias("s")).first()["s"].startswith(label)


@pytest.mark.parametrize("value,label", [(0.8, "BULLISH"), (0.5, "BEARISH"), (0.2, "BEARISH"), (None, "BEARISH")])
def test_percent_b_thresholds(spark, value, label):
    df = spark.createDataFrame([(value,)], "percent_b double")
    assert df.select(bollinger_signal().alias("s")).first()["s"].startswith(label)


def test_votes_count_families_and_mixed_family_twice(spark):
    # SMA and EMA mixed, RSI, MACD and Bollinger up, volume down
    row = dict(price=100.0, sma_10=90.0, sma_20=110.0, sma_50=90.0, ema_20=90.0, ema_12=1.0, ema_26=2.0,
               rsi_14=60.0, macd_line=2.0, signal_line=1.0, histogram=1.0, percent_b=0.6,
               total_volume=1.0, volume_avg_7=2.0)
    df = spark.createDataFrame([row])
    out = with_votes(with_signals(df)).first()
    assert (out["bullish"], out["bearish"]) == (5, 3)
    assert out["sentiment"] == "BULLISH"
    assert spark.createDataFrame([(62.5,)], "p double").select(fmt_fixed("p", 0).alias("t")).first()["t"] == "62"


def test_sentiment_bands(spark):
    df = spark.createDataFrame([(70.0,), (60.0,), (40.0,), (30.0,), (29.9,)], "p double")
    got = [r["s"] for r in df.select(sentiment("p").alias("s")).collect()]
    assert got == ["STRONGLY BULLISH", "BULLISH", "NEUTRAL", "BEARISH", "STRONGLY BEARISH"]


def test_weeks_with_empty_week(spark):
    daily = spark.createDataFrame(
        [("T", dt.date(2024, 1, 7), 1.0), ("T", dt.date(2024, 1, 8), 2.0), ("T", dt.date(2024, 1, 22), 3.0)],
        "ticker string, date date, close double",
    )
    got = [(r["week_end"], r["close"]) for r in weekly_close(daily).orderBy("week_end").collect()]
    assert got == [(dt.date(2024, 1, 7), 1.0), (dt.date(2024, 1, 14), 2.0), (dt.date(2024, 1, 21), None),
                   (dt.date(2024, 1, 28), 3.0)]
    label = spark.range(1).select(week_ending_sunday(F.lit(dt.date(2024, 1, 1))).alias("w")).first()["w"]
    assert label == dt.date(2024, 1, 7)


def test_bad_values_become_null(spark):
    df = spark.createDataFrame([(".", "Panic"), ("101.5", "Extreme Greed")], "v string, label string")
    got = df.select(finite_number("v").alias("n"), sentiment_ordinal("label").alias("o")).collect()
    assert (got[0]["n"], got[0]["o"]) == (None, None)
    assert (got[1]["n"], got[1]["o"]) == (101.5, 5)


def test_series_do_not_affect_one_another(spark):
    a = series(spark, [1, 5, 2, 8], asset=1)
    both = a.unionByName(series(spark, [100, 90, 95, 99], asset=2))
    alone = ema_family(a, spans=[9], rsi=True, macd=True).orderBy("date").collect()
    mixed = ema_family(both, spans=[9], rsi=True, macd=True).where("asset_id = 1").orderBy("date").collect()
    assert alone == mixed


def test_blocked_ema_matches_sequential(spark):
    # 300 invented points over 3 days, one repeated row, cut into many small blocks
    rows = [(7, 1_700_000_000_000 + i * 900_000, 50.0 + (i % 17) - (i % 5) * 0.5) for i in range(300)]
    rows.append(rows[10])
    pts = spark.createDataFrame(rows, "asset_id bigint, ts_ms bigint, price double")
    got = [r["ema"] for r in blocked_ema(pts, span=20, block_size=3_600_000).orderBy("ts_ms").collect()]
    a, y, want = 2 / 21, None, []
    for _, _, x in sorted(set(rows), key=lambda r: (r[1], r[2])):
        y = x if y is None else (1 - a) * y + a * x
        want.append(y)
    assert len(got) == len(want) and all(close(g, w, 1e-12) for g, w in zip(got, want))


def test_gain_loss_first_row_zero(spark):
    from candlewick.operators.windows import gain_loss

    out = gain_loss(series(spark, [10, 11, 10])).orderBy("date").collect()
    assert [(r["gain"], r["loss"]) for r in out] == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]


def test_range_filters(spark):
    from candlewick.operators.daily import lookback, within

    s = series(spark, list(range(10)))
    assert within(s, "2024-01-03", "2024-01-05").count() == 3
    assert lookback(s, "2024-01-06", 3).count() == 3


def test_flatten_struct_names_leaves(spark):
    from candlewick.functions import flatten_struct

    df = spark.createDataFrame([((1.0, (2.0,)),)], "j struct<a: double, q: struct<usd: double>>")
    leaves = flatten_struct(df.schema["j"].dataType, "j")
    assert sorted(leaves) == ["a", "q_usd"]
    assert df.select(*leaves.values()).first().asDict() == {"a": 1.0, "q_usd": 2.0}


def test_a_burst_of_points_is_split_into_blocks(spark):
    # an invented series: one point an hour, but for 1,000 within the tenth hour's 10 minutes
    quiet = spark.range(100).select((F.col("id") * 3_600_000).alias("ts_ms"))
    burst = spark.range(1000).select((F.lit(36_000_000) + F.col("id") * 600).alias("ts_ms"))
    pts = quiet.unionByName(burst).distinct().select(F.lit(1).alias("asset_id"), "ts_ms", (F.col("ts_ms") % 7919).cast("double").alias("price"))
    sizes = time_blocks(pts, ["asset_id"], "ts_ms", 100, 60_000).groupBy("block").count()
    assert sizes.count() >= 10
    whole = blocked_ema(pts, block_size=1 << 40).withColumnRenamed("ema", "expected")
    cut = blocked_ema(pts, target_block_points=100, slot=60_000)
    both = cut.join(whole, ["asset_id", "ts_ms", "price"])
    assert both.where("abs(ema - expected) <= 1e-9 * abs(expected) + 1e-9").count() == pts.count()
