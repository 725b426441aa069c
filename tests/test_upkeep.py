"""Context as of a day, repairs after late data, reloaded ranges and ordered exports."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlewick.plans import context, dashboard, upkeep
from candlewick.plans.common import stored_path
from candlewick.plans.indicators import indicators, series
from candlewick.sinks import current_copy, merge_versions

MS_PER_DAY = 86_400_000


def rows(spark, schema: str, *values):
    """Rows whose dates are given as text."""
    names = [part.split() for part in schema.split(", ")]
    text = spark.createDataFrame(values, ", ".join(f"{n} {'string' if t == 'date' else t}" for n, t in names))
    return text.select(*[F.col(n).cast(t) for n, t in names])


def plain(df, *columns):
    return sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.select(*columns).collect())


def test_readings_are_carried_forward_and_never_back(spark):
    days = rows(spark, "date date", ("2024-01-01",), ("2024-01-03",), ("2024-01-09",))
    readings = rows(spark, "date date, v double", ("2024-01-02", 5.0), ("2024-01-03", None), ("2024-01-09", 7.0), ("2024-01-10", 9.0))
    assert plain(context.carried_forward(days, readings, "v"), "date", "v") == [("2024-01-01", None), ("2024-01-03", 5.0), ("2024-01-09", 7.0)]


def test_macro_values_count_as_then_published(spark):
    days = rows(spark, "date date", ("2024-02-01",), ("2024-02-20",), ("2024-03-05",), ("2024-04-01",))
    vintages = rows(
        spark, "date date, value double, realtime_start date, realtime_end string",
        ("2024-01-01", 100.0, "2024-02-10", "2024-03-01"),
        ("2024-01-01", 101.0, "2024-03-02", "9999-12-31"),  # revised
        ("2024-02-01", None, "2024-03-04", "2024-03-31"),  # announced, but still missing
        ("2024-02-01", 102.0, "2024-04-01", "9999-12-31"),
    )
    found = plain(context.published_values(days, vintages), "date", "value", "month")
    assert found == [("2024-02-01", None, None), ("2024-02-20", 100.0, "2024-01-01"), ("2024-03-05", 101.0, "2024-01-01"), ("2024-04-01", 102.0, "2024-02-01")]


def land_points(folder: Path, name: str, points: list[tuple[int, int, float, int]]) -> None:
    """Points as (asset, closing day of January 2024, price, day on which it landed)."""
    first = int(dt.datetime(2024, 1, 1, tzinfo=dt.UTC).timestamp()) * 1000
    out = [
        {"asset_id": a, "ts_ms": first + d * MS_PER_DAY, "price": p, "market_cap": None, "total_volume": None, "fetched_at": dt.datetime(2024, 1, f)}
        for a, d, p, f in points
    ]
    schema = pa.schema([("asset_id", pa.int64()), ("ts_ms", pa.int64()), *((c, pa.float64()) for c in ("price", "market_cap", "total_volume")), ("fetched_at", pa.timestamp("us", "UTC"))])
    (folder / "chart_points.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(out, schema), folder / "chart_points.parquet" / name)


def test_only_what_late_points_changed_is_repaired(spark, fresh_warehouse):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "landing"
    land_points(root, "a.parquet", [(a, d, 10.0 * a + d, d + 1) for a in (1, 2) for d in range(1, 9)])
    run = dict(as_of="2024-01-09", loaded_until="2024-01-10 00:00:00")
    assert upkeep.repair_late_indicators(spark, str(root), **run).count() == 0
    land_points(root, "b.parquet", [(1, 5, 99.0, 20), (2, 3, 23.0, 20)])  # the second repeats a known close
    # the same moment of day 5: of equal timestamps the greatest value counts
    spark.catalog.clearCache()
    repaired = upkeep.repair_late_indicators(spark, str(root), **run)
    assert plain(repaired, "asset_id", "date", "price")[:2] == [(1, "2024-01-05", 99.0), (1, "2024-01-06", 16.0)]
    assert repaired.count() == 4

    path = stored_path(spark, str(root), "repaired_indicators")
    versions = spark.read.parquet(path)
    assert plain(versions.where("_batch > 0"), "asset_id", "date") == [(1, f"2024-01-0{d}") for d in range(5, 9)]
    full = indicators(series(spark, str(root), "2024-01-09")).select(*upkeep.INDICATOR_COLUMNS)
    assert upkeep.current_rows(versions, upkeep.DAY_KEYS).select(*full.columns).exceptAll(full).isEmpty()
    before = versions.count()
    assert upkeep.repair_late_indicators(spark, str(root), **run).count() == 4
    assert spark.read.parquet(path).count() == before


def test_merging_replaces_and_removes_within_its_scope_only(spark):
    path, schema = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", "k long, date date, v double"
    merge_versions(rows(spark, schema, (1, "2024-01-30", 1.0), (2, "2024-02-01", 2.0), (3, "2024-02-02", 3.0)), path, ["k", "date"], lambda t: t)

    def reload():
        february = rows(spark, schema, (2, "2024-02-01", None), (4, "2024-02-03", 4.0))
        return merge_versions(february, path, ["k", "date"], lambda t: t.where("date >= '2024-02-01'"))

    want = [(1, "2024-01-30", 1.0), (2, "2024-02-01", None), (4, "2024-02-03", 4.0)]
    assert plain(reload(), "k", "date", "v") == want
    files = len(spark.read.parquet(path).inputFiles())
    assert plain(reload(), "k", "date", "v") == want
    assert len(spark.read.parquet(path).inputFiles()) == files
    assert merge_versions(rows(spark, schema).limit(0), path + "-empty", ["k", "date"], lambda t: t).count() == 0


def test_two_adjoining_ranges_equal_one(spark, odd, fresh_warehouse):
    upkeep.backfill_feeds(spark, odd, "2024-01-01", "2024-01-20")
    upkeep.backfill_feeds(spark, odd, "2024-01-21", "2024-02-10")
    history = upkeep.current_rows(spark.read.parquet(stored_path(spark, odd, "feed_history")), upkeep.FEED_KEYS).drop("month")
    once = upkeep.feed_values(spark, odd, "2024-01-01", "2024-02-10")
    assert history.select(*once.columns).exceptAll(once).isEmpty() and history.count() == once.count() > 0


def test_page_files_continue_each_other_in_date_order(spark, sf0001, fresh_warehouse):
    dashboard.dashboard_pages_export(spark, sf0001)
    for page in dashboard.PAGES:
        files = sorted(Path(stored_path(spark, sf0001, f"pages/{page}").removeprefix("file:")).glob("*.csv"))
        lines = [f.read_text().splitlines() for f in files]
        header = lines[0][0].split(",")
        assert all(own[0].split(",") == header for own in lines)
        keys = [(c[header.index("date")], int(c[header.index("asset_id")])) for own in lines for c in (line.split(",") for line in own[1:])]
        assert keys == sorted(keys) and keys


def test_old_versions_are_merged_out_and_recent_ones_stay(spark, fresh_warehouse):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "landing"
    path = stored_path(spark, str(root), "price_knowledge")

    def compact(keep_from):
        spark.catalog.clearCache()
        return plain(upkeep.compact_price_versions(spark, str(root), keep_from), "date", "known_on", "price")

    # the close of day 1 grows on days 2, 4 and 6; on day 5 it is only repeated
    land_points(root, "a.parquet", [(1, 1, 10.0, 2), (1, 1, 11.0, 4), (1, 1, 11.0, 5), (1, 2, 20.0, 3)])
    kept = [("2024-01-01", "2024-01-02", 10.0), ("2024-01-01", "2024-01-04", 11.0), ("2024-01-02", "2024-01-03", 20.0)]
    assert compact("2024-01-01") == kept
    land_points(root, "b.parquet", [(1, 1, 12.0, 6)])
    assert compact("2024-01-05") == [kept[1], ("2024-01-01", "2024-01-06", 12.0), kept[2]]
    files = len(spark.read.parquet(current_copy(spark, path)).inputFiles())
    assert compact("2024-01-05") == [kept[1], ("2024-01-01", "2024-01-06", 12.0), kept[2]]
    assert len(spark.read.parquet(current_copy(spark, path)).inputFiles()) == files == 1

    # a copy whose writing was stopped has no mark of its end, and is not read
    whole = current_copy(spark, path)
    other = whole.replace("copy-a", "copy-x").replace("copy-b", "copy-a").replace("copy-x", "copy-b")
    spark.read.parquet(whole).limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(other)
    assert current_copy(spark, path) == whole
    assert compact("2024-01-07") == [("2024-01-01", "2024-01-06", 12.0), kept[2]]
