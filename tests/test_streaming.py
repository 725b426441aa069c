"""Streams over split, reordered and restarted input end equal to their batch results."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlewick.streaming import jobs
from tests.compare import assert_matches


def land_parts(src_root: str, table: str, dest_root: Path, parts: int, take: range, reverse: bool = False) -> None:
    """Write slices ``take`` of ``table`` (cut into ``parts`` files) into a landing folder."""
    data = pq.read_table(f"{src_root}/{table}.parquet")
    if reverse:
        data = data.take(list(range(data.num_rows - 1, -1, -1)))
    folder = dest_root / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-data.num_rows // parts)
    for i in take:
        pq.write_table(data.slice(i * size, size), folder / f"part-{i:03d}.parquet")


CASES = [
    ("chart_points", jobs.stream_daily_close, jobs.STREAM_DAILY_CLOSE_SQL, ["asset_id", "date"]),
    ("chart_points", jobs.stream_point_landing, jobs.STREAM_POINT_LANDING_SQL,
     ["asset_id", "ts_ms", "price", "market_cap", "total_volume", "fetched_at"]),
    ("blocks", jobs.stream_daily_transactions, jobs.STREAM_DAILY_TRANSACTIONS_SQL, ["chain", "date"]),
    ("sentiment_payloads", jobs.stream_sentiment_readings, jobs.STREAM_SENTIMENT_READINGS_SQL, ["index_name", "date"]),
    ("chart_points", jobs.stream_live_signals, jobs.STREAM_LIVE_SIGNALS_SQL, ["asset_id"]),
    ("market_snapshots", jobs.stream_snapshots, jobs.STREAM_SNAPSHOTS_SQL, ["snapshot_id"]),
]


@pytest.mark.parametrize("table,job,sql,keys", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_split_restart_rerun(spark, odd, fresh_warehouse, table, job, sql, keys):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "landing"
    # newest rows first, so later fetches arrive before earlier ones
    land_parts(odd, table, root, parts=6, take=range(0, 3), reverse=True)
    job(spark, str(root), max_files_per_trigger=1)
    land_parts(odd, table, root, parts=6, take=range(3, 6), reverse=True)
    job(spark, str(root), max_files_per_trigger=2)
    first = assert_matches(job(spark, str(root)), str(root), sql, keys)
    # a run with nothing new changes nothing
    assert assert_matches(job(spark, str(root)), str(root), sql, keys) == first


@pytest.mark.parametrize("table,job,sql,keys", CASES, ids=[c[1].__name__ for c in CASES])
def test_an_empty_feed_gives_no_rows(spark, odd, fresh_warehouse, table, job, sql, keys):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "landing"
    folder = root / f"{table}.parquet"
    folder.mkdir(parents=True)
    pq.write_table(pq.read_table(f"{odd}/{table}.parquet").slice(0, 0), folder / "part-000.parquet")
    assert assert_matches(job(spark, str(root)), str(root), sql, keys) == 0


@pytest.mark.parametrize("job,table", [(jobs.stream_snapshots, "market_snapshots"), (jobs.stream_sentiment_readings, "sentiment_payloads")])
def test_a_feed_with_only_broken_bodies_gives_no_rows(spark, odd, fresh_warehouse, job, table):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = pq.read_table(f"{odd}/{table}.parquet").slice(0, 5)
    broken = rows.set_column(rows.schema.get_field_index("body"), "body", [["{cut off"] * len(rows)])  # made up for the test
    pq.write_table(broken, root / f"{table}.parquet")
    assert job(spark, str(root)).count() == 0
