"""Compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "assets", "chart_points", "chart_payloads", "blocks", "market_snapshots", "sentiment_payloads",
    "asset_metrics", "macro_observations", "index_bars",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if not path.exists():
            continue
        source = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(spark_df, root: str, sql: str, keys: list[str], rel: float = 1e-9) -> int:
    """Same rows as the reference (sorted by ``keys``); doubles within ``rel``. Returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    keyfn = lambda r: tuple((x is None, str(x)) for x in r[: len(keys)])
    g = sorted(_rows(got, keys + [c for c in cols if c not in keys]), key=keyfn)
    w = sorted(_rows(want, keys + [c for c in cols if c not in keys]), key=keyfn)
    assert len(g) == len(w), f"row count {len(g)} != reference {len(w)}"
    bad = []
    for rg, rw in zip(g, w):
        if not all(_same(a, b, rel) for a, b in zip(rg, rw)):
            bad.append((rg, rw))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
