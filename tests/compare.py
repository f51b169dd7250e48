"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("spaces", "entities", "usage_events", "usage_responses", "usage_history", "ingest_requests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("f", float(v))
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v[0] == "f":
            out.append((1, round(v[1], 4)))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, *, columns: list[str] | None = None) -> int:
    """Assert the multiset of rows is equal (floats within 1e-6 relative); return the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    use = columns or got_cols
    assert [c.lower() for c in cols] == [c.lower() for c in use] or set(c.lower() for c in cols) == set(c.lower() for c in use), (cols, use)
    idx = [[c.lower() for c in cols].index(c.lower()) for c in use]
    exp = [tuple(_norm(r[i]) if r[i] is not None else None for i in idx) for r in expected]
    got = [tuple(_norm(r[c]) if r[c] is not None else None for c in use) for r in spark_df.select(*use).collect()]
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    exp.sort(key=_key)
    got.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row mismatch:\n got {g}\n exp {e}"
    return len(got)
