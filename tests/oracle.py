"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["employee_snapshots", "prediction_log", "scoring_runs", "feature_policy", "column_catalog"]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _plain(v):
    return v.item() if hasattr(v, "item") else v


def assert_same(df, base_dir: str, sql: str, places: int = 6, tol: float = 1e-9) -> None:
    """Same rows in any order; doubles equal within ``tol`` (relative, at least absolute)."""
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(_plain(v) for v in r) for r in df.select(*cols).collect()]
    expected = [tuple(_plain(v) for v in r) for r in expected]

    def order(row):
        return _key(tuple(_norm(v, places) for v in row))

    e = sorted(expected, key=order)
    g = sorted(got, key=order)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        ok = all(_close(x, y, tol) for x, y in zip(a, b))
        assert ok, f"\n spark:  {a}\n duckdb: {b}\n columns: {cols}"
