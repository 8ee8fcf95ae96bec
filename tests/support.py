"""Helpers to compare Spark results with DuckDB statements and known answers."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    tables: dict[str, list[str]] = {}
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        # A table may arrive as several files named <table>-<n>.parquet.
        tables.setdefault(os.path.basename(path)[: -len(".parquet")].split("-")[0], []).append(path)
    for name, paths in tables.items():
        files = ", ".join(f"'{p}'" for p in paths)
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet([{files}])")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(tz=None).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b, tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "asDict"):
        a = a.asDict()
    if hasattr(b, "asDict"):
        b = b.asDict()
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return _norm(a) == _norm(b)
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, tol: float = 1e-7) -> None:
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    expected.sort(key=lambda r: _sort_key(tuple(_norm(x) for x in r)))
    for a, e in zip(actual, expected):
        assert close(tuple(a), tuple(e), tol), (a, e)
