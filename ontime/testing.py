"""Helpers for checking a job's DataFrame against a plain-SQL statement of it.

The SQL runs in DuckDB over views named after the stored tables, a second
engine that shares none of Spark's code, so agreement is strong evidence.
Rows are compared as multisets; floating-point values within a tolerance.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

TABLES = ("deliveries", "order_entries", "carrier_partners", "delay_reasons", "shipment_updates")


def duckdb_rows(sql: str, data_dir: str, tables=TABLES):
    """Run ``sql`` in DuckDB with each table registered as a view; rows and column names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [tuple(r) for r in cur.fetchall()], cols


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, _dt.date)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def normalise(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _all_close(left: list, right: list, tolerance: float) -> bool:
    """Whether rows pair up one to one with equal values, floats within a tolerance."""
    def close(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=2 * tolerance)
        return a == b

    for row in left:
        match = next((i for i, other in enumerate(right) if len(row) == len(other) and all(map(close, row, other))), None)
        if match is None:
            return False
        right.pop(match)
    return not right


def diff_rows(got, want, digits: int = 6, limit: int = 5):
    """Human-readable difference between two row multisets ('' when equal)."""
    g, w = normalise(got, digits), normalise(want, digits)
    if _all_close(list((g - w).elements()), list((w - g).elements()), 10.0 ** -digits):
        return ""
    missing = list((w - g).elements())[:limit]
    extra = list((g - w).elements())[:limit]
    return (f"rows got={sum(g.values())} want={sum(w.values())}; "
            f"missing={missing}; unexpected={extra}")
