"""Comparing a Spark query with reference SQL run in DuckDB over the same tables.

Used by the test suite: both sides are collected (test-sized data only) and
compared as multisets of rows, with floating point values rounded.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

TABLES = (
    "schedule_feed", "position_reports", "position_lines", "schedule_documents",
    "status_updates", "delay_overrides", "reference_edits",
)


def duckdb_connection(base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    """Collect a (test-sized) Spark result as tuples, timestamps as naive UTC."""
    out = []
    for r in df.collect():
        out.append(tuple(r))
    return out


def compare(spark_df, sql: str, base_dir: str, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only on the Spark side and rows only on the SQL side."""
    con = duckdb_connection(base_dir)
    expected = normalized_rows(con.execute(sql).fetchall(), digits)
    actual = normalized_rows(spark_rows(spark_df), digits)
    return actual - expected, expected - actual
