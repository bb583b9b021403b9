"""Comparison helpers: run SQL in DuckDB over Parquet tables and compare
result multisets with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "fact_activity",
    "dim_zone",
    "dim_zone_location",
    "dim_location",
    "dim_service_level",
    "dim_staff",
    "dim_staff_service_level",
    "dim_time",
    "dim_detail_desc",
    "report_requests",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(row[c]) for c in columns) for row in rows)


def spark_bag(df, columns=None) -> Counter:
    columns = columns or df.columns
    return as_bag([r.asDict() for r in df.collect()], columns)


def duck_bag(folder: str, sql: str, columns=None) -> Counter:
    cols, rows = duckdb_rows(folder, sql)
    columns = columns or cols
    return as_bag([dict(zip(cols, r)) for r in rows], columns)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left {only_a}; only right {only_b}"
