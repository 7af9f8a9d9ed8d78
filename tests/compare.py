"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = (
    "month_pages",
    "tier_index_pages",
    "tier_catalog",
    "stored_hours",
    "range_requests",
    "series_registry",
    "yearly_files",
)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
        return round(value, 9)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalise_rows(df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), normalise_rows(rel.fetchall())


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (
        f"spark rows={sum(left.values())} reference rows={sum(right.values())}\n"
        f"only in spark: {only_left}\nonly in reference: {only_right}"
    )
