"""Shared test helpers: comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "csv_lines", "upload_events", "queue_messages", "page_fetches", "embedding_responses",
    "index_vectors", "catalog_rows", "search_requests",
]


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a: list[tuple], b: list[tuple], limit: int = 3) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only first: {only_a}; only second: {only_b}"
