"""Comparing results with DuckDB statements and with each other."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "flights",
    "airports",
    "airport_snapshots",
    "countries",
    "case_reports",
    "vaccinations",
    "tweets",
    "file_manifest",
    "load_ledger",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(df, digits: int = 6) -> Counter:
    """A Spark DataFrame's rows as a multiset of tuples, floats rounded."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def sql_rows(data_dir: str, sql: str, digits: int = 6) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6):
    got = rows_of(df, digits)
    want = sql_rows(data_dir, sql, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
