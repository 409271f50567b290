"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ("sensor_csv", "topic_messages", "batch_files", "result_files", "model_versions", "api_requests")


def norm(v, digits: int = 9):
    """A hashable, rounded form of a value for multiset comparison."""
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(norm(tuple(r)) for r in df.collect())


def sql_rows(folder: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return collections.Counter(norm(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(got: collections.Counter, expected: collections.Counter) -> None:
    if got != expected:
        extra = list((got - expected).items())[:3]
        missing = list((expected - got).items())[:3]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
