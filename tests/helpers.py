"""Helpers shared by the tests: compare a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "log_feed",
    "corpus_lines",
    "topic_archive",
    "topic_catalog",
    "kv_puts",
    "cache_catalog",
    "lookup_requests",
    "payload_rows",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)) for g, w in zip(got, want)
    )


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
