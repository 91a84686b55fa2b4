"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ontime", "wire_messages", "market", "market_tuples", "movies", "movie_edits",
          "trip_requests", "route_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df, data_dir: str, sql: str, columns=None):
    """The Spark DataFrame holds the same multiset of rows as the SQL over DuckDB."""
    con = duck(data_dir)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    cols = columns or expected_cols
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalized(df.select(*cols).collect())
    want = normalized(con.sql(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
