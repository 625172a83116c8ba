"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("bookings", "reviews", "owners", "walkers", "pets", "services", "demand_requests", "price_requests", "gps_traces")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return float(v) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def normalise(rows, places: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    def key(r):
        return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r)
    return sorted(out, key=key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, places: int = 9) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, (scols, dcols)
    a, b = normalise(srows, places), normalise(drows, places)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
