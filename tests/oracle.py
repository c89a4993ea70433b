"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("tickets", "stations", "passenger_roster", "companion_edges")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, round(v, 6))
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted(tuple(_norm(v) for v in r) for r in rows_of(df))
    exp = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
