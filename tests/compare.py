"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["incident_log", "event_requests", "route_requests"]


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", "") for x in row)


def same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    cols, expected = duck_rows(sql, data_dir)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:5]
