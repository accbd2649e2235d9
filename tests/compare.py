"""Comparing Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_rows(sql: str, tables_dir: str, tables=("subscription_events", "event_exports", "event_changes")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, names, rows, ordered=False):
    got_names = spark_df.columns
    assert got_names == names, f"columns differ: {got_names} vs {names}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in rows]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    if not ordered:
        got.sort(key=_key)
        exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n sql   {e}"
