"""Multiset comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

PROJECT_TABLES = ("subscription_records", "attendance_log", "student_roster", "class_sessions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 2**53:
            return int(f)
        return f
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(x):
    return round(x, 6) if isinstance(x, float) else x


def _key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None or isinstance(x, str) or isinstance(y, str):
            return x == y
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _rounded(row):
    return tuple(round(x, 7) if isinstance(x, float) else x for x in row)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset of rows (floats within 1e-9), else a summary."""
    if len(spark_rows) == len(duck_rows):
        fast_a = Counter(_rounded(tuple(_norm(v) for v in r)) for r in spark_rows)
        fast_b = Counter(_rounded(tuple(_norm(v) for v in r)) for r in duck_rows)
        if fast_a == fast_b:
            return ""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) == len(b) and all(len(r) == len(s) and all(_same(x, y) for x, y in zip(r, s))
                                for r, s in zip(a, b)):
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
