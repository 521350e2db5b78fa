"""Comparing a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(source_dir: str, sql: str):
    con = duck(source_dir)
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    # Non-float values first (as text), then floats, so rows that differ only
    # in the last bits of a float still line up.
    exact = tuple("" if isinstance(v, float) else repr(v) for v in row)
    approx = tuple(v if isinstance(v, float) else 0.0 for v in row)
    return exact, approx


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(got, want, ordered: bool = False):
    """Same rows (as a multiset unless ``ordered``); floats may differ by a
    relative 1e-9, as sums in another order do."""
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    ok = len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))
    assert ok, _diff(got, want)


def _diff(got, want):
    cg, cw = Counter(got), Counter(want)
    extra = list((cg - cw).elements())[:5]
    missing = list((cw - cg).elements())[:5]
    return f"rows {len(got)} vs {len(want)}; extra {extra}; missing {missing}"
