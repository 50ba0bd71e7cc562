"""Comparing a Spark result with a DuckDB statement of the same result, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "policy_extract_left", "policy_extract_right", "extract_lines", "extract_runs", "policy_changes",
    "key_renames", "review_labels", "compare_columns", "premium_recalc", "orders", "lineitem",
]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, comparable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [norm(tuple(r)) for r in cur.fetchall()]


def assert_same_bag(df, con, sql: str, check_names: bool = True) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows; return the count."""
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_names:
        assert df.columns == names, f"columns differ:\n spark {df.columns}\n sql   {names}"
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).items())[:3]
        extra = list((cg - ce).items())[:3]
        raise AssertionError(
            f"rows differ: sql {len(expected)} spark {len(got)}\n missing from spark: {missing}\n extra in spark: {extra}"
        )
    return len(got)
