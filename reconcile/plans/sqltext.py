"""Builders of DuckDB SQL that states what the reconciliation jobs return.

The SQL reads views named after the tables and is an independent statement of each job's
result, used to test the Spark plans. It repeats per-column expressions, so it is
generated from the column list rather than written out 25 times.
"""

from __future__ import annotations

from collections.abc import Sequence

LEFT_VIEW, RIGHT_VIEW = "policy_extract_left", "policy_extract_right"


def filled(alias: str, c: str) -> str:
    return f"coalesce({alias}.{c}, 'NULL')"


def cell_struct(c: str, l: str = "l", r: str = "r") -> str:
    x, y = filled(l, c), filled(r, c)
    return f"{{'x': {x}, 'y': {y}, 'matched': CAST({x} = {y} AS INTEGER)}} AS {c}"


def shared_key_join(l: str = "l", r: str = "r") -> str:
    return f"{LEFT_VIEW} {l} JOIN {RIGHT_VIEW} {r} ON {filled(l, 'rowkey')} = {filled(r, 'rowkey')}"


def diff_query(columns: Sequence[str]) -> str:
    """The side-by-side report: filled key, then one (x, y, matched) struct per column."""
    cells = ",\n  ".join(cell_struct(c) for c in columns)
    return f"SELECT {filled('l', 'rowkey')} AS rowkey,\n  {cells}\nFROM {shared_key_join()}"


def aligned_query(columns: Sequence[str]) -> str:
    """The aligned pairs: filled key, filled left values as c_x, then right values as c_y."""
    xs = ", ".join(f"{filled('l', c)} AS {c}_x" for c in columns)
    ys = ", ".join(f"{filled('r', c)} AS {c}_y" for c in columns)
    return f"SELECT {filled('l', 'rowkey')} AS rowkey, {xs}, {ys}\nFROM {shared_key_join()}"


def cells_query(columns: Sequence[str], report: str) -> str:
    """Every cell of a report (a CTE name) as rows: rowkey, column_name, position, x, y, matched."""
    parts = [
        f"SELECT rowkey, '{c}' AS column_name, {i + 1} AS report_position, "
        f"{c}.x AS left_value, {c}.y AS right_value, {c}.matched AS matched FROM {report}"
        for i, c in enumerate(columns)
    ]
    return "\nUNION ALL ".join(parts)


def mismatch_count_expr(columns: Sequence[str]) -> str:
    return " + ".join(f"CAST({c}.matched = 0 AS INTEGER)" for c in columns)


def mismatch_names_expr(columns: Sequence[str]) -> str:
    items = ", ".join(f"CASE WHEN {c}.matched = 0 THEN '{c}' END" for c in columns)
    return f"list_filter([{items}], lambda n: n IS NOT NULL)"
