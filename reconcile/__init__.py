"""Reconcile two large tables with Spark: pair rows on a key and compare them column by column."""

from reconcile.columns import KEY, NULL_TOKEN, POLICY_COLUMNS
from reconcile.operators.compare import (
    align,
    column_report,
    combine_reports,
    diff_tables,
    flatten_report,
    full_outer_diff,
    matched_rows,
    mismatched_rows,
    nest_report,
    union_reports,
    with_match_flags,
)
from reconcile.operators.prepare import fill_nulls, persist_input, persisted, select_columns, suffix_columns

__all__ = [
    "KEY",
    "NULL_TOKEN",
    "POLICY_COLUMNS",
    "align",
    "column_report",
    "combine_reports",
    "diff_tables",
    "fill_nulls",
    "flatten_report",
    "full_outer_diff",
    "matched_rows",
    "mismatched_rows",
    "nest_report",
    "persist_input",
    "persisted",
    "select_columns",
    "suffix_columns",
    "union_reports",
    "with_match_flags",
]
