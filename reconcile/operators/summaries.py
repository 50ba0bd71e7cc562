"""Summaries over a side-by-side report whose compared columns are structs (x, y, matched).

All of them aggregate with map-side partial aggregation, so a hot group (one fleet
policy, one column, the all-matching pattern) is pre-counted in every task before the
shuffle and never gathered in one place. Per-group top-k lists use a ranking window under
a rank filter, which Spark plans with a partial group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reconcile.functions.text import canonical_decimal, is_plain_decimal, strip_ws
from reconcile.operators.prepare import qcol, sql_name, sql_text


def _mismatch(c: str) -> Column:
    return qcol(c).getField("matched") == 0


def any_mismatch(columns: Sequence[str]) -> Column:
    """True when at least one compared column's flag is 0."""
    return reduce(lambda a, b: a | b, [_mismatch(c) for c in columns])


def mismatch_count(columns: Sequence[str]) -> Column:
    """Number of compared columns whose flag is 0, as an int."""
    return reduce(lambda a, b: a + b, [_mismatch(c).cast("int") for c in columns])


def mismatch_names(columns: Sequence[str]) -> Column:
    """Names of the compared columns whose flag is 0, in report order."""
    names = F.array(*[F.when(_mismatch(c), F.lit(c)) for c in columns])
    return F.filter(names, lambda n: n.isNotNull())


def cells(report: DataFrame, columns: Sequence[str], key: str = "rowkey", only_mismatched: bool = True) -> DataFrame:
    """Unpivot a report into one row per cell: key, column_name, report_position, values, flag.

    Each row's cells are generated with `inline` over an array of structs and, with
    `only_mismatched`, agreeing cells are dropped by an ordinary filter right after, both
    inside one code-generated stage.
    """
    structs = ", ".join(
        f"named_struct('column_name', {sql_text(c)}, 'report_position', {i + 1}, "
        f"'left_value', {sql_name(c)}.x, 'right_value', {sql_name(c)}.y, 'matched', {sql_name(c)}.matched)"
        for i, c in enumerate(columns)
    )
    long = report.select(qcol(key), F.expr(f"inline(array({structs}))"))
    if only_mismatched:
        long = long.where(F.col("matched") == 0)
    return long


def mismatched_cells_long(report: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Every differing cell: key, column, position, left value and right value."""
    return cells(report, columns, key).select(key, "column_name", "report_position", "left_value", "right_value")


def column_counts(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per compared column: column_name, report_position, pairs, matched, mismatched.

    A single global aggregate computes every column's sum in one pass, then the one row is
    unpivoted; no shuffle of report rows is needed.
    """
    aggs = [F.count(F.lit(1)).alias("__pairs")]
    aggs += [F.coalesce(F.sum(qcol(c).getField("matched").cast("long")), F.lit(0)).alias(f"__m{i}") for i, c in enumerate(columns)]
    totals = report.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("report_position"),
                F.col("__pairs").alias("pairs"),
                F.col(f"__m{i}").alias("matched"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select(F.inline(rows)).withColumn("mismatched", F.col("pairs") - F.col("matched"))


def column_match_summary(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per compared column: pairs, matched, mismatched and match_rate (null without pairs)."""
    counts = column_counts(report, columns)
    rate = F.when(F.col("pairs") > 0, F.col("matched") / F.col("pairs"))
    return counts.select("column_name", "report_position", "pairs", "matched", "mismatched", rate.alias("match_rate"))


def mismatched_rows_report(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The report rows that differ in at least one compared column."""
    return report.where(any_mismatch(columns))


def row_mismatch_counts(report: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Per pair: the number and the names of its differing columns."""
    return report.select(
        qcol(key),
        mismatch_count(columns).alias("mismatched_columns"),
        mismatch_names(columns).alias("mismatched_names"),
    )


def mismatch_pattern_counts(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many pairs share each combination of differing columns."""
    return (
        report.select(mismatch_names(columns).alias("mismatch_pattern"))
        .groupBy("mismatch_pattern")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .select("mismatch_pattern", F.size("mismatch_pattern").alias("mismatched_columns"), "pairs")
    )


def policy_mismatch_rollup(report: DataFrame, columns: Sequence[str], policy_column: str = "plcy_nb") -> DataFrame:
    """Per left policy number: pairs, pairs with a mismatch and mismatched cells."""
    return (
        report.select(
            qcol(policy_column).getField("x").alias(policy_column),
            any_mismatch(columns).cast("long").alias("__bad"),
            mismatch_count(columns).cast("long").alias("__cells"),
        )
        .groupBy(policy_column)
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("__bad").alias("pairs_with_mismatch"),
            F.sum("__cells").alias("mismatched_cells"),
        )
    )


def top_mismatch_policies(rollup: DataFrame, k: int = 10, policy_column: str = "plcy_nb") -> DataFrame:
    """The k policies with most mismatched cells, ties by smaller policy number.

    Uses an ordered limit (a per-task top-k merged on one task), never a global sort.
    """
    top = rollup.orderBy(F.desc("mismatched_cells"), F.asc(policy_column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("mismatched_cells"), F.asc(policy_column)))
    return top.select(rank.alias("rank_no"), policy_column, "pairs", "pairs_with_mismatch", "mismatched_cells")


def column_group_summary(report: DataFrame, columns: Sequence[str], column_info: DataFrame) -> DataFrame:
    """Mismatch rate per column group; `column_info` maps column_name to col_group.

    The per-column counts come from one global aggregate, so the join with the column list
    is between two tables of one row per compared column.
    """
    counts = column_counts(report, columns)
    info = column_info.select("column_name", "col_group")
    joined = info.join(F.broadcast(counts), "column_name", "left")
    grouped = joined.groupBy("col_group").agg(
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("cells"),
        F.coalesce(F.sum("mismatched"), F.lit(0)).cast("long").alias("mismatched_cells"),
    )
    rate = F.when(F.col("cells") > 0, F.col("mismatched_cells") / F.col("cells"))
    return grouped.select("col_group", "column_count", "cells", "mismatched_cells", rate.alias("mismatch_rate"))


def top_value_transitions(report: DataFrame, columns: Sequence[str], k: int = 5, key: str = "rowkey") -> DataFrame:
    """Per column, the k most frequent (left value, right value) changes among differing cells."""
    counted = (
        cells(report, columns, key)
        .groupBy("column_name", "left_value", "right_value")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("cells"), F.asc("left_value"), F.asc("right_value"))
    return (
        counted.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("column_name", "rank_no", "left_value", "right_value", "cells")
    )


def mismatch_examples(report: DataFrame, columns: Sequence[str], k: int = 5, key: str = "rowkey") -> DataFrame:
    """Per column, the k smallest distinct keys with a differing cell in that column."""
    w = Window.partitionBy("column_name").orderBy(F.asc(key))
    return (
        cells(report, columns, key)
        .select("column_name", key)
        .distinct()  # before the ranking, so the pairs of a repeated key don't meet in one task
        .withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("column_name", "rank_no", key)
    )


def mismatch_cause(x: Column, y: Column) -> Column:
    """Likely cause of a differing cell: null_spelling, whitespace, case, number_format or value."""
    tx, ty = strip_ws(x), strip_ws(y)
    ux, uy = F.upper(tx), F.upper(ty)
    missing = F.array(F.lit("NULL"), F.lit(""))
    return (
        F.when(F.array_contains(missing, ux) & F.array_contains(missing, uy), F.lit("null_spelling"))
        .when(tx == ty, F.lit("whitespace"))
        .when(ux == uy, F.lit("case"))
        .when(
            is_plain_decimal(tx) & is_plain_decimal(ty) & (canonical_decimal(tx) == canonical_decimal(ty)),
            F.lit("number_format"),
        )
        .otherwise(F.lit("value"))
    )


def mismatch_cause_breakdown(report: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Differing cells counted per column and likely cause."""
    return (
        cells(report, columns, key)
        .select("column_name", mismatch_cause(F.col("left_value"), F.col("right_value")).alias("cause"))
        .groupBy("column_name", "cause")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
