"""Key and value profiles of two extracts: counts, one-sided keys, repeated keys, null spellings.

Key statistics are computed per side with one partially aggregated group-by on the filled
key, after which each key is one row, so the joins between the two sides are free of skew
however many rows a single key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.columns import LEFT, NULL_TOKEN, RIGHT
from reconcile.functions.text import is_blank, strip_ws
from reconcile.operators.prepare import qcol, resolve_name


def key_counts(df: DataFrame, key: str = "rowkey", null_token: str = NULL_TOKEN) -> DataFrame:
    """One row per filled key: key and rows (its number of rows)."""
    return df.groupBy(F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token)).alias(key)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def one_sided_keys(left: DataFrame, right: DataFrame, key: str = "rowkey", null_token: str = NULL_TOKEN) -> DataFrame:
    """Filled keys present in exactly one table: key, side and row_count on that side.

    Both tables' keys are counted together, so each key is shuffled once and nothing is sorted.
    """
    sides = [
        df.select(F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token)).alias(key), F.lit(n).alias("__l"), F.lit(1 - n).alias("__r"))
        for df, n in ((left, 1), (right, 0))
    ]
    counted = sides[0].unionByName(sides[1]).groupBy(key).agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
    return counted.where("__l = 0 OR __r = 0").select(
        key, F.when(F.col("__r") == 0, LEFT).otherwise(RIGHT).alias("side"), (F.col("__l") + F.col("__r")).alias("row_count")
    )


def row_count_reconciliation(left: DataFrame, right: DataFrame, key: str = "rowkey", null_token: str = NULL_TOKEN) -> DataFrame:
    """One row of counts: rows, distinct, shared and one-sided keys, report rows, repeated keys."""
    lk = key_counts(left, key, null_token).withColumnRenamed("rows", "l")
    rk = key_counts(right, key, null_token).withColumnRenamed("rows", "r")
    both = lk.join(rk, key, "full_outer")
    l, r = F.col("l"), F.col("r")
    return both.agg(
        F.coalesce(F.sum(l), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum(r), F.lit(0)).cast("long").alias("right_rows"),
        F.count(l).alias("left_keys"),
        F.count(r).alias("right_keys"),
        F.count(F.when(l.isNotNull() & r.isNotNull(), 1)).alias("shared_keys"),
        F.count(F.when(l.isNotNull() & r.isNull(), 1)).alias("left_only_keys"),
        F.count(F.when(l.isNull() & r.isNotNull(), 1)).alias("right_only_keys"),
        F.coalesce(F.sum(l * r), F.lit(0)).cast("long").alias("report_rows"),
        F.count(F.when(l > 1, 1)).alias("left_repeated_keys"),
        F.count(F.when(r > 1, 1)).alias("right_repeated_keys"),
    )


def _key_row_stats(df: DataFrame, key: str, null_token: str) -> DataFrame:
    """Per filled key: rows and distinct full rows (nulls equal to nulls)."""
    cols = [qcol(c) for c in sorted(df.columns)]
    per_row = df.groupBy(F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token)).alias("__key"), *cols).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    return per_row.groupBy(F.col("__key").alias(key)).agg(
        F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )


def duplicate_key_report(left: DataFrame, right: DataFrame, key: str = "rowkey", null_token: str = NULL_TOKEN) -> DataFrame:
    """Keys with more than one row on a side: row counts, pairs caused and distinct rows."""
    ls = _key_row_stats(left, key, null_token).select(key, F.col("rows").alias("left_rows"), F.col("distinct_rows").alias("left_distinct_rows"))
    rs = _key_row_stats(right, key, null_token).select(key, F.col("rows").alias("right_rows"), F.col("distinct_rows").alias("right_distinct_rows"))
    both = ls.join(rs, key, "full_outer").na.fill(0, ["left_rows", "right_rows", "left_distinct_rows", "right_distinct_rows"])
    return both.where((F.col("left_rows") > 1) | (F.col("right_rows") > 1)).select(
        key,
        "left_rows",
        "right_rows",
        (F.col("left_rows") * F.col("right_rows")).alias("pairs"),
        "left_distinct_rows",
        "right_distinct_rows",
    )


def null_profile(tables: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Per table and column: rows, nulls, blanks, the exact text NULL and other null spellings.

    Each table is read once by one global aggregate, then the single row is unpivoted.
    """
    parts = []
    for side, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(columns):
            v = qcol(resolve_name(df, c))
            aggs += [
                F.count(F.when(v.isNull(), 1)).alias(f"__n{i}"),
                F.count(F.when(is_blank(v), 1)).alias(f"__b{i}"),
                F.count(F.when(v == F.lit("NULL"), 1)).alias(f"__t{i}"),
                F.count(F.when((F.upper(strip_ws(v)) == F.lit("NULL")) & (v != F.lit("NULL")), 1)).alias(f"__o{i}"),
            ]
        rows = F.array(
            *[
                F.struct(
                    F.lit(side).alias("side"),
                    F.lit(c).alias("column_name"),
                    F.col("__rows").alias("row_count"),
                    F.col(f"__n{i}").alias("nulls"),
                    F.col(f"__b{i}").alias("blanks"),
                    F.col(f"__t{i}").alias("null_text"),
                    F.col(f"__o{i}").alias("other_null_spellings"),
                )
                for i, c in enumerate(columns)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
