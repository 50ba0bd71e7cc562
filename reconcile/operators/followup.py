"""What to do about differences: changes that align the right system, breaks over time, and
the coverage of each policy's keys.

All of these work on one row per key, so a key with many rows is reduced by a partially
aggregated `max` or `min` before any join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.operators.changes import DELETE, INSERT, UPDATE
from reconcile.operators.prepare import qcol, resolve_name, sql_text
from reconcile.session import cut_lineage

PERSISTING, OPENED, RESOLVED, DROPPED = "persisting", "opened", "resolved", "dropped"


def sync_changes(left: DataFrame, right: DataFrame, columns: Sequence[str], key: str = "rowkey", null_token: str = NULL_TOKEN) -> DataFrame:
    """Inserts, updates and deletes that make `right` agree with `left`; both have one row per key.

    Output: key, op and `columns`, the left's values as stored, or nulls for a delete. A null
    agrees with the text `null_token`. Keys that agree in all columns give no row.
    """
    l = left.select(qcol(key).alias("__lk"), *[qcol(c).alias(f"__l{i}") for i, c in enumerate(columns)])
    r = right.select(qcol(key).alias("__rk"), *[qcol(c).alias(f"__r{i}") for i, c in enumerate(columns)])
    token = F.lit(null_token)
    differs = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(f"__l{i}"), token) != F.coalesce(F.col(f"__r{i}"), token) for i in range(len(columns))],
    )
    op = F.when(F.col("__rk").isNull(), INSERT).when(F.col("__lk").isNull(), DELETE).when(differs, UPDATE)
    return (
        l.join(r, F.col("__lk") == F.col("__rk"), "full_outer")
        .select(F.coalesce("__lk", "__rk").alias(key), op.alias("op"), *[F.col(f"__l{i}").alias(c) for i, c in enumerate(columns)])
        .where(F.col("op").isNotNull())
    )


def break_movement(
    left: DataFrame, before: DataFrame, last_changes: DataFrame, columns: Sequence[str], key: str = "rowkey", null_token: str = NULL_TOKEN
) -> DataFrame:
    """Differing cells before and after the right side's changes, and how each one moved.

    `left` and `before` (the right side) have one row per key, and `last_changes` the deciding
    change of each key. A cell is differing when both sides have the key and its values differ.
    Its status is persisting, opened, resolved, or dropped when the change deleted the key.
    """

    def side(df: DataFrame, tag: str, *more: str) -> DataFrame:
        values = [F.coalesce(qcol(c), F.lit(null_token)).alias(f"__{tag}{i}") for i, c in enumerate(columns)]
        return df.select(qcol(key).alias(f"__{tag}k"), *more, *values)

    joined = (
        side(left, "l")
        .join(side(before, "b"), F.col("__lk") == F.col("__bk"), "left")
        .join(side(last_changes, "c", "op"), F.col("__lk") == F.col("__ck"), "left")
    )
    cells = ", ".join(
        f"named_struct('column_name', {sql_text(c)}, 'left_value', __l{i}, 'right_before', __b{i}, "
        f"'right_after', CASE WHEN __ck IS NULL THEN __b{i} WHEN op <> '{DELETE}' THEN __c{i} END)"
        for i, c in enumerate(columns)
    )
    was = F.coalesce(F.col("left_value") != F.col("right_before"), F.lit(False))
    now = F.coalesce(F.col("left_value") != F.col("right_after"), F.lit(False))
    status = (
        F.when(was & now, PERSISTING).when(now, OPENED).when(was & F.col("right_after").isNotNull(), RESOLVED).when(was, DROPPED)
    )
    return (
        joined.select(F.col("__lk").alias(key), F.expr(f"inline(array({cells}))"))
        .select(key, "column_name", status.alias("status"), "left_value", "right_before", "right_after")
        .where(F.col("status").isNotNull())
    )


def key_coverage(
    left: DataFrame, right: DataFrame, resolution: DataFrame, group: str = "plcy_nb", key: str = "rowkey", null_token: str = NULL_TOKEN
) -> DataFrame:
    """Per group (policy): keys on both sides, renamed, only on the left and only on the right.

    A key belongs to the smallest group among its left rows, failing that its right rows. A key
    of the left only counts as renamed when `resolution` (old_rowkey, final_rowkey) leads to a
    key of the right, which then isn't counted itself.
    """
    token = F.lit(null_token)

    def side(df: DataFrame, on_left: bool) -> DataFrame:
        g = qcol(resolve_name(df, group))
        none = F.lit(None).cast("string")
        return df.select(
            F.coalesce(qcol(resolve_name(df, key)), token).alias("key"),
            (g if on_left else none).alias("left_group"), (none if on_left else g).alias("right_group"),
            F.lit(on_left).alias("in_left"), F.lit(not on_left).alias("in_right"),
        )

    keys = cut_lineage(
        side(left, True).unionByName(side(right, False)).groupBy("key").agg(
            F.coalesce(F.min("left_group"), F.min("right_group"), token).alias(group),
            F.max("in_left").alias("in_left"), F.max("in_right").alias("in_right"),
        )
    )
    renamed = cut_lineage(
        keys.where("in_left and not in_right")
        .join(resolution.select(F.col("old_rowkey").alias("key"), F.col("final_rowkey").alias("final")), "key")
        .join(keys.where("in_right").select(F.col("key").alias("final")), "final")
        .select("key", "final")
    )
    ends = renamed.select("key").unionByName(renamed.select(F.col("final").alias("key"))).distinct().withColumn("renamed", F.lit(True))
    marked = keys.join(ends, "key", "left").withColumn("renamed", F.coalesce("renamed", F.lit(False)))

    def count(condition: str, name: str):
        return F.count_if(F.expr(condition)).alias(name)

    return marked.where("in_left or not renamed").groupBy(group).agg(
        count("in_left and in_right", "both_keys"),
        count("in_left and not in_right and renamed", "renamed_keys"),
        count("in_left and not in_right and not renamed", "left_only_keys"),
        count("not in_left", "right_only_keys"),
    )
