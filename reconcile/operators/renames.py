"""Key renames: resolving rename chains, and diffs that pair renamed or padded keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.functions.text import strip_ws
from reconcile.operators import compare
from reconcile.operators.prepare import qcol
from reconcile.session import cut_lineage


def latest_renames(renames: DataFrame) -> DataFrame:
    """One rename per old key: the latest, ties broken by the larger new key."""
    best = F.max(F.struct("renamed_at", "new_rowkey"))
    return renames.groupBy("old_rowkey").agg(best.alias("__r")).select("old_rowkey", F.col("__r.new_rowkey").alias("new_rowkey"))


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Follow every old key's renames to its final key: old_rowkey, final_rowkey, hops.

    Pointer jumping: each round replaces a key's pointer by its pointer's pointer, doubling
    the distance covered, so a chain of length L resolves in about log2(L) rounds of one
    join each. A round that resolves no new key proves the remaining keys walk into a
    cycle; they get null. Each round's table is checkpointed to keep the plan short.
    """
    edges = latest_renames(renames)
    sources = edges.select(F.col("old_rowkey").alias("__src"))
    state = edges.join(sources, F.col("new_rowkey") == F.col("__src"), "left").select(
        F.col("old_rowkey").alias("key"),
        F.col("new_rowkey").alias("ptr"),
        F.lit(1).alias("hops"),
        F.col("__src").isNull().alias("done"),
    )
    state = cut_lineage(state)
    resolved = state.where("done").count()
    total = state.count()
    while resolved < total:
        nxt = state.select(
            F.col("key").alias("__k"), F.col("ptr").alias("__p"), F.col("hops").alias("__h"), F.col("done").alias("__d")
        )
        stepped = state.join(nxt, F.col("ptr") == F.col("__k"), "left").select(
            "key",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("__p")).alias("ptr"),
            F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("__h")).alias("hops"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.coalesce(F.col("__d"), F.lit(False))).alias("done"),
        )
        stepped = cut_lineage(stepped)
        now = stepped.where("done").count()
        state = stepped
        if now == resolved:
            break
        resolved = now
    return state.select(
        F.col("key").alias("old_rowkey"),
        F.when(F.col("done"), F.col("ptr")).alias("final_rowkey"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def rename_aware_diff(
    left: DataFrame,
    right: DataFrame,
    resolution: DataFrame,
    columns: Sequence[str],
    key: str = "rowkey",
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Diff after mapping each left key through its resolved final key.

    Output: left_rowkey (the left row's original filled key), then the report columns,
    whose key is the shared filled key.
    """
    final = resolution.where(F.col("final_rowkey").isNotNull()).select("old_rowkey", "final_rowkey")
    mapped = left.join(final, qcol(key) == F.col("old_rowkey"), "left").select(
        F.coalesce(qcol(key), F.lit(null_token)).alias("left_rowkey"),
        F.coalesce(F.col("final_rowkey"), qcol(key)).alias(key),
        *[qcol(c) for c in columns],
    )
    return compare.diff_tables(mapped, right, key, columns, null_token=null_token, carry_left=["left_rowkey"])


def trim_key(c: Column) -> Column:
    """The key without surrounding white space (no-break space included); empty becomes null."""
    t = strip_ws(c)
    return F.when(t == F.lit(""), F.lit(None)).otherwise(t)


def trimmed_key_diff(left: DataFrame, right: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Diff that pairs keys ignoring surrounding white space; blank keys pair with null keys."""
    return compare.diff_tables(left, right, key, columns, key_normalizer=trim_key)
