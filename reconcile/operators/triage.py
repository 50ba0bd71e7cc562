"""Scoring differing cells as genuine breaks or formatting noise, learned from analyst labels.

The model is a smoothed break rate per (column, likely cause) with back-off to the cause
alone and to the overall rate: a target encoding fitted with one grouped aggregate. Its
table has at most one row per column and cause, a size fixed by the schema, so scoring is
a broadcast join against the differing cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.functions.text import fill
from reconcile.operators.summaries import mismatch_cause

# Pseudo-count pulling a sparse group's rate towards its parent rate.
SMOOTHING = 4.0
BREAK_THRESHOLD = 0.5


def fit_break_model(training: DataFrame) -> DataFrame:
    """Fit on labels (column_name, left_value, right_value, is_break).

    Returns (column_name, cause, break_score) for every pair seen in training, plus a
    per-cause row with column_name null and a global row with both null, for back-off.
    """
    feats = training.select(
        "column_name",
        mismatch_cause(fill(F.col("left_value"), NULL_TOKEN), fill(F.col("right_value"), NULL_TOKEN)).alias("cause"),
        F.col("is_break").cast("double").alias("y"),
    )
    stats = feats.cube("column_name", "cause").agg(F.sum("y").alias("breaks"), F.count(F.lit(1)).alias("n"))
    overall = stats.where(F.col("column_name").isNull() & F.col("cause").isNull()).select(
        (F.col("breaks") / F.col("n")).alias("__p0")
    )
    p0 = overall.scalar()
    by_cause = stats.where(F.col("column_name").isNull() & F.col("cause").isNotNull()).select(
        "cause", ((F.col("breaks") + SMOOTHING * p0) / (F.col("n") + SMOOTHING)).alias("__pc")
    )
    by_pair = stats.where(F.col("column_name").isNotNull() & F.col("cause").isNotNull()).join(by_cause, "cause").select(
        "column_name", "cause", ((F.col("breaks") + SMOOTHING * F.col("__pc")) / (F.col("n") + SMOOTHING)).alias("break_score")
    )
    cause_rows = by_cause.select(F.lit(None).cast("string").alias("column_name"), "cause", F.col("__pc").alias("break_score"))
    global_rows = overall.select(
        F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("cause"), F.col("__p0").alias("break_score")
    )
    return by_pair.unionByName(cause_rows).unionByName(global_rows)


def score_cells(cells: DataFrame, model: DataFrame, threshold: float = BREAK_THRESHOLD) -> DataFrame:
    """Score differing cells (rowkey, column_name, left_value, right_value) with the model."""
    m = model
    pair = m.where(F.col("column_name").isNotNull()).select("column_name", "cause", F.col("break_score").alias("__s_pair"))
    cause = m.where(F.col("column_name").isNull() & F.col("cause").isNotNull()).select("cause", F.col("break_score").alias("__s_cause"))
    glob = m.where(F.col("column_name").isNull() & F.col("cause").isNull()).select(F.max("break_score"))
    feats = cells.withColumn("cause", mismatch_cause(F.col("left_value"), F.col("right_value")))
    scored = feats.join(F.broadcast(pair), ["column_name", "cause"], "left").join(F.broadcast(cause), "cause", "left")
    score = F.coalesce(F.col("__s_pair"), F.col("__s_cause"), glob.scalar(), F.lit(0.5)).cast("double")
    return scored.select(
        "rowkey", "column_name", "left_value", "right_value",
        score.alias("break_score"), (score >= F.lit(threshold)).cast("int").alias("is_break"),
    )
