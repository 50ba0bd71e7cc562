"""The last change before a moment, for many moments at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcile.columns import KEY, NULL_TOKEN
from reconcile.operators.changes import DELETE, dedup_changes
from reconcile.operators.prepare import qcol, sql_text


def last_before(moments: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """`moments` (key, at, moment_id) with changed_at and change_id of the key's last change up to then.

    Both are merged by time. That is done for each key and day by itself; the last change of the
    days before is carried over in a table of one row for each key and day, so the history of a
    busy key is spread over many tasks.
    """
    both = moments.select(key, "at", "moment_id", F.lit(None).cast("struct<changed_at: timestamp_ntz, change_id: bigint>").alias("c"))
    both = both.unionByName(
        changes.select(key, F.col("changed_at").alias("at"), F.lit(None).cast("bigint").alias("moment_id"), F.struct("changed_at", "change_id").alias("c"))
    ).withColumn("day", F.to_date("at"))
    # A change at the very moment counts, so changes come first.
    today = Window.partitionBy(key, "day").orderBy("at", F.col("c").isNull(), F.col("c.change_id"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(key, "day").agg(F.max("c").alias("c")).select(key, "day", F.max("c").over(earlier).alias("carried"))
    merged = both.select(key, "day", "moment_id", F.last("c", ignorenulls=True).over(today).alias("c")).where("moment_id is not null")
    found = merged.join(carried, [key, "day"]).select("moment_id", F.coalesce("c", "carried").alias("c"))
    return found.select("moment_id", "c.changed_at", "c.change_id")


def verdicts_at_review(labels: DataFrame, changes: DataFrame, current: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Each verdict beside the value that the right system held when it was given.

    `current` is the right extract with one row for each key; it answers where no change came
    before the review. `outdated` is 1 where the judged value wasn't the system's any more. An
    actual value of null means that there was no such cell; a missing value is the text NULL.
    """
    changes = dedup_changes(changes)
    moments = labels.select(key, F.col("reviewed_at").alias("at"), F.col("label_id").alias("moment_id"))
    found = last_before(moments, changes, key).withColumnRenamed("moment_id", "label_id")
    judged = labels.join(found, "label_id")

    # Whole rows are joined as plain columns and by merging: an array or a map looks small to Spark,
    # which would then collect the whole table to broadcast it.
    def rows(df: DataFrame, name: str, *more: str) -> DataFrame:
        return df.select(*more, *[qcol(c).alias(f"__{name}{i}") for i, c in enumerate(columns)]).hint("merge")

    def cell(name: str) -> Column:
        cases = " ".join(f"WHEN {sql_text(c)} THEN coalesce(__{name}{i}, {sql_text(NULL_TOKEN)})" for i, c in enumerate(columns))
        return F.expr(f"CASE column_name {cases} END")

    judged = judged.join(rows(changes, "image", "change_id", "op"), "change_id", "left")
    judged = judged.join(rows(current.withColumn("__key", qcol(key)), "extract", "__key"), qcol(key) == F.col("__key"), "left")
    value = F.when(F.col("change_id").isNotNull(), F.when(F.col("op") != DELETE, cell("image"))).when(F.col("__key").isNotNull(), cell("extract"))
    compared = judged.select(
        "label_id", key, "column_name", F.coalesce("right_value", F.lit(NULL_TOKEN)).alias("judged_value"), value.alias("actual_value"), "changed_at"
    )
    return compared.withColumn("outdated", (~F.col("judged_value").eqNullSafe(F.col("actual_value"))).cast("int"))
