"""The right system's change feed: deduplication, lateness, upserts, history and as-of state.

A change row carries the full image of the 25 compared columns after the change (null for
deletes). The change that decides a key is the one with the latest `changed_at`, ties
broken by the larger `change_id`; arrival time (`loaded_at`) never matters. Picking it is a
`max` over a struct, which Spark pre-aggregates per task, so redelivered or numerous
changes of one key never pile up in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reconcile.operators.prepare import qcol
from reconcile.session import stored

INSERT, UPDATE, DELETE = "I", "U", "D"
LATE_AFTER_HOURS = 24


def upper_op(df: DataFrame) -> DataFrame:
    return df.withColumn("op", F.upper(F.col("op")))


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (a redelivered change repeats its whole row), op upper-cased."""
    return upper_op(changes.dropDuplicates(["change_id"]))


def delay_hours(changed: Column, loaded: Column) -> Column:
    """Hours from `changed` to `loaded`, as a double."""
    return F.timestamp_diff("MICROSECOND", changed, loaded).cast("double") / F.lit(3_600_000_000.0)


def is_late(changed: Column, loaded: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """True when the change arrived more than `hours` after it happened."""
    return loaded > changed + F.expr(f"INTERVAL {hours} HOURS")


def late_changes(changes: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Distinct changes that arrived more than `hours` after they happened, with the delay."""
    d = dedup_changes(changes)
    return d.where(is_late(F.col("changed_at"), F.col("loaded_at"), hours)).select(
        "change_id", "rowkey", "op", "changed_at", "loaded_at",
        delay_hours(F.col("changed_at"), F.col("loaded_at")).alias("delay_hours"),
    )


def daily_counts(changes: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per day of changed_at and operation: changes, distinct keys touched and late arrivals."""
    d = dedup_changes(changes)
    return d.groupBy(F.to_date("changed_at").alias("change_date"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("rowkey").alias("distinct_keys"),
        F.count(F.when(is_late(F.col("changed_at"), F.col("loaded_at"), hours), 1)).alias("late_changes"),
    )


def last_change_per_key(
    changes: DataFrame, columns: Sequence[str], as_of: dt.datetime | None = None
) -> DataFrame:
    """Per rowkey, the deciding change: rowkey, changed_at, change_id, op and the image.

    Only changes with changed_at at or before `as_of` count when it is given. Duplicates
    need no removal first: a redelivered change is equal in every field and cannot win twice.
    """
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = F.max(
        F.struct(
            F.col("changed_at"), F.col("change_id"), F.upper(F.col("op")).alias("op"),
            *[qcol(c) for c in columns],
        )
    )
    return changes.groupBy("rowkey").agg(latest.alias("__c")).select(
        "rowkey", "__c.changed_at", "__c.change_id", "__c.op", *[F.col("__c").getField(c).alias(c) for c in columns]
    )


def apply_changes(base: DataFrame, last: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Upsert the deciding change of each key into `base`.

    A key whose last change is a delete loses all its rows; any other last change replaces
    all rows of the key by one row with the change's image, for inserts and updates alike.
    Rows of keys without changes stay as they are, repeats and null keys included. The
    deciding changes are stored first: they are used twice, and the join can split hot keys.
    """
    last = stored(last)
    kept = base.join(last.select(F.col("rowkey").alias("__ck")), qcol(key) == F.col("__ck"), "left_anti")
    kept = kept.select(qcol(key).alias(key), *[qcol(c) for c in columns])
    upserts = last.where(F.col("op") != F.lit(DELETE)).select(F.col("rowkey").alias(key), *[qcol(c) for c in columns])
    return kept.unionByName(upserts)


def merge_changes(
    base: DataFrame, changes: DataFrame, columns: Sequence[str], as_of: dt.datetime | None = None, key: str = "rowkey"
) -> DataFrame:
    """The table after applying the change feed (optionally only changes up to `as_of`)."""
    return apply_changes(base, last_change_per_key(changes, columns, as_of), columns, key)


def row_history(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One validity interval per distinct change: valid_from, valid_to (next change) and is_current.

    A key's changes are ordered within each day. The last change of a day takes its successor
    from the first change of the key's next day with changes, found in a table of one row per
    key and day. So no task ever holds all changes of a busy key, and the segments depend on
    the rows alone.
    """
    spread = dedup_changes(changes).withColumn("__part", F.to_date("changed_at"))
    local = Window.partitionBy("rowkey", "__part").orderBy("changed_at", "change_id")
    with_local = spread.select(
        "*",
        F.lead("changed_at").over(local).alias("__next_at"),
        F.lead("change_id").over(local).isNotNull().alias("__has_next"),
    )
    firsts = spread.groupBy("rowkey", "__part").agg(F.min(F.struct("changed_at", "change_id")).alias("__first"))
    segment = Window.partitionBy("rowkey").orderBy("__part")
    following = firsts.select(
        F.col("rowkey").alias("__k"),
        F.col("__part").alias("__p"),
        F.lead(F.col("__first.changed_at")).over(segment).alias("__seg_next_at"),
    )
    joined = with_local.join(
        following, (F.col("rowkey") == F.col("__k")) & (F.col("__part") == F.col("__p")), "left"
    )
    is_last_in_segment = ~F.col("__has_next")
    valid_to = F.when(is_last_in_segment, F.col("__seg_next_at")).otherwise(F.col("__next_at"))
    return joined.select(
        "rowkey", "change_id", "op",
        F.col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        (is_last_in_segment & F.col("__seg_next_at").isNull()).alias("is_current"),
        *[qcol(c) for c in columns],
    )
