"""Streams that follow differing cells over time: were confirmed breaks corrected, and which stay open?

Both decide by the time at which things happened, so the order in which rows arrive doesn't matter.
A change counts if it arrived within `LATE_DAYS` of happening, and the watermark trails by as much, so
nothing that counts can still come for what has been reported. Results go to a file sink, which
writes each row once, also when a stream starts again from its checkpoint.

Time only moves on with new rows. On quiet days, write a heartbeat to every source: a row at the
present time without an id and with an empty text as its key. Heartbeats are never reported.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reconcile.columns import KEY, NULL_TOKEN
from reconcile.operators.changes import DELETE
from reconcile.operators.prepare import qcol, sql_text
from reconcile.streaming.changes import as_instant, as_wall_clock

VERDICT_SCHEMA = (
    "label_id bigint, rowkey string, column_name string, left_value string, right_value string, "
    "is_break int, reviewed_at timestamp_ntz, reviewer string"
)
LATE_DAYS, FIX_DAYS, ALERT_DAYS = 10, 14, 7
#: Groups of keys that are followed together: each call of Python costs far more than a key's few changes.
#: A checkpoint is tied to this number.
KEY_GROUPS = 1024
_DAY = 86_400_000_000


def _timed(rows: DataFrame, at: str, event: str, counts: Column) -> DataFrame:
    """`rows` that count, with a watermark on `event`, which every row moves, also one that doesn't count."""
    timed = rows.withColumn(event, as_instant(F.col(at))).withWatermark(event, f"{LATE_DAYS} days")
    # The condition names the event time, so Spark doesn't apply it before the watermark.
    return timed.where(F.when(F.col(event).isNotNull(), counts).otherwise(F.lit(False)))


def _in_time() -> Column:
    return F.col("change_id").isNotNull() & (F.col("loaded_at") <= F.col("changed_at") + F.expr(f"INTERVAL {LATE_DAYS} DAYS"))


def confirmed_break_followup(verdicts: DataFrame, changes: DataFrame, columns: Sequence[str], null_token: str = NULL_TOKEN) -> DataFrame:
    """For every confirmed break, when the right system first corrected it: null if not within `FIX_DAYS`.

    A change corrects a break if it comes after the review and deletes the key or sets the column to
    the verdict's left value. Output, once it can't change any more: label_id, rowkey, column_name,
    reviewed_at, fixed_at.
    """
    confirmed = _timed(verdicts, "reviewed_at", "reviewed", F.col("label_id").isNotNull() & (F.col("is_break") == 1)).select(
        "label_id", KEY, "column_name", F.coalesce("left_value", F.lit(null_token)).alias("wanted"), "reviewed"
    )
    made = _timed(changes, "changed_at", "changed", _in_time()).select(
        F.col(KEY).alias("__key"), F.upper("op").alias("op"), "changed_at", "changed", *[qcol(c).alias(f"__v{i}") for i, c in enumerate(columns)]
    )
    value = " ".join(f"WHEN {sql_text(c)} THEN coalesce(__v{i}, {sql_text(null_token)})" for i, c in enumerate(columns))
    fixes = F.expr(
        f"{KEY} = __key AND changed > reviewed AND changed <= reviewed + INTERVAL {FIX_DAYS} DAYS "
        f"AND (op = '{DELETE}' OR CASE column_name {value} END = wanted)"
    )
    found = confirmed.join(made, fixes, "left_outer").select("label_id", KEY, "column_name", "reviewed", "changed_at")
    first = found.groupBy("label_id", KEY, "column_name", "reviewed").agg(F.min("changed_at").alias("fixed_at"))
    return first.select("label_id", KEY, "column_name", as_wall_clock(F.col("reviewed")).alias("reviewed_at"), "fixed_at")


def _follow_keys(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply the changes of a group's keys in order, as far as no earlier one can still come, and report old breaks.

    The state holds two things for each key: the changes still to be applied, by time and id, and the
    open breaks by column (when each opened, both values then, and whether it was reported).
    """
    keys = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    if not state.hasTimedOut:
        for batch in batches:
            for key, at, change, broken in zip(batch[KEY], batch["at"], batch["change_id"], batch["broken"], strict=True):
                waiting, _ = keys.setdefault(key, ({}, {}))
                waiting[f"{at:020d} {change:020d}"] = [at, json.loads(broken)]  # a change delivered twice is there once
    settled = state.getCurrentWatermarkMs() * 1000
    alerts, kept, due = [], {}, []

    def report(key: str, column: str, cell: list, until: int) -> None:
        opened, left, right, reported = cell
        if not reported and until - opened > ALERT_DAYS * _DAY:
            alerts.append((key, column, opened, left, right))
            cell[3] = True

    for key, (waiting, cells) in keys.items():
        for place in sorted(p for p, (at, _) in waiting.items() if at <= settled):
            at, now = waiting.pop(place)
            for column in [c for c in cells if c not in now]:
                report(key, column, cells.pop(column), at)
            for column, values in now.items():
                cells.setdefault(column, [at, values["x"], values["y"], False])
        for column, cell in cells.items():
            report(key, column, cell, settled)
        due += [at for at, _ in waiting.values()] + [opened + ALERT_DAYS * _DAY for opened, _, _, reported in cells.values() if not reported]
        if waiting or cells:
            kept[key] = waiting, cells

    if kept:
        state.update((zlib.compress(json.dumps(kept).encode(), 1),))
        if due:
            state.setTimeoutTimestamp(max(min(due), settled) // 1000 + 1)
    elif state.exists:
        state.remove()
    if alerts:
        yield pd.DataFrame(alerts, columns=[KEY, "column_name", "opened", "left_value", "right_value"])


def open_break_alerts(left: DataFrame, changes: DataFrame, columns: Sequence[str], null_token: str = NULL_TOKEN) -> DataFrame:
    """One alert for every break that the right system's changes opened and didn't close within `ALERT_DAYS`.

    `left` has one row per key. A change breaks a cell if it leaves another value than the left's, and
    closes the break if it leaves the same or deletes the key; before its first change a cell isn't
    broken. Output: rowkey, column_name, opened_at, left_value and right_value as the break opened.
    """
    token = sql_text(null_token)
    ours = left.select(qcol(KEY).alias("__key"), *[qcol(c).alias(f"__l{i}") for i, c in enumerate(columns)])
    both = _timed(changes, "changed_at", "changed", _in_time()).join(ours, F.col(KEY) == F.col("__key"))
    cells = ", ".join(
        f"struct({sql_text(c)} AS key, struct(coalesce(__l{i}, {token}) AS x, coalesce(`{c}`, {token}) AS y) AS value)" for i, c in enumerate(columns)
    )
    broken = F.expr(f"to_json(map_from_entries(filter(array({cells}), c -> upper(op) <> '{DELETE}' AND c.value.x <> c.value.y)))")
    group = F.pmod(F.xxhash64(KEY), F.lit(KEY_GROUPS)).alias("key_group")
    steps = both.select(group, KEY, "changed", F.unix_micros("changed").alias("at"), "change_id", broken.alias("broken"))
    alerts = steps.groupBy("key_group").applyInPandasWithState(
        _follow_keys,
        f"{KEY} string, column_name string, opened bigint, left_value string, right_value string",
        "keys binary", "append", GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.select(KEY, "column_name", as_wall_clock(F.timestamp_micros("opened")).alias("opened_at"), "left_value", "right_value")


def start_reports(reports: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the rows of one of the streams above to a Parquet folder, each once."""
    writer = reports.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
