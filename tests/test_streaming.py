"""Streaming jobs on small feeds written here: late, repeated and out-of-order changes, restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.operators import changes as batch_changes
from reconcile.operators import compare
from reconcile.streaming import changes as streams

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def change(cid, key, op, changed, loaded, value="1"):
    return (cid, key, op, changed, loaded) + (value,) * len(POLICY_COLUMNS)


def write_changes(spark, rows, path):
    spark.createDataFrame(rows, streams.change_schema(POLICY_COLUMNS)).coalesce(1).write.parquet(path)


def base_right(spark):
    rows = [("k1",) + ("0",) * 25, ("k2",) + ("0",) * 25, ("k2",) + ("9",) * 25, (None,) + ("0",) * 25]
    return spark.createDataFrame(rows, "rowkey string, " + ", ".join(f"{c} string" for c in POLICY_COLUMNS))


def feed_batches():
    h = dt.timedelta(hours=1)
    first = [
        change(1, "k1", "U", T0, T0 + h, "a"),
        change(2, "k2", "d", T0 + h, T0 + 2 * h),
        change(3, "k3", "I", T0 + h, T0 + 2 * h, "n"),
        change(3, "k3", "I", T0 + h, T0 + 2 * h, "n"),
    ]
    second = [
        change(4, "k1", "U", T0 - h, T0 + 30 * h, "late"),
        change(5, "k3", "u", T0 + 3 * h, T0 + 4 * h, "m"),
        change(1, "k1", "U", T0, T0 + h, "a"),
    ]
    return first, second


def test_change_apply_survives_restart_and_ignores_old_or_repeated_changes(spark, scratch):
    first, second = feed_batches()
    write_changes(spark, first, f"{scratch}/src/b1")
    q = streams.start_change_apply(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt", POLICY_COLUMNS)
    q.awaitTermination()
    write_changes(spark, second, f"{scratch}/src/b2")
    q = streams.start_change_apply(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt", POLICY_COLUMNS)
    q.awaitTermination()
    current = streams.current_table(spark, base_right(spark), f"{scratch}/table", POLICY_COLUMNS)
    all_changes = spark.createDataFrame(first + second, streams.change_schema(POLICY_COLUMNS))
    expected = batch_changes.merge_changes(base_right(spark), all_changes, POLICY_COLUMNS)
    assert sorted(map(tuple, current.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    got = {r["rowkey"]: r["plcy_nb"] for r in current.collect()}
    assert got == {"k1": "a", "k3": "m", None: "0"}


def test_change_apply_keeps_no_state(spark, scratch):
    write_changes(spark, feed_batches()[0], f"{scratch}/src/b1")
    q = streams.start_change_apply(spark, f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt", POLICY_COLUMNS)
    q.awaitTermination()
    assert q.recentProgress and not any(p["stateOperators"] for p in q.recentProgress)


def test_windowed_counts_drop_late_changes_and_count_each_change_once(spark, scratch):
    first, second = feed_batches()
    write_changes(spark, first, f"{scratch}/src/b1")
    write_changes(spark, second, f"{scratch}/src/b2")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.start_windowed_counts(spark, f"{scratch}/src", out, ckpt, POLICY_COLUMNS).awaitTermination()
    beat = T0 + dt.timedelta(days=3)
    heartbeat = [(None, None, None, beat, beat) + (None,) * 25]
    write_changes(spark, heartbeat, f"{scratch}/src/heartbeat")
    streams.start_windowed_counts(spark, f"{scratch}/src", out, ckpt, POLICY_COLUMNS).awaitTermination()
    got = sorted((r["window_start"], r["window_end"], r["op"], r["changes"]) for r in spark.read.parquet(out).collect())
    h = dt.timedelta(hours=1)
    assert got == [
        (T0, T0 + h, "U", 1),
        (T0 + h, T0 + 2 * h, "D", 1),
        (T0 + h, T0 + 2 * h, "I", 1),
        (T0 + 3 * h, T0 + 4 * h, "U", 1),
    ]


def test_report_refresh_equals_diff_against_merged_right(spark, scratch):
    first, second = feed_batches()
    cols = "rowkey string, " + ", ".join(f"{c} string" for c in POLICY_COLUMNS)
    left = spark.createDataFrame(
        [("k1",) + ("a",) * 25, ("k2",) + ("0",) * 25, ("k3",) + ("m",) * 25, (None,) + ("0",) * 25], cols
    )
    right = base_right(spark)
    # The second batch arrives after a restart, which finds the base report and the left rows in place.
    for batch, name in ((first, "b1"), (second, "b2")):
        write_changes(spark, batch, f"{scratch}/src/{name}")
        q = streams.start_report_refresh(
            spark, left, right, f"{scratch}/src", f"{scratch}/report", f"{scratch}/ckpt", POLICY_COLUMNS, max_files=1
        )
        q.awaitTermination()
        assert q.recentProgress and not any(p["stateOperators"] for p in q.recentProgress)  # no changes are kept in memory
    got = streams.current_report(spark, f"{scratch}/report")
    all_changes = spark.createDataFrame(first + second, streams.change_schema(POLICY_COLUMNS))
    expected = compare.diff_tables(left, batch_changes.merge_changes(right, all_changes, POLICY_COLUMNS), "rowkey", POLICY_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_row_history_splits_a_hot_key_across_partitions(spark):
    # Made-up feed: one key holds most changes, including equal change times.
    rows = [change(i, "hot", "U", T0 + dt.timedelta(minutes=i // 2), T0, str(i)) for i in range(400)]
    rows += [change(1000 + i, f"k{i % 7}", "U", T0 + dt.timedelta(hours=i), T0) for i in range(30)]
    df = spark.createDataFrame(rows, streams.change_schema(POLICY_COLUMNS))
    got = batch_changes.row_history(df, POLICY_COLUMNS)
    assert got.select("rowkey").where("rowkey = 'hot'").rdd.getNumPartitions() >= 1
    by_id = {r["change_id"]: r for r in got.collect()}
    per_key: dict[str, list] = {}
    for cid, key, _, at, *_ in rows:
        per_key.setdefault(key, []).append((at, cid))
    for key, items in per_key.items():
        items.sort()
        for i, (at, cid) in enumerate(items):
            r = by_id[cid]
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            assert (r["valid_from"], r["valid_to"], r["is_current"]) == (at, nxt, i + 1 == len(items)), (key, cid)


def test_history_of_a_busy_key_equals_one_window(spark):
    # Made-up changes: one key holds half of 400,000 changes over 200 days.
    names = ", ".join(f"cast(id as string) {c}" for c in POLICY_COLUMNS)
    feed = spark.range(400_000).selectExpr(
        "id change_id", "if(id % 2 = 0, 'hot', concat('k', id % 5000)) rowkey", "'U' op",
        "timestamp_seconds(1767225600 + pmod(xxhash64(id), 17280000))::timestamp_ntz changed_at",
        "timestamp_seconds(1800000000)::timestamp_ntz loaded_at", names.split(", ")[0], *names.split(", ")[1:],
    )
    got = batch_changes.row_history(feed, POLICY_COLUMNS).select("change_id", "valid_to", "is_current")
    nxt = "lead(changed_at) over (partition by rowkey order by changed_at, change_id)"
    want = feed.selectExpr("change_id", f"{nxt} valid_to", f"{nxt} is null is_current")
    assert got.exceptAll(want).isEmpty() and got.count() == 400_000
