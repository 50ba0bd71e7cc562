"""Followed breaks on made-up verdicts and changes, with restarts and late rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.streaming import breaks
from reconcile.streaming.changes import change_schema, read_change_stream

T0, DAY = dt.datetime(2026, 3, 1, 10), dt.timedelta(days=1)
A, B = POLICY_COLUMNS[:2]


def made_up_changes(pick: random.Random) -> list[tuple]:
    rows = []
    for i in range(100):
        at = T0 + dt.timedelta(hours=pick.randrange(60 * 24))
        values = [pick.choice(["1", "1", "2", None, "NULL"]), pick.choice("12")] + ["1"] * 23
        rows.append((i, pick.choice("pqrst"), pick.choice("UuUUID"), at, at + pick.choice([0, 1, 3, 10, 11]) * DAY, *values))
    return sorted(rows + rows[::9], key=lambda r: r[4])


def heartbeat() -> tuple:
    return (None, "", None, T0 + 200 * DAY, T0 + 200 * DAY, *[None] * 25)


def in_time(rows: list[tuple]) -> list[tuple]:
    return sorted({r for r in rows if r[4] <= r[3] + 10 * DAY}, key=lambda r: (r[3], r[0]))


def fill(value: str | None) -> str:
    return "NULL" if value is None else value


def batches(rows: list[tuple], parts: int) -> list[list[tuple]]:
    return [rows[i * len(rows) // parts : (i + 1) * len(rows) // parts] for i in range(parts)]


@pytest.mark.parametrize("parts", [1, 3])
def test_open_breaks_are_reported_once(spark, scratch, parts):
    rows = made_up_changes(random.Random(2))
    names = "rowkey string, " + ", ".join(f"{c} string" for c in POLICY_COLUMNS)
    left = spark.createDataFrame([(k, None if k == "q" else "1", *["1"] * 24) for k in "pqrs"], names)
    for part in [*batches(rows, parts), [heartbeat()]]:  # each part comes after a restart
        spark.createDataFrame(part, change_schema(POLICY_COLUMNS)).coalesce(1).write.mode("append").parquet(f"{scratch}/changes")
        stream = read_change_stream(spark, f"{scratch}/changes", POLICY_COLUMNS)
        breaks.start_reports(breaks.open_break_alerts(left, stream, POLICY_COLUMNS), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    expected = []
    for key in "pqrs":
        for place, column in ((5, A), (6, B)):
            ours, opened = "NULL" if key == "q" and column == A else "1", None
            for r in [*(r for r in in_time(rows) if r[1] == key), None]:
                broken = r is not None and r[2].upper() != "D" and fill(r[place]) != ours
                if opened and not broken:
                    if r is None or r[3] - opened[0] > 7 * DAY:
                        expected.append((key, column, opened[0], ours, opened[1]))
                    opened = None
                elif broken and not opened:
                    opened = (r[3], fill(r[place]))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == sorted(expected) and len(expected) > 5


@pytest.mark.parametrize("parts", [1, 3])
def test_confirmed_breaks_are_followed(spark, scratch, parts):
    pick = random.Random(4)
    rows = made_up_changes(pick)
    verdicts = [
        (i, pick.choice("pqrstu"), pick.choice([A, B, "remarks"]), pick.choice(["1", "2", None]), "9", pick.choice([1, 1, 0]), T0 + dt.timedelta(hours=pick.randrange(55 * 24)), "x")
        for i in range(80)
    ]
    verdicts.sort(key=lambda v: v[6])
    closing = (None, "", None, None, None, None, T0 + 200 * DAY, None)
    steps = zip([*batches(rows, parts), [heartbeat()]], [*batches(verdicts, parts), [closing]], strict=True)
    for changed, judged in steps:
        spark.createDataFrame(changed, change_schema(POLICY_COLUMNS)).coalesce(1).write.mode("append").parquet(f"{scratch}/changes")
        spark.createDataFrame(judged, breaks.VERDICT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/verdicts")
        streams = spark.readStream.schema(breaks.VERDICT_SCHEMA).parquet(f"{scratch}/verdicts"), read_change_stream(spark, f"{scratch}/changes", POLICY_COLUMNS)
        breaks.start_reports(breaks.confirmed_break_followup(*streams, POLICY_COLUMNS), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    expected = []
    for label, key, column, wanted, _, is_break, at, _ in verdicts:
        place = {A: 5, B: 6}.get(column)
        fixes = [
            r[3] for r in in_time(rows)
            if r[1] == key and at < r[3] <= at + 14 * DAY and (r[2].upper() == "D" or (place and fill(r[place]) == fill(wanted)))
        ]
        if is_break:
            expected.append((label, key, column, at, min(fixes, default=None)))
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == sorted(expected)


def test_keys_share_states(spark, scratch, monkeypatch):
    monkeypatch.setattr(breaks, "KEY_GROUPS", 4)
    keys = [f"k{i}" for i in range(40)]
    names = "rowkey string, " + ", ".join(f"{c} string" for c in POLICY_COLUMNS)
    left = spark.createDataFrame([(k, *["1"] * 25) for k in keys], names)
    states = []
    for part in [[(i, k, "U", T0, T0, "2", *["1"] * 24) for i, k in enumerate(keys)], [heartbeat()]]:
        spark.createDataFrame(part, change_schema(POLICY_COLUMNS)).write.mode("append").parquet(f"{scratch}/changes")
        alerts = breaks.open_break_alerts(left, read_change_stream(spark, f"{scratch}/changes", POLICY_COLUMNS), POLICY_COLUMNS)
        query = breaks.start_reports(alerts, f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        states += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(states) <= 4
    assert sorted(r["rowkey"] for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(keys)
