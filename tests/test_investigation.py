"""Mistyped keys, missing renames and multi-line CSV against plain Python."""

import csv
import random
from pathlib import Path

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.operators import asof
from reconcile.operators.matching import one_to_one
from reconcile.operators.near_keys import one_edit_apart
from reconcile.plans import investigation
from reconcile.session import stored
from reconcile.sources.multiline import read_multiline_csv


def edits(key: str, letters: set[str]) -> set[str]:
    cut = {key[:i] + key[i + 1 :] for i in range(len(key))}
    put = {key[:i] + c + key[i:] for i in range(len(key) + 1) for c in letters}
    return (cut | put | {key[:i] + c + key[i + 1 :] for i in range(len(key)) for c in letters}) - {key}


def test_one_edit_apart_finds_every_pair(spark):
    pick = random.Random(1)
    left, right = ({"".join(pick.choices("ab é", k=pick.randrange(6))) for _ in range(60)} for _ in "lr")
    tables = [spark.createDataFrame([(k, 1) for k in [*keys, None, *keys]], "rowkey string, place int") for keys in (left, right)]
    found = {tuple(r) for r in one_edit_apart(*tables).collect()}
    assert found == {(a, b) for a in left - right for b in right - left if b in edits(a, set("ab é"))}
    assert {(b, a) for a, b in found} == {tuple(r) for r in one_edit_apart(*tables[::-1]).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mistyped_keys_of_the_extracts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    left, right = ({r[0] for r in spark.read.parquet(f"{data_dir}/policy_extract_{s}.parquet").select("rowkey").collect()} - {None} for s in ("left", "right"))
    letters = {c for k in left | right for c in k}
    only = right - left
    assert {tuple(r) for r in investigation.mistyped_keys(spark, data_dir).collect()} == {(a, b) for a in left - right for b in edits(a, letters) & only}


def test_pairs_are_settled_in_order(spark):
    pick = random.Random(6)
    columns = ["block", *"abcdef"]
    schema = "rowkey string, " + ", ".join(f"{c} string" for c in columns)

    def rows(side: str) -> list[tuple]:
        return [(f"{side}{i}", pick.choice(["p", "q", None]), *(pick.choice(["1", "2", None]) for _ in "abcdef")) for i in range(40)]

    left, right = rows("l"), rows("r")
    ranked = sorted((-sum(x == y for x, y in zip(a[1:], b[1:], strict=True)), a[0], b[0], a[1]) for a in left for b in right if a[1] and a[1] == b[1])
    expected, used = set(), set()
    for fewer, a, b, block in ranked:
        if fewer <= -5 and not {a, b} & used:
            expected.add((a, b, block, -fewer))
            used |= {a, b}
    found = one_to_one(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), columns, "block", 5)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 10


def test_missing_renames_pair_each_unit_once(spark, data_root):
    found = investigation.missing_renames(spark, f"{data_root}/sf0.01").collect()
    assert len({r["old_rowkey"] for r in found}) == len({r["new_rowkey"] for r in found}) == len(found)
    assert all(20 <= r["equal_columns"] <= len(POLICY_COLUMNS) for r in found)


@pytest.mark.parametrize("split_bytes", [64, 1_000, 1 << 27])
def test_records_that_span_splits(spark, scratch, split_bytes):
    """Files made up for the test, with quotes, commas and line breaks inside fields."""
    pick = random.Random(9)
    parts = ["plain", " ", ",", '"', "\n", "\n\n", "\r", "\\", "é", '""']
    expected = []
    for name, columns in (("one", ["a", "b", "c"]), ("two", ["c", "a", "b"])):
        rows = [["".join(pick.choices(parts, k=pick.randrange(6))) or "" for _ in columns] for _ in range(80)]
        with (Path(scratch) / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows([columns, *rows])
        expected += [tuple(row[columns.index(c)] or None for c in "abc") for row in rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = [tuple(r) for r in read_multiline_csv(spark, scratch, ["a", "b", "c"]).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_verdicts_never_broadcast_whole_tables(spark):
    import datetime as dt

    at = dt.datetime(2026, 3, 1)
    values = ["1"] + [None] * 24
    names = ", ".join(f"{c} string" for c in POLICY_COLUMNS)
    labels = spark.createDataFrame(
        [(i, k, POLICY_COLUMNS[c], "1", at) for i, (k, c) in enumerate([("a", 0), ("b", 0), ("b", 1), ("c", 0), ("d", 0)])],
        "label_id bigint, rowkey string, column_name string, right_value string, reviewed_at timestamp_ntz",
    )
    changes = spark.createDataFrame([(1, "a", "u", at, *values), (2, "d", "d", at, *[None] * 25)], f"change_id bigint, rowkey string, op string, changed_at timestamp_ntz, {names}")
    current = spark.createDataFrame([("b", *values)], f"rowkey string, {names}")
    found = asof.verdicts_at_review(stored(labels), stored(changes), stored(current), POLICY_COLUMNS)
    assert found._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") >= 2
    assert [(r.actual_value, r.outdated) for r in found.orderBy("label_id").collect()] == [("1", 0), ("1", 0), ("NULL", 1), (None, 1), (None, 1)]
