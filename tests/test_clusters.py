"""Runs of differing keys that cross ranges, and segments, against plain Python on small random tables."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from reconcile.operators.clusters import difference_hotspots, difference_runs

SCHEMA = "rowkey string, a string, b string, c string"


def table(pick: random.Random, keys: int, odds: float) -> list[tuple]:
    rows = [(f"{i:03}", "1", pick.choice("xy"), "2" if pick.random() < odds else "3") for i in range(keys) if pick.random() < 0.9]
    return [*rows, *pick.choices(rows, k=len(rows) // 5), *[(None, "1", None, "3")] * 3] if rows else []


def filled(rows: list[tuple]) -> list[tuple]:
    return [tuple("NULL" if v is None else v for v in r) for r in rows]


@pytest.fixture()
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("odds", [0.0, 0.3, 0.95, 1.0])
def test_runs_cross_ranges(spark, many_ranges, odds):
    pick = random.Random(3)
    left, right = table(pick, 150, 0.0), table(pick, 150, odds)
    found = difference_runs(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["a", "c"]).collect()
    l, r = ({k: {(a, c) for k2, a, _, c in filled(rows) if k2 == k} for k in {x[0] for x in filled(rows)}} for rows in (left, right))
    keys = sorted(l.keys() | r.keys())
    expected = []
    for differs, run in groupby(keys, lambda k: k not in l or k not in r or len(l[k] | r[k]) > 1):
        run = list(run)
        if differs:
            expected.append((run[0], run[-1], len(run), sum(k not in r for k in run), sum(k not in l for k in run)))
    assert sorted(map(tuple, found)) == expected and len(expected) > (0 if odds == 1.0 else 3)


def test_segments_of_repeated_keys(spark):
    pick = random.Random(5)
    left, right = table(pick, 60, 0.4), table(pick, 60, 0.4)
    pairs = [(l, l != r) for l in filled(left) for r in filled(right) if l[0] == r[0]]
    counts = {d: Counter() for d in (False, True)}
    for row, differs in pairs:
        cells = list(zip("abc", row[1:], strict=True))
        for size in (1, 2):
            counts[differs].update(combinations(cells, size))
    share = sum(d for _, d in pairs) / len(pairs)
    expected = {}
    for segment in counts[False].keys() | counts[True].keys():
        n, differing = counts[False][segment] + counts[True][segment], counts[True][segment]
        if n * 100 >= 20 * len(pairs):
            expected[segment] = (n, differing, pytest.approx(differing / n / share))
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    found = difference_hotspots(*tables, ["a", "b", "c"], ["a", "b", "c"], min_percent=20).collect()
    assert {tuple(zip(r[0], r[1], strict=True)): tuple(r)[2:] for r in found} == expected and len(found) > 4


def test_empty_tables_and_equal_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert difference_runs(empty, empty, ["a"]).count() == difference_hotspots(empty, empty, ["a", "b"], ["a", "b"]).count() == 0
    rows = spark.createDataFrame([("k", "1", "x", "y")], SCHEMA)
    assert difference_runs(rows, rows, ["a"]).count() == 0
    assert {r["lift"] for r in difference_hotspots(rows, rows, ["a", "b"], ["a", "b"]).collect()} == {None}
