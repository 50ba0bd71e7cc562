"""Presence rules and column agreement against plain counting."""

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.operators import presence
from reconcile.operators.presence import column_agreement
from reconcile.plans import investigation

BLANKS = " \t\n\x0b\x0c\r\xa0"


def read(spark, data_root, folder):
    return [spark.read.parquet(f"{data_root}/{folder}/policy_extract_{s}.parquet").select("rowkey", *POLICY_COLUMNS) for s in ("left", "right")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_that_break_a_presence_rule(spark, data_root, folder):
    def filled(row) -> list[bool]:
        return [v is not None and v.strip(BLANKS).upper() not in ("", "NULL") for v in row[1:]]

    left, right = ([(r[0], filled(r)) for r in df.collect()] for df in read(spark, data_root, folder))
    rules = []
    for a in range(25):
        with_a, without = ([f for _, f in left if f[a] == has] for has in (True, False))
        for b in range(25):
            if a != b and with_a and without:
                if 100 * sum(f[b] for f in with_a) >= 95 * len(with_a) and 2 * sum(f[b] for f in without) < len(without):
                    rules.append((a, b))
    expected = [(k, POLICY_COLUMNS[a], POLICY_COLUMNS[b]) for k, f in right for a, b in rules if f[a] and not f[b]]
    found = [tuple(r) for r in investigation.presence_rule_breaks(spark, f"{data_root}/{folder}").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and expected


def test_column_agreement_finds_moved_columns(spark):
    left = [("k1", "1", "x", None), ("k1", "2", "x", None), ("k2", "3", None, "u"), (None, "9", "9", "9"), ("k3", None, None, None)]
    right = [("k1", "x", "1", None), ("k2", "y", "3", None), ("k3", None, None, "z"), (None, "9", "9", "9")]
    schema = "rowkey string, a string, b string, c string"
    found = column_agreement(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["a", "b", "c"]).collect()
    # Three pairs have a left value in a; b holds it in two. Of b's three pairs with any value, a agrees in two.
    assert {tuple(r) for r in found} == {("a", "b", 2 / 3, 1), ("b", "a", 2 / 3, 1), ("c", "a", 0.0, 1)}


def test_column_agreement_joins_the_tables_once(spark, monkeypatch):
    plans = []
    keep = presence.stored
    monkeypatch.setattr(presence, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    table = spark.createDataFrame([("k", "1", "2")], "rowkey string, a string, b string")
    found = column_agreement(table, table, ["a", "b"])
    assert {tuple(r) for r in found.collect()} == {("a", "a", 1.0, 0), ("b", "b", 1.0, 0)}
    assert [p.count("Join") for p in plans] == [1]
