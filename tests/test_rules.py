"""The lenient report against a plain-Python statement of its rules."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.plans import analysis
from reconcile.plans.config import column_kinds

WS = " \t\n\x0b\f\r\u00a0"
PLAIN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def lenient_equal(x: str, y: str, kind: str) -> int:
    tx, ty = x.strip(WS), y.strip(WS)
    mx = tx == "" or tx.upper() == "NULL"
    my = ty == "" or ty.upper() == "NULL"
    if mx or my:
        return int(mx and my)
    if kind in ("amount", "count"):
        if PLAIN.fullmatch(tx) and PLAIN.fullmatch(ty):
            return int(Decimal(tx) == Decimal(ty))
        return int(tx == ty)
    return int(tx.upper() == ty.upper())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_based_flags_follow_the_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    kinds = column_kinds(spark, d)
    rows = analysis.rule_based_diff(spark, d).collect()
    exact = analysis.policy_extract_diff(spark, d).collect()
    def values(rs):
        return sorted((r["rowkey"],) + tuple((r[c]["x"], r[c]["y"]) for c in POLICY_COLUMNS) for r in rs)

    assert values(rows) == values(exact)
    for r in rows:
        for c in POLICY_COLUMNS:
            assert r[c]["matched"] == lenient_equal(r[c]["x"], r[c]["y"], kinds[c]), (r["rowkey"], c, r[c])


def test_rule_based_diff_on_tricky_values(spark):
    from reconcile.operators import rules

    # Made-up cells: letters that look like escape codes, every white-space kind, numerals.
    kinds = {"a": "amount", "c": "code"}
    left = [("k1", "\u000c5\t", "full"), ("k2", "f1", "nbsp "), ("k3", "010.50", " null "), ("k4", "-0", "x")]
    right = [("k1", "5.0", "FULL"), ("k2", "1", "NBSP"), ("k3", "10.5", ""), ("k4", "0.000", "y")]
    schema = "rowkey string, a string, c string"
    out = rules.rule_based_diff(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), kinds)
    got = {r["rowkey"]: (r["a"]["matched"], r["c"]["matched"]) for r in out.collect()}
    assert got == {"k1": (1, 1), "k2": (0, 1), "k3": (1, 1), "k4": (1, 0)}
