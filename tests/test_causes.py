"""Cause breakdown of differing cells against a plain-Python statement of the rules."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.plans import analysis

WS = " \t\n\x0b\f\r\u00a0"
PLAIN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def cause(x: str, y: str) -> str:
    tx, ty = x.strip(WS), y.strip(WS)
    if tx.upper() in ("NULL", "") and ty.upper() in ("NULL", ""):
        return "null_spelling"
    if tx == ty:
        return "whitespace"
    if tx.upper() == ty.upper():
        return "case"
    if PLAIN.fullmatch(tx) and PLAIN.fullmatch(ty) and Decimal(tx) == Decimal(ty):
        return "number_format"
    return "value"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cause_breakdown_matches_plain_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected: Counter = Counter()
    for r in analysis.policy_extract_diff(spark, d).collect():
        for c in POLICY_COLUMNS:
            if r[c]["matched"] == 0:
                expected[(c, cause(r[c]["x"], r[c]["y"]))] += 1
    got = {(r["column_name"], r["cause"]): r["cells"] for r in analysis.mismatch_cause_breakdown(spark, d).collect()}
    assert got == dict(expected)
    assert {k[1] for k in got} <= {"null_spelling", "whitespace", "case", "number_format", "value"}
