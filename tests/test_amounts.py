"""Exact totals of amounts with many digits."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from reconcile.operators import approx, quality


def test_totals_keep_large_amounts_and_round_once(spark):
    # Made-up amounts: 33 whole digits, halves of both signs, many decimals, missing parts.
    left = {"a": ["123456789012345678901234567890123", "0.005"], "b": ["5", "-0.005"], "c": ["-5.", "+.005"], "d": ["1.0049999", "x", None]}
    right = {"a": ["1.2345", "1.2345"], "b": ["-.00500001"], "d": ["-7.125"]}

    def table(groups):
        return spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "plcy_nb string, all_cov_term_prem string")

    def total(values):
        return sum(Decimal(v) for v in values if v and v != "x")

    def cents(value):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)

    with localcontext() as context:
        context.prec = 60
        for r in quality.premium_totals_diff(table(left), table(right)).collect():
            x, y = total(left[r["plcy_nb"]]), total(right[r["plcy_nb"]]) if r["plcy_nb"] in right else None
            assert r["left_total"] == cents(x)
            assert (r["right_total"], r["delta"]) == ((cents(y), cents(y - x)) if y is not None else (None, None))


def test_delta_quantiles_accept_large_amounts(spark):
    report = spark.createDataFrame([(("1" + "0" * 32, "3" + "0" * 32),)], "v struct<x:string,y:string>")
    assert {r["delta_at_q"] for r in approx.amount_delta_quantiles(report, "v").collect()} == {2e32}
