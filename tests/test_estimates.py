"""Estimates against exact answers, and the triage model on held-out labels."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from reconcile.operators import quality
from reconcile.plans import analysis, estimates
from reconcile.sources.tables import read_table


def test_distinct_keys_within_two_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r["side"]: r["approx_keys"] for r in estimates.approx_distinct_keys(spark, d).collect()}
    for side in ("left", "right"):
        t = read_table(spark, d, f"policy_extract_{side}")
        exact = t.where(F.col("rowkey").isNotNull()).select("rowkey").distinct().count()
        assert abs(est[side] - exact) <= 0.02 * exact


def test_delta_quantiles_within_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    report = analysis.policy_extract_diff(spark, d)
    x, y = F.col("all_cov_term_prem.x"), F.col("all_cov_term_prem.y")
    plain = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
    deltas = sorted(
        float(r[0])
        for r in report.where(x.rlike(plain) & y.rlike(plain))
        .select((y.cast("decimal(38,10)") - x.cast("decimal(38,10)")).cast("double"))
        .collect()
    )
    n = len(deltas)
    for r in estimates.approx_amount_delta_quantiles(spark, d).collect():
        target = -(-r["q"] * n // 1)
        ranks = [i + 1 for i, v in enumerate(deltas) if v == r["delta_at_q"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_hashed_row_diff_equals_exact_keys(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        exact = {r["rowkey"] for r in analysis.mismatched_rows_report(spark, d).select("rowkey").distinct().collect()}
        assert {r["rowkey"] for r in estimates.hashed_row_diff(spark, d).collect()} == exact


def test_heavy_policies_meet_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    weights = {r["plcy_nb"]: r["mismatched_cells"] for r in analysis.policy_mismatch_rollup(spark, d).collect()}
    total = sum(weights.values())
    got = {r["plcy_nb"]: r["est_cells"] for r in estimates.approx_heavy_policies(spark, d).collect()}
    for p, w in weights.items():
        if w >= 0.01 * total:
            assert p in got and abs(got[p] - w) <= 0.001 * total
        if w < 0.009 * total:
            assert p not in got


def test_sampled_rates_are_close_at_scale(spark, data_root):
    d = f"{data_root}/sf0.1"
    summary = analysis.column_match_summary(spark, d).collect()
    exact = {r["column_name"]: r["mismatched"] / r["pairs"] for r in summary}
    pairs = summary[0]["pairs"]
    for r in estimates.sampled_column_mismatch_rates(spark, d).collect():
        assert 0.005 * pairs <= r["sampled_pairs"] <= 0.02 * pairs
        assert abs(r["est_mismatch_rate"] - exact[r["column_name"]]) <= 0.01


def test_triage_model_on_held_out_labels(spark, data_root):
    d = f"{data_root}/sf0.1"
    scored = estimates.mismatch_triage_model(spark, d)
    held = quality.latest_labels(read_table(spark, d, "review_labels").where(F.col("label_id") % 5 == 0))
    rows = scored.join(held.select("rowkey", "column_name", F.col("is_break").alias("label")), ["rowkey", "column_name"]).collect()
    assert len(rows) > 100
    pos = [r["break_score"] for r in rows if r["label"] == 1]
    neg = [r["break_score"] for r in rows if r["label"] == 0]
    auc = sum((p > q) + 0.5 * (p == q) for p, q in product(pos, neg)) / (len(pos) * len(neg))
    accuracy = sum(r["is_break"] == r["label"] for r in rows) / len(rows)
    assert auc >= 0.85 and accuracy >= 0.85
    assert all(0.0 <= r["break_score"] <= 1.0 for r in scored.collect())
