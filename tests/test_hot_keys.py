"""Joins in which one key holds most rows are split over several tasks."""

from __future__ import annotations

import pytest

from reconcile.operators import changes, profile, quality

HOT_ROWS = "if(id % 50 = 0, cast(id as string), 'hot') rowkey"


@pytest.fixture()
def small_partitions(spark):
    """Thresholds at which a few hundred kilobytes count as a hot partition."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_splits_a_hot_key(spark, small_partitions):
    rows = spark.range(200_000).selectExpr(HOT_ROWS, "cast(id as string) amount").repartition(8)
    checked = quality.validate_extract(rows, ["amount"])
    assert sum(r["reasons"] == ["repeated_key"] for r in checked.collect()) == 196_000
    assert "skew=true" in executed_plan(checked)


def test_change_merge_splits_a_hot_key(spark, small_partitions):
    base = spark.range(200_000).selectExpr(HOT_ROWS, "cast(id as string) v").repartition(8)
    feed = spark.sql("select 1L change_id, '50' rowkey, 'd' op, timestamp_ntz'2026-01-01 00:00:00' changed_at, 'x' v")
    merged = changes.merge_changes(base, feed, ["v"])
    assert len(merged.collect()) == 199_999
    assert "skew=true" in executed_plan(merged)


def test_one_sided_keys_are_counted_without_a_join(spark):
    left, right = (spark.createDataFrame([(k,) for k in keys], "rowkey string") for keys in (["a", "a", "b", None], ["b", "c", "NULL"]))
    found = profile.one_sided_keys(left, right)
    assert {tuple(r) for r in found.collect()} == {("a", "left", 2), ("c", "right", 1)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
