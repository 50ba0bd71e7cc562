"""Jobs that publish tables: validated and quarantined rows, and versions of the right table."""

from __future__ import annotations

from pyspark.sql import functions as F

from reconcile.plans import extracts, feed, hygiene


def test_validated_and_quarantined_rows_partition_the_extracts(spark, data_root, scratch):
    d = f"{data_root}/odd"
    hygiene.write_validated(spark, d, f"{scratch}/validated", f"{scratch}/quarantine")
    validated = spark.read.parquet(f"{scratch}/validated")
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    left, right = hygiene.extracts(spark, d)
    assert validated.count() + quarantined.count() == left.count() + right.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert quarantined.count() == hygiene.extract_validation(spark, d).count()


def test_right_table_versions_are_reproducible(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    merged = feed.merge_policy_changes(spark, d)
    first = feed.write_table_version(merged, f"{scratch}/right", 1)
    again = feed.write_table_version(feed.merge_policy_changes(spark, d), f"{scratch}/right", 1)
    assert first == again
    a = sorted(map(tuple, spark.read.parquet(first).collect()), key=str)
    b = sorted(map(tuple, merged.collect()), key=str)
    assert a == b


def test_jobs_return_what_they_wrote(spark, data_root):
    d = f"{data_root}/odd"
    merged = feed.merge_policy_changes(spark, d)
    published = feed.publish_merged_changes(spark, d)
    assert published.exceptAll(merged).isEmpty() and published.count() == merged.count()
    filled = extracts.persist_input(spark, d)
    assert filled.where("rowkey is null").isEmpty() and not spark._jsparkSession.sharedState().cacheManager().cachedData().nonEmpty()
