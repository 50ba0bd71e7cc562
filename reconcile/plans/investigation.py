"""Jobs that follow up on single keys, verdicts and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import KEY, POLICY_COLUMNS
from reconcile.operators import asof, matching, near_keys, presence, quality
from reconcile.plans import feed, hygiene
from reconcile.plans.extracts import extracts
from reconcile.session import stored
from reconcile.sources.tables import read_table

_CELL = "CASE column_name " + " ".join(f"WHEN '{c}' THEN coalesce({{0}}.{c}, 'NULL')" for c in POLICY_COLUMNS) + " END"
_UNITS = f"units AS ({hygiene.LATEST_ROW_PER_KEY_SQL})"

# DuckDB statements of what the jobs below return, over views named after the tables.
VERDICT_AT_REVIEW_SQL = (
    f"WITH {_UNITS}, found AS ("
    f"SELECT b.label_id, b.rowkey, b.column_name, coalesce(b.right_value, 'NULL') AS judged_value, c.changed_at, "
    f"CASE WHEN c.change_id IS NULL AND u.rowkey IS NULL THEN NULL WHEN c.change_id IS NULL THEN {_CELL.format('u')} WHEN upper(c.op) = 'D' THEN NULL ELSE {_CELL.format('c')} END AS actual_value, "
    "row_number() OVER (PARTITION BY b.label_id ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) AS nth "
    "FROM review_labels b LEFT JOIN policy_changes c ON c.rowkey = b.rowkey AND c.changed_at <= b.reviewed_at "
    "LEFT JOIN units u ON u.side = 'right' AND u.rowkey = b.rowkey) "
    "SELECT label_id, rowkey, column_name, judged_value, actual_value, changed_at, "
    "CAST(actual_value IS DISTINCT FROM judged_value AS INTEGER) AS outdated FROM found WHERE nth = 1"
)


def verdict_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analyst verdict beside the right system's value at the moment of review."""
    _, right = extracts(spark, data_dir)
    current = quality.latest_row_per_key(right, POLICY_COLUMNS, KEY)
    labels = read_table(spark, data_dir, hygiene.LABELS_TABLE)
    return asof.verdicts_at_review(labels, feed.change_feed(spark, data_dir), current, POLICY_COLUMNS, KEY)


def mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-only and right-only keys that are one character apart."""
    return near_keys.one_edit_apart(*extracts(spark, data_dir), KEY)


def missing_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key renames that the log lacks: left units paired with the most similar right units, each once."""
    left, right = (stored(quality.latest_row_per_key(df, POLICY_COLUMNS, KEY)) for df in extracts(spark, data_dir))
    renamed = feed.renamed_key_resolution(spark, data_dir).select(F.col("old_rowkey").alias(KEY), "final_rowkey")
    both = F.array_compact(F.array(KEY, "final_rowkey"))
    names = stored(left.select(KEY).join(renamed, KEY, "left").select(KEY, F.explode(both).alias("name")))
    paired = names.join(right.select(F.col(KEY).alias("name")), "name", "left_semi").select(KEY)
    left = left.join(paired, KEY, "left_anti")
    right = right.join(names.select(F.col("name").alias(KEY)), KEY, "left_anti")
    found = matching.one_to_one(left, right, POLICY_COLUMNS, key=KEY)
    return found.withColumnsRenamed({"left_rowkey": "old_rowkey", "right_rowkey": "new_rowkey"})


def presence_rule_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right rows that lack a column which, in the left extract, always comes with one they have."""
    return presence.presence_breaks(*extracts(spark, data_dir), POLICY_COLUMNS, KEY)
