"""Jobs that follow up on differences between the two systems, and the nightly run over deliveries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import EXTRACT_COLUMNS, KEY, LEFT, POLICY_COLUMNS, RIGHT
from reconcile.operators import changes, deliveries, followup, quality, rules
from reconcile.plans import feed, hygiene
from reconcile.plans.config import column_kinds
from reconcile.plans.deliveries import RUNS_TABLE, delivered_lines
from reconcile.plans.extracts import EXTRACT_JOIN, extracts
from reconcile.session import cut_lineage, shared_folder
from reconcile.sources import csv
from reconcile.sources.tables import read_table

RECALCULATED_TABLE = "premium_recalc"
PREMIUM_COLUMNS = [c for c in POLICY_COLUMNS if c.endswith("_prem")]
# The policy total may be off by a share of itself, each coverage's premium by a fixed amount.
RELATIVE_TOLERANCE = {"all_cov_term_prem": Decimal("0.001")}
ABSOLUTE_TOLERANCE = {c: Decimal("0.50") for c in PREMIUM_COLUMNS if c not in RELATIVE_TOLERANCE}


def _amount(v: str) -> str:
    return f"CASE WHEN length({v}) <= 15 AND regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST({v} AS DECIMAL(29,14)) END"


def _close(c: str) -> str:
    x, y = f"coalesce(l.{c}, 'NULL')", f"coalesce(r.{c}, 'NULL')"
    ax, ay = _amount(x), _amount(y)
    limit = f"greatest(abs({ax}), abs({ay})) * 0.001" if c in RELATIVE_TOLERANCE else "0.50"
    return f"{{'x': {x}, 'y': {y}, 'matched': CAST({x} = {y} OR coalesce(abs({ax} - {ay}) <= {limit}, false) AS INTEGER)}} AS {c}"


_CURRENT = f"cur AS ({hygiene.LATEST_ROW_PER_KEY_SQL}), l AS (SELECT * FROM cur WHERE side = 'left'), r AS (SELECT * FROM cur WHERE side = 'right')"

# DuckDB statements of what the jobs below return, over views named after the tables.
NUMERIC_TOLERANCE_DIFF_SQL = (
    f"SELECT coalesce(l.rowkey, 'NULL') AS rowkey, {', '.join(map(_close, PREMIUM_COLUMNS))} "
    "FROM policy_extract_left l JOIN premium_recalc r ON coalesce(l.rowkey, 'NULL') = coalesce(r.rowkey, 'NULL')"
)
RIGHT_SYNC_CHANGES_SQL = (
    f"WITH {_CURRENT} SELECT coalesce(l.rowkey, r.rowkey) AS rowkey, "
    "CASE WHEN r.rowkey IS NULL THEN 'I' WHEN l.rowkey IS NULL THEN 'D' ELSE 'U' END AS op, "
    f"{', '.join('l.' + c for c in POLICY_COLUMNS)} FROM l FULL JOIN r ON l.rowkey = r.rowkey WHERE l.rowkey IS NULL OR r.rowkey IS NULL OR "
    + " OR ".join(f"coalesce(l.{c}, 'NULL') <> coalesce(r.{c}, 'NULL')" for c in POLICY_COLUMNS)
)
BREAK_MOVEMENT_SQL = (
    f"WITH {_CURRENT}, last AS (SELECT * FROM policy_changes "
    "QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY changed_at DESC, change_id DESC) = 1), "
    f"a AS (SELECT rowkey, {', '.join(POLICY_COLUMNS)} FROM r WHERE rowkey NOT IN (SELECT rowkey FROM last) "
    f"UNION ALL SELECT rowkey, {', '.join(POLICY_COLUMNS)} FROM last WHERE upper(op) <> 'D'), cells AS ("
    + " UNION ALL ".join(
        f"SELECT l.rowkey, '{c}' AS column_name, coalesce(l.{c}, 'NULL') AS left_value, "
        f"CASE WHEN r.rowkey IS NOT NULL THEN coalesce(r.{c}, 'NULL') END AS right_before, "
        f"CASE WHEN a.rowkey IS NOT NULL THEN coalesce(a.{c}, 'NULL') END AS right_after "
        "FROM l LEFT JOIN r ON l.rowkey = r.rowkey LEFT JOIN a ON l.rowkey = a.rowkey"
        for c in POLICY_COLUMNS
    )
    + "), flags AS (SELECT *, coalesce(left_value <> right_before, false) AS was, coalesce(left_value <> right_after, false) AS now FROM cells) "
    "SELECT rowkey, column_name, CASE WHEN was AND now THEN 'persisting' WHEN now THEN 'opened' "
    "WHEN right_after IS NULL THEN 'dropped' ELSE 'resolved' END AS status, left_value, right_before, right_after FROM flags WHERE was OR now"
)
POLICY_KEY_COVERAGE_SQL = (
    f"WITH res AS (SELECT * FROM ({feed.RENAMED_KEY_RESOLUTION_SQL})), "
    "l AS (SELECT coalesce(rowkey, 'NULL') AS k, min(plcy_nb) AS p FROM policy_extract_left GROUP BY 1), "
    "r AS (SELECT coalesce(rowkey, 'NULL') AS k, min(plcy_nb) AS p FROM policy_extract_right GROUP BY 1), "
    "moved AS (SELECT l.k, final_rowkey FROM l JOIN res ON old_rowkey = l.k JOIN r ON r.k = final_rowkey WHERE l.k NOT IN (SELECT k FROM r)), "
    "found AS (SELECT coalesce(l.p, r.p, 'NULL') AS plcy_nb, CASE WHEN l.k = r.k THEN 'both' "
    "WHEN l.k IN (SELECT k FROM moved) THEN 'renamed' WHEN l.k IS NOT NULL THEN 'left' "
    "WHEN r.k NOT IN (SELECT final_rowkey FROM moved) THEN 'right' END AS kind FROM l FULL JOIN r ON l.k = r.k) "
    "SELECT plcy_nb, count(*) FILTER (WHERE kind = 'both') AS both_keys, count(*) FILTER (WHERE kind = 'renamed') AS renamed_keys, "
    "count(*) FILTER (WHERE kind = 'left') AS left_only_keys, count(*) FILTER (WHERE kind = 'right') AS right_only_keys "
    "FROM found WHERE kind IS NOT NULL GROUP BY 1"
)


def numeric_tolerance_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left extract's premiums beside recalculated ones; small rounding differences match."""
    left, _ = extracts(spark, data_dir)
    recalculated = read_table(spark, data_dir, RECALCULATED_TABLE)
    return rules.tolerance_diff(left, recalculated, ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE, PREMIUM_COLUMNS, KEY, EXTRACT_JOIN)


def policy_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy: keys in both extracts, renamed, and in one extract only."""
    left, right = extracts(spark, data_dir)
    return followup.key_coverage(left, right, feed.renamed_key_resolution(spark, data_dir))


def _current_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [quality.latest_row_per_key(df, POLICY_COLUMNS, KEY) for df in extracts(spark, data_dir)]


def right_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changes that bring the right system in line with the left; return that table."""
    folder = shared_folder(spark, "right-sync-changes")
    followup.sync_changes(*_current_rows(spark, data_dir), POLICY_COLUMNS).write.parquet(folder)
    return spark.read.parquet(folder)


def break_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing cells that the right system's changes opened, resolved, dropped or left standing."""
    last = changes.last_change_per_key(feed.change_feed(spark, data_dir), POLICY_COLUMNS)
    return followup.break_movement(*_current_rows(spark, data_dir), last, POLICY_COLUMNS)


def run_nightly(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Compare the newest delivered rows of both systems and write what an analyst needs.

    Only files whose latest delivery didn't fail count. Under `output` go `quarantine` (lines that
    can't be read, with the reason), `missing_files` (listed files without delivered lines) and
    `differences`, a CSV folder that replaces the previous run's. Returns the differences.
    """
    lines = delivered_lines(spark, data_dir)
    latest = deliveries.latest_attempts(read_table(spark, data_dir, RUNS_TABLE)).select("file_name", "side", "status")
    latest.join(lines.select("file_name").distinct(), "file_name", "left_anti").write.mode("overwrite").parquet(f"{output}/missing_files")

    counted = lines.join(latest.where("lower(trim(status)) <> 'failed'").select("file_name"), "file_name", "left_semi")
    checked = deliveries.line_problems(counted)
    checked.where("reason is not null").write.mode("overwrite").parquet(f"{output}/quarantine")

    clean = counted.where("line_no = 1").unionByName(checked.where("reason is null").drop("reason"))
    rows = csv.parse_lines(clean, EXTRACT_COLUMNS)
    current = [quality.latest_row_per_key(rows.where(F.col("side") == side), POLICY_COLUMNS, KEY) for side in (LEFT, RIGHT)]
    found = cut_lineage(rules.current_row_differences(*current, column_kinds(spark, data_dir), KEY))
    csv.write_csv(found, f"{output}/differences")
    return found


def nightly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly run into a new shared folder."""
    return run_nightly(spark, data_dir, shared_folder(spark, "nightly"))
