"""Jobs over the right system's change feed and key renames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reconcile.columns import KEY, POLICY_COLUMNS
from reconcile.operators import changes, matching, renames
from reconcile.plans.extracts import extracts
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table

CHANGES_TABLE = "policy_changes"
RENAMES_TABLE = "key_renames"
# Moment `asof_right_state` reconstructs the right system at.
AS_OF = dt.datetime(2026, 5, 15, 0, 0, 0)
# Equal compared columns an orphan pair needs to count as the same unit.
ORPHAN_MIN_EQUAL = 20

_COLS = ", ".join(POLICY_COLUMNS)
_DISTINCT = "(SELECT DISTINCT * FROM policy_changes)"
_LATE = "loaded_at > changed_at + INTERVAL 24 HOUR"


def _merged_sql(condition: str) -> str:
    last = (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY changed_at DESC, change_id DESC) AS rn "
        f"FROM {_DISTINCT} WHERE {condition}) WHERE rn = 1"
    )
    return (
        f"WITH last AS ({last}) "
        f"SELECT rowkey, {_COLS} FROM policy_extract_right WHERE rowkey IS NULL OR rowkey NOT IN (SELECT rowkey FROM last) "
        f"UNION ALL SELECT rowkey, {_COLS} FROM last WHERE upper(op) <> 'D'"
    )


_RESOLVED = (
    "WITH RECURSIVE edges AS (SELECT old_rowkey AS o, arg_max(new_rowkey, (renamed_at, new_rowkey)) AS n "
    "FROM key_renames GROUP BY 1), "
    "walk(start, cur, hops, path) AS (SELECT o, n, 1, [o] FROM edges UNION ALL "
    "SELECT w.start, e.n, w.hops + 1, list_append(w.path, w.cur) FROM walk w JOIN edges e ON e.o = w.cur "
    "WHERE NOT list_contains(w.path, w.cur)), "
    "ends AS (SELECT start, cur, hops FROM walk WHERE cur NOT IN (SELECT o FROM edges)) "
    "SELECT e.o AS old_rowkey, ends.cur AS final_rowkey, CAST(ends.hops AS INTEGER) AS hops "
    "FROM edges e LEFT JOIN ends ON ends.start = e.o"
)

# DuckDB statements of what the jobs below return, over views named after the tables.
CHANGE_FEED_DEDUP_SQL = f"SELECT * REPLACE (upper(op) AS op) FROM {_DISTINCT}"
LATE_CHANGE_REPORT_SQL = (
    "SELECT change_id, rowkey, upper(op) AS op, changed_at, loaded_at, "
    f"date_diff('microsecond', changed_at, loaded_at) / 3600000000.0 AS delay_hours FROM {_DISTINCT} WHERE {_LATE}"
)
CHANGES_DAILY_COUNTS_SQL = (
    "SELECT CAST(changed_at AS DATE) AS change_date, upper(op) AS op, count(*) AS changes, "
    f"count(DISTINCT rowkey) AS distinct_keys, count(*) FILTER (WHERE {_LATE}) AS late_changes FROM {_DISTINCT} GROUP BY 1, 2"
)
MERGE_POLICY_CHANGES_SQL = _merged_sql("TRUE")
ASOF_RIGHT_STATE_SQL = _merged_sql("changed_at <= TIMESTAMP '2026-05-15 00:00:00'")
RIGHT_ROW_HISTORY_SQL = (
    "SELECT rowkey, change_id, upper(op) AS op, changed_at AS valid_from, "
    "lead(changed_at) OVER w AS valid_to, lead(change_id) OVER w IS NULL AS is_current, "
    f"{_COLS} FROM {_DISTINCT} WINDOW w AS (PARTITION BY rowkey ORDER BY changed_at, change_id)"
)
RENAMED_KEY_RESOLUTION_SQL = _RESOLVED
TRIMMED_KEY_DIFF_SQL = (
    "WITH l AS (SELECT * REPLACE (nullif(regexp_replace(rowkey, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'), '') AS rowkey) "
    "FROM policy_extract_left), "
    "r AS (SELECT * REPLACE (nullif(regexp_replace(rowkey, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'), '') AS rowkey) "
    "FROM policy_extract_right) "
    "SELECT coalesce(l.rowkey, 'NULL') AS rowkey, "
    + ", ".join(
        f"{{'x': coalesce(l.{c}, 'NULL'), 'y': coalesce(r.{c}, 'NULL'), 'matched': CAST(coalesce(l.{c}, 'NULL') = coalesce(r.{c}, 'NULL') AS INTEGER)}} AS {c}"
        for c in POLICY_COLUMNS
    )
    + " FROM l JOIN r ON coalesce(l.rowkey, 'NULL') = coalesce(r.rowkey, 'NULL')"
)
RENAME_AWARE_DIFF_SQL = (
    f"WITH res AS ({_RESOLVED.replace('WITH RECURSIVE ', 'SELECT * FROM (WITH RECURSIVE ', 1)})), "
    "l AS (SELECT coalesce(p.rowkey, 'NULL') AS left_rowkey, coalesce(res.final_rowkey, p.rowkey) AS rowkey, "
    f"{', '.join('p.' + c for c in POLICY_COLUMNS)} FROM policy_extract_left p LEFT JOIN res ON res.old_rowkey = p.rowkey) "
    "SELECT l.left_rowkey, coalesce(l.rowkey, 'NULL') AS rowkey, "
    + ", ".join(
        f"{{'x': coalesce(l.{c}, 'NULL'), 'y': coalesce(r.{c}, 'NULL'), 'matched': CAST(coalesce(l.{c}, 'NULL') = coalesce(r.{c}, 'NULL') AS INTEGER)}} AS {c}"
        for c in POLICY_COLUMNS
    )
    + " FROM l JOIN policy_extract_right r ON coalesce(l.rowkey, 'NULL') = coalesce(r.rowkey, 'NULL')"
)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANGES_TABLE)


def change_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with each change once and op upper-cased."""
    return changes.dedup_changes(change_feed(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than a day after they happened."""
    return changes.late_changes(change_feed(spark, data_dir))


def changes_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per day and operation, distinct keys touched and late arrivals."""
    return changes.daily_counts(change_feed(spark, data_dir))


def merge_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right extract with the change feed upserted: the right system's current rows."""
    _, right = extracts(spark, data_dir)
    return changes.merge_changes(right, change_feed(spark, data_dir), POLICY_COLUMNS)


def write_table_version(df: DataFrame, table_path: str, version: int) -> str:
    """Write `df` as version `version` of a table folder and return that version's path.

    Writing a version overwrites only that version's folder, so rerunning a job with the
    same input rewrites the same version with the same rows.
    """
    path = f"{table_path.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    return path


def publish_merged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the right table with its change feed applied as a new version, and return that version."""
    return spark.read.parquet(write_table_version(merge_policy_changes(spark, data_dir), shared_folder(spark, "right-table"), 1))


def right_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validity interval per change of each right-side key."""
    return changes.row_history(change_feed(spark, data_dir), POLICY_COLUMNS)


def asof_right_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right system's rows as they stood at `AS_OF`."""
    _, right = extracts(spark, data_dir)
    return changes.merge_changes(right, change_feed(spark, data_dir), POLICY_COLUMNS, as_of=AS_OF)


def renamed_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each old key's final key after following rename chains."""
    return renames.resolve_renames(read_table(spark, data_dir, RENAMES_TABLE))


def rename_aware_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after mapping left keys through resolved renames."""
    left, right = extracts(spark, data_dir)
    resolution = renamed_key_resolution(spark, data_dir)
    return renames.rename_aware_diff(left, right, resolution, POLICY_COLUMNS, KEY)


def trimmed_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report pairing keys that differ only by surrounding white space."""
    left, right = extracts(spark, data_dir)
    return renames.trimmed_key_diff(left, right, POLICY_COLUMNS, KEY)


def orphan_row_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan left rows paired with their most similar right orphan in the same policy."""
    left, right = extracts(spark, data_dir)
    return matching.best_partner(left, right, POLICY_COLUMNS, "plcy_nb", ORPHAN_MIN_EQUAL, KEY)
