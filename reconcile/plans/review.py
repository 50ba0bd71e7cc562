"""Jobs that tell analysts where to look, what still needs a review and which side is wrong."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from reconcile.columns import KEY, POLICY_COLUMNS
from reconcile.operators import clusters, quality, verdicts
from reconcile.plans import followup, hygiene, sqltext
from reconcile.plans.extracts import extracts
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table

# Columns by whose left values units are grouped: coverage count, limits and deductibles.
SEGMENT_COLUMNS = [c for c in POLICY_COLUMNS if c == "num_coverages_policy" or c.endswith(("_limit", "_ded"))]

_DIFFERS = " OR ".join(f"{sqltext.filled('l', c)} <> {sqltext.filled('r', c)}" for c in POLICY_COLUMNS)
_CURRENT = f"cur AS ({hygiene.LATEST_ROW_PER_KEY_SQL}), l AS (SELECT * FROM cur WHERE side = 'left'), r AS (SELECT * FROM cur WHERE side = 'right')"


def _segment(columns: tuple[str, ...]) -> str:
    names, values = ", ".join(f"'{c}'" for c in columns), ", ".join(columns)
    return f"SELECT [{names}] AS segment_columns, [{values}] AS segment_values, count(*) AS pairs, count(*) FILTER (WHERE d) AS differing_pairs FROM p GROUP BY {values}"


def _form(v: str) -> str:
    trimmed = f"regexp_replace({v}, '^[\\s\\x0B\\x{{00A0}}]+|[\\s\\x0B\\x{{00A0}}]+$', '', 'g')"
    return f"CASE WHEN upper({trimmed}) NOT IN ('', 'NULL') THEN {trimmed} END"


def _backs(column: str, x: str, y: str) -> str:
    ax, ay = (
        f"CASE WHEN length({v}) <= 15 AND regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST({v} AS DECIMAL(29,14)) END"
        for v in (x, y)
    )
    limit = f"greatest(abs({ax}), abs({ay})) * 0.001" if column in followup.RELATIVE_TOLERANCE else "0.50"
    return f"({x} IS NOT DISTINCT FROM {y} OR coalesce(abs({ax} - {ay}) <= {limit}, false))"


# DuckDB statements of what the jobs below return, over views named after the tables.
DIFFERENCE_RUNS_SQL = (
    "WITH l AS (SELECT DISTINCT coalesce(rowkey, 'NULL') AS k FROM policy_extract_left), "
    "r AS (SELECT DISTINCT coalesce(rowkey, 'NULL') AS k FROM policy_extract_right), "
    f"d AS (SELECT DISTINCT {sqltext.filled('l', 'rowkey')} AS k FROM {sqltext.shared_key_join()} WHERE {_DIFFERS}), "
    "s AS (SELECT coalesce(l.k, r.k) AS k, r.k IS NULL AS left_only, l.k IS NULL AS right_only, "
    "l.k IS NULL OR r.k IS NULL OR l.k IN (SELECT k FROM d) AS differs FROM l FULL JOIN r ON l.k = r.k), "
    "n AS (SELECT *, row_number() OVER (ORDER BY k) - row_number() OVER (PARTITION BY differs ORDER BY k) AS run FROM s) "
    "SELECT min(k) AS first_rowkey, max(k) AS last_rowkey, count(*) AS key_count, count(*) FILTER (WHERE left_only) AS left_only_keys, "
    "count(*) FILTER (WHERE right_only) AS right_only_keys FROM n WHERE differs GROUP BY run"
)
DIFFERENCE_HOTSPOTS_SQL = (
    f"WITH p AS MATERIALIZED (SELECT {', '.join(f'{sqltext.filled("l", c)} AS {c}' for c in SEGMENT_COLUMNS)}, {_DIFFERS} AS d FROM {sqltext.shared_key_join()}), "
    "t AS (SELECT count(*) AS n, count(*) FILTER (WHERE d) AS dn FROM p), g AS ("
    + " UNION ALL ".join(_segment(c) for size in (1, 2) for c in combinations(SEGMENT_COLUMNS, size))
    + ") SELECT g.*, (differing_pairs / pairs) / nullif(dn / n, 0) AS lift FROM g, t WHERE pairs * 100 >= n"
)
REVIEW_WORKLIST_SQL = (
    f"WITH {_CURRENT}, cells AS ("
    + " UNION ALL ".join(
        f"SELECT l.rowkey, '{c}' AS column_name, {sqltext.filled('l', c)} AS left_value, {sqltext.filled('r', c)} AS right_value FROM l JOIN r ON l.rowkey = r.rowkey"
        for c in POLICY_COLUMNS
    )
    + "), v AS (SELECT *, coalesce(left_value, 'NULL') AS lv, coalesce(right_value, 'NULL') AS rv FROM review_labels), "
    "holds AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rowkey, column_name, lv, rv ORDER BY reviewed_at DESC, label_id DESC) = 1) "
    "SELECT c.rowkey, c.column_name, c.left_value, c.right_value, CASE WHEN h.is_break = 1 THEN 'break' WHEN h.label_id IS NOT NULL THEN 'accepted' "
    "WHEN (c.rowkey, c.column_name) IN (SELECT (rowkey, column_name) FROM v) THEN 'changed' ELSE 'new' END AS status, h.label_id "
    "FROM cells c LEFT JOIN holds h ON h.rowkey = c.rowkey AND h.column_name = c.column_name AND h.lv = c.left_value AND h.rv = c.right_value "
    "WHERE c.left_value <> c.right_value"
)
PREMIUM_ARBITRATION_SQL = f"WITH {_CURRENT}, cells AS (" + " UNION ALL ".join(
    f"SELECT rowkey, '{c}' AS column_name, left_value, right_value, count(has) > 0 AS known, "
    f"coalesce(bool_or(has AND {_backs(c, 'x', 'z')}), false) AS lb, coalesce(bool_or(has AND {_backs(c, 'y', 'z')}), false) AS rb "
    f"FROM (SELECT l.rowkey, l.{c} AS left_value, r.{c} AS right_value, {_form('l.' + c)} AS x, {_form('r.' + c)} AS y, {_form('t.' + c)} AS z, "
    "CASE WHEN t.rowkey IS NOT NULL THEN true END AS has FROM l JOIN r ON l.rowkey = r.rowkey LEFT JOIN premium_recalc t ON t.rowkey = l.rowkey) "
    f"WHERE NOT {_backs(c, 'x', 'y')} GROUP BY ALL"
    for c in followup.PREMIUM_COLUMNS
) + (
    ") SELECT rowkey, column_name, left_value, right_value, CASE WHEN NOT known THEN 'no_recalc' WHEN lb AND rb THEN 'both_backed' "
    "WHEN lb THEN 'right_wrong' WHEN rb THEN 'left_wrong' ELSE 'neither_backed' END AS verdict FROM cells"
)


def difference_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of neighbouring keys that all differ or lack a partner."""
    return clusters.difference_runs(*extracts(spark, data_dir), POLICY_COLUMNS, KEY)


def difference_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often pairs differ among units with certain limits, deductibles or coverage counts."""
    return clusters.difference_hotspots(*extracts(spark, data_dir), POLICY_COLUMNS, SEGMENT_COLUMNS, key=KEY)


def write_worklist(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Judge every differing cell by earlier verdicts and write those that need a review.

    Under `output` go `cells`, all differing cells with their status, and `worklist`, those that are new
    or changed since their last verdict. Returns `cells`.
    """
    current = [quality.latest_row_per_key(df, POLICY_COLUMNS, KEY) for df in extracts(spark, data_dir)]
    labels = read_table(spark, data_dir, hygiene.LABELS_TABLE)
    verdicts.review_status(*current, labels, POLICY_COLUMNS, KEY).write.mode("overwrite").parquet(f"{output}/cells")
    cells = spark.read.parquet(f"{output}/cells")
    cells.where(cells.status.isin(verdicts.NEW, verdicts.CHANGED)).write.mode("overwrite").parquet(f"{output}/worklist")
    return cells


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly worklist, written to a new shared folder."""
    return write_worklist(spark, data_dir, shared_folder(spark, "worklist"))


def premium_arbitration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the two systems disagree on a premium, which one the recalculated premiums contradict."""
    current = [quality.latest_row_per_key(df, POLICY_COLUMNS, KEY) for df in extracts(spark, data_dir)]
    recalculated = read_table(spark, data_dir, followup.RECALCULATED_TABLE)
    return verdicts.arbitrate(
        *current, recalculated, followup.ABSOLUTE_TOLERANCE, followup.RELATIVE_TOLERANCE, followup.PREMIUM_COLUMNS, KEY
    )
