"""Jobs that explain a comparison: one-sided keys, summaries, causes, patterns and examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import KEY, LEFT, POLICY_COLUMNS, RIGHT
from reconcile.operators import compare, profile, rules, summaries
from reconcile.operators.prepare import qcol
from reconcile.plans.config import column_info, column_kinds
from reconcile.plans import sqltext
from reconcile.plans.extracts import (
    EXTRACT_JOIN,
    POLICY_EXTRACT_DIFF_SQL,
    extracts,
    policy_extract_diff,
    policy_extract_pairs,
)

_REPORT = f"WITH report AS ({POLICY_EXTRACT_DIFF_SQL}) "
_CELLS = _REPORT + f", cells AS ({sqltext.cells_query(POLICY_COLUMNS, 'report')}) "
_KEYS = (
    "WITH lk AS (SELECT coalesce(rowkey, 'NULL') AS rowkey, count(*) AS n FROM policy_extract_left GROUP BY 1), "
    "rk AS (SELECT coalesce(rowkey, 'NULL') AS rowkey, count(*) AS n FROM policy_extract_right GROUP BY 1) "
)

# DuckDB statements of what the jobs below return, over views named after the tables.
ONE_SIDED_KEYS_SQL = _KEYS + (
    "SELECT rowkey, 'left' AS side, n AS row_count FROM lk WHERE rowkey NOT IN (SELECT rowkey FROM rk) "
    "UNION ALL SELECT rowkey, 'right', n FROM rk WHERE rowkey NOT IN (SELECT rowkey FROM lk)"
)
REJOINED_COLUMN_REPORTS_SQL = (
    _KEYS
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT coalesce(l.rowkey, 'NULL') AS rowkey, '{c}' AS column_name, coalesce(l.{c}, 'NULL') AS x, coalesce(r.{c}, 'NULL') AS y "
        "FROM policy_extract_left l JOIN policy_extract_right r ON coalesce(l.rowkey, 'NULL') = coalesce(r.rowkey, 'NULL')"
        for c in POLICY_COLUMNS
    )
    + f") SELECT c.*, CAST(x = y AS INTEGER) AS matched, count(*) AS row_count, (any_value(lk.n)::DOUBLE * any_value(rk.n)) ** {len(POLICY_COLUMNS)} AS joined_rows "
    "FROM cells c JOIN lk USING (rowkey) JOIN rk USING (rowkey) GROUP BY ALL"
)
FULL_OUTER_DIFF_SQL = (
    f"SELECT 'both' AS presence, * FROM ({POLICY_EXTRACT_DIFF_SQL}) UNION ALL "
    + "SELECT 'left_only', coalesce(l.rowkey, 'NULL'), "
    + ", ".join(f"{{'x': coalesce(l.{c}, 'NULL'), 'y': CAST(NULL AS VARCHAR), 'matched': 0}}" for c in POLICY_COLUMNS)
    + " FROM policy_extract_left l WHERE coalesce(l.rowkey, 'NULL') NOT IN (SELECT coalesce(rowkey, 'NULL') FROM policy_extract_right) "
    + "UNION ALL SELECT 'right_only', coalesce(r.rowkey, 'NULL'), "
    + ", ".join(f"{{'x': CAST(NULL AS VARCHAR), 'y': coalesce(r.{c}, 'NULL'), 'matched': 0}}" for c in POLICY_COLUMNS)
    + " FROM policy_extract_right r WHERE coalesce(r.rowkey, 'NULL') NOT IN (SELECT coalesce(rowkey, 'NULL') FROM policy_extract_left)"
)
COLUMN_MATCH_SUMMARY_SQL = _CELLS + (
    "SELECT column_name, report_position, count(*) AS pairs, CAST(sum(matched) AS BIGINT) AS matched, "
    "CAST(count(*) - sum(matched) AS BIGINT) AS mismatched, sum(matched) / count(*) AS match_rate "
    "FROM cells GROUP BY column_name, report_position"
)
MISMATCHED_CELLS_LONG_SQL = _CELLS + (
    "SELECT rowkey, column_name, report_position, left_value, right_value FROM cells WHERE matched = 0"
)
MISMATCHED_ROWS_REPORT_SQL = _REPORT + f"SELECT * FROM report WHERE ({sqltext.mismatch_count_expr(POLICY_COLUMNS)}) > 0"
ROW_MISMATCH_COUNTS_SQL = _REPORT + (
    f"SELECT rowkey, {sqltext.mismatch_count_expr(POLICY_COLUMNS)} AS mismatched_columns, "
    f"{sqltext.mismatch_names_expr(POLICY_COLUMNS)} AS mismatched_names FROM report"
)
POLICY_MISMATCH_ROLLUP_SQL = _REPORT + (
    f"SELECT plcy_nb.x AS plcy_nb, count(*) AS pairs, "
    f"CAST(sum(CAST(({sqltext.mismatch_count_expr(POLICY_COLUMNS)}) > 0 AS INTEGER)) AS BIGINT) AS pairs_with_mismatch, "
    f"CAST(sum({sqltext.mismatch_count_expr(POLICY_COLUMNS)}) AS BIGINT) AS mismatched_cells FROM report GROUP BY 1"
)
TOP_MISMATCH_POLICIES_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY mismatched_cells DESC, plcy_nb) AS INTEGER) AS rank_no, * "
    f"FROM ({POLICY_MISMATCH_ROLLUP_SQL}) ORDER BY mismatched_cells DESC, plcy_nb LIMIT 10"
)
COLUMN_GROUP_SUMMARY_SQL = _CELLS + (
    ", per_col AS (SELECT column_name, count(*) AS pairs, count(*) - sum(matched) AS bad FROM cells GROUP BY 1) "
    "SELECT g.col_group, CAST(count(*) AS INTEGER) AS column_count, CAST(coalesce(sum(p.pairs), 0) AS BIGINT) AS cells, "
    "CAST(coalesce(sum(p.bad), 0) AS BIGINT) AS mismatched_cells, "
    "CASE WHEN coalesce(sum(p.pairs), 0) > 0 THEN sum(p.bad) / sum(p.pairs) END AS mismatch_rate "
    "FROM compare_columns g LEFT JOIN per_col p ON g.column_name = p.column_name GROUP BY g.col_group"
)
MISMATCH_PATTERN_COUNTS_SQL = _REPORT + (
    f", pat AS (SELECT {sqltext.mismatch_names_expr(POLICY_COLUMNS)} AS mismatch_pattern FROM report) "
    "SELECT mismatch_pattern, CAST(len(mismatch_pattern) AS INTEGER) AS mismatched_columns, count(*) AS pairs "
    "FROM pat GROUP BY mismatch_pattern"
)
TOP_VALUE_TRANSITIONS_SQL = _CELLS + (
    ", t AS (SELECT column_name, left_value, right_value, count(*) AS cells FROM cells WHERE matched = 0 GROUP BY 1, 2, 3), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cells DESC, left_value, "
    "right_value) AS INTEGER) AS rank_no FROM t) "
    "SELECT column_name, rank_no, left_value, right_value, cells FROM r WHERE rank_no <= 5"
)
MISMATCH_EXAMPLES_SQL = _CELLS + (
    ", k AS (SELECT DISTINCT column_name, rowkey FROM cells WHERE matched = 0), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rowkey) AS INTEGER) AS rank_no FROM k) "
    "SELECT column_name, rank_no, rowkey FROM r WHERE rank_no <= 5"
)
ROW_COUNT_RECONCILIATION_SQL = _KEYS + (
    "SELECT (SELECT count(*) FROM policy_extract_left) AS left_rows, (SELECT count(*) FROM policy_extract_right) AS right_rows, "
    "(SELECT count(*) FROM lk) AS left_keys, (SELECT count(*) FROM rk) AS right_keys, "
    "(SELECT count(*) FROM lk JOIN rk USING (rowkey)) AS shared_keys, "
    "(SELECT count(*) FROM lk ANTI JOIN rk USING (rowkey)) AS left_only_keys, "
    "(SELECT count(*) FROM rk ANTI JOIN lk USING (rowkey)) AS right_only_keys, "
    "(SELECT CAST(coalesce(sum(lk.n * rk.n), 0) AS BIGINT) FROM lk JOIN rk USING (rowkey)) AS report_rows, "
    "(SELECT count(*) FROM lk WHERE n > 1) AS left_repeated_keys, (SELECT count(*) FROM rk WHERE n > 1) AS right_repeated_keys"
)
DUPLICATE_KEY_REPORT_SQL = (
    "WITH l AS (SELECT coalesce(rowkey, 'NULL') AS k, count(*) AS n FROM policy_extract_left GROUP BY 1), "
    "r AS (SELECT coalesce(rowkey, 'NULL') AS k, count(*) AS n FROM policy_extract_right GROUP BY 1), "
    "ld AS (SELECT coalesce(rowkey, 'NULL') AS k, count(*) AS d FROM (SELECT DISTINCT * FROM policy_extract_left) GROUP BY 1), "
    "rd AS (SELECT coalesce(rowkey, 'NULL') AS k, count(*) AS d FROM (SELECT DISTINCT * FROM policy_extract_right) GROUP BY 1) "
    "SELECT coalesce(l.k, r.k) AS rowkey, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows, "
    "coalesce(l.n, 0) * coalesce(r.n, 0) AS pairs, coalesce(ld.d, 0) AS left_distinct_rows, coalesce(rd.d, 0) AS right_distinct_rows "
    "FROM l FULL OUTER JOIN r ON l.k = r.k LEFT JOIN ld ON ld.k = l.k LEFT JOIN rd ON rd.k = r.k "
    "WHERE coalesce(l.n, 0) > 1 OR coalesce(r.n, 0) > 1"
)
NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{side}' AS side, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^[\\s\\x{{00A0}}]*$')) AS blanks, "
    f"count(*) FILTER (WHERE {c} = 'NULL') AS null_text, "
    f"count(*) FILTER (WHERE upper(regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')) = 'NULL' AND {c} <> 'NULL') "
    f"AS other_null_spellings FROM policy_extract_{side}"
    for side in ("left", "right")
    for c in ["rowkey"] + POLICY_COLUMNS
)

TOP_POLICIES = 10
TOP_TRANSITIONS = 5
EXAMPLES_PER_COLUMN = 5


def one_sided_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled keys found in only one extract, which the inner-join report drops."""
    left, right = extracts(spark, data_dir)
    return profile.one_sided_keys(left, right, KEY)


def full_outer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report plus one-sided rows, marked both, left_only or right_only."""
    left, right = extracts(spark, data_dir)
    return compare.full_outer_diff(left, right, KEY, POLICY_COLUMNS, strategy=EXTRACT_JOIN)


def column_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column: pairs, matched, mismatched and the match rate."""
    return summaries.column_match_summary(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def mismatched_cells_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every differing cell as one row."""
    return summaries.mismatched_cells_long(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def mismatched_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report restricted to pairs with at least one differing column."""
    return summaries.mismatched_rows_report(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def mismatch_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing cells per column and likely cause."""
    return summaries.mismatch_cause_breakdown(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def rule_based_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with flags that forgive formatting according to each column's kind."""
    left, right = extracts(spark, data_dir)
    return rules.rule_based_diff(left, right, column_kinds(spark, data_dir), KEY, strategy=EXTRACT_JOIN)


def row_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: how many and which columns differ."""
    return summaries.row_mismatch_counts(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def policy_mismatch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch totals per left policy number."""
    return summaries.policy_mismatch_rollup(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def top_mismatch_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policies with the most mismatched cells."""
    return summaries.top_mismatch_policies(policy_mismatch_rollup(spark, data_dir), TOP_POLICIES)


def column_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch rate per column group (policy, premium, limit, deductible)."""
    return summaries.column_group_summary(policy_extract_diff(spark, data_dir), POLICY_COLUMNS, column_info(spark, data_dir))


def mismatch_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each combination of differing columns occurs."""
    return summaries.mismatch_pattern_counts(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)


def top_value_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, the most frequent changes from a left value to a right value."""
    return summaries.top_value_transitions(policy_extract_diff(spark, data_dir), POLICY_COLUMNS, TOP_TRANSITIONS)


def mismatch_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, a few example keys where the extracts differ."""
    return summaries.mismatch_examples(policy_extract_diff(spark, data_dir), POLICY_COLUMNS, EXAMPLES_PER_COLUMN)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and column: nulls, blanks and spellings of a missing value."""
    left, right = extracts(spark, data_dir)
    return profile.null_profile({LEFT: left, RIGHT: right}, [KEY] + POLICY_COLUMNS)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of row and key counts for both extracts and the report."""
    left, right = extracts(spark, data_dir)
    return profile.row_count_reconciliation(left, right, KEY)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated on either side, with the pairs they cause."""
    left, right = extracts(spark, data_dir)
    return profile.duplicate_key_report(left, right, KEY)


def rejoined_column_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-column reports joined back on the key, in factorised form.

    Joining the 25 column reports on the key gives, for a key with m left and n right rows,
    every combination of one row from each report: (m·n)^25 rows. That product is stored
    as its factors: one row per key, column and distinct (x, y, matched) with its count
    `row_count` in that column's report, plus `joined_rows`, the key's row count in the joined
    output. `combine_reports` expands factors into rows where that is affordable.
    """
    left, right = extracts(spark, data_dir)
    return compare.rejoin_factors(left, right, KEY, POLICY_COLUMNS)
