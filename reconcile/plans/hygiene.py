"""Jobs that clean or check one extract before it is compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import KEY, LEFT, POLICY_COLUMNS, RIGHT
from reconcile.operators import quality
from reconcile.plans.config import column_kinds
from reconcile.plans.extracts import extracts
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table

NUMERIC_KINDS = ("amount", "count")

_WS = "[\\s\\x{00A0}]"


def _trim(v: str) -> str:
    return f"regexp_replace({v}, '^{_WS}+|{_WS}+$', '', 'g')"


def _plain(v: str) -> str:
    return f"regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in POLICY_COLUMNS)
_TS = (
    "CASE WHEN regexp_full_match(last_modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(replace(last_modified, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)
# Compared columns whose kind is amount or count in the column configuration.
_NUMERIC = [c for c in POLICY_COLUMNS if c.endswith("_prem") or c.endswith("_ded") or c == "num_coverages_policy"]

# DuckDB statements of what the jobs below return, over views named after the tables.
LATEST_ROW_PER_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{side}' AS side, rowkey, {', '.join(POLICY_COLUMNS)}, last_modified FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY {_TS} DESC NULLS LAST, {_ORDER}, last_modified DESC NULLS LAST) AS rn "
    f"FROM policy_extract_{side} WHERE rowkey IS NOT NULL) WHERE rn = 1"
    for side in ("left", "right")
)
EXACT_DUPLICATE_REMOVAL_SQL = "SELECT *, count(*) AS copies FROM policy_extract_left GROUP BY ALL"
EXTRACT_VALIDATION_SQL = "\nUNION ALL ".join(
    f"SELECT side, rowkey, plcy_nb, reasons FROM (SELECT '{side}' AS side, rowkey, plcy_nb, list_sort(list_filter(["
    f"CASE WHEN missing THEN 'missing_key' END, CASE WHEN NOT missing AND count(*) OVER (PARTITION BY CASE WHEN NOT missing THEN rowkey END) > 1 THEN 'repeated_key' END, "
    f"CASE WHEN {' OR '.join(f'({c} IS NOT NULL AND NOT {_plain(c)})' for c in _NUMERIC)} THEN 'bad_amount' END"
    f"], lambda r: r IS NOT NULL)) AS reasons FROM (SELECT *, rowkey IS NULL OR upper({_trim('rowkey')}) IN ('', 'NULL') AS missing "
    f"FROM policy_extract_{side})) WHERE len(reasons) > 0"
    for side in ("left", "right")
)
POLICY_PREMIUM_TOTALS_DIFF_SQL = (
    "WITH t AS (SELECT 'l' AS s, plcy_nb, all_cov_term_prem AS v FROM policy_extract_left "
    "UNION ALL SELECT 'r', plcy_nb, all_cov_term_prem FROM policy_extract_right), "
    f"a AS (SELECT s, plcy_nb, count(*) AS n, sum(CASE WHEN {_plain('v')} THEN CAST(v AS DECIMAL(38,10)) END) AS total "
    "FROM t WHERE plcy_nb IS NOT NULL GROUP BY 1, 2) "
    "SELECT coalesce(l.plcy_nb, r.plcy_nb) AS plcy_nb, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows, "
    "CAST(l.total AS DECIMAL(38,2)) AS left_total, CAST(r.total AS DECIMAL(38,2)) AS right_total, "
    "CAST(r.total - l.total AS DECIMAL(38,2)) AS delta "
    "FROM (SELECT * FROM a WHERE s = 'l') l FULL OUTER JOIN (SELECT * FROM a WHERE s = 'r') r ON l.plcy_nb = r.plcy_nb"
)
LABEL_CONFLICTS_SQL = (
    "SELECT rowkey, column_name, count(*) AS reviews, CAST(sum(is_break) AS BIGINT) AS breaks, "
    "CAST(arg_max(is_break, (reviewed_at, label_id)) AS INTEGER) AS latest_is_break "
    "FROM review_labels GROUP BY 1, 2 HAVING min(is_break) = 0 AND max(is_break) = 1"
)
LABELS_TABLE = "review_labels"


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and non-null key, the most recently modified row."""
    left, right = extracts(spark, data_dir)
    parts = [
        quality.latest_row_per_key(df, POLICY_COLUMNS, KEY).select(F.lit(side).alias("side"), "*")
        for side, df in ((LEFT, left), (RIGHT, right))
    ]
    return parts[0].unionByName(parts[1])


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the left extract with their number of copies."""
    left, _ = extracts(spark, data_dir)
    return quality.exact_duplicate_removal(left)


def checked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts, every row with its side and the sorted array of its problems."""
    left, right = extracts(spark, data_dir)
    amounts = [c for c, kind in column_kinds(spark, data_dir).items() if kind in NUMERIC_KINDS]
    parts = [
        quality.validate_extract(df, amounts, KEY).select(F.lit(side).alias("side"), "*")
        for side, df in ((LEFT, left), (RIGHT, right.select(*left.columns)))
    ]
    return parts[0].unionByName(parts[1])


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and the quarantined rows of both extracts; return the quarantine with its reasons."""
    root = shared_folder(spark, "extract-validation")
    write_validated(spark, data_dir, f"{root}/validated", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("side", KEY, "plcy_nb", "reasons")


def write_validated(spark: SparkSession, data_dir: str, validated_path: str, quarantine_path: str) -> None:
    """Write clean rows to the validated table and the rest, with reasons, to quarantine."""
    clean, quarantined = quality.split_validated(checked_extracts(spark, data_dir))
    clean.write.mode("overwrite").partitionBy("side").parquet(validated_path)
    quarantined.write.mode("overwrite").partitionBy("side").parquet(quarantine_path)


def policy_premium_totals_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total term premium per policy in each extract, and the difference."""
    left, right = extracts(spark, data_dir)
    return quality.premium_totals_diff(left, right, "all_cov_term_prem", "plcy_nb")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells analysts reviewed more than once with opposite verdicts."""
    return quality.label_conflicts(read_table(spark, data_dir, LABELS_TABLE))
