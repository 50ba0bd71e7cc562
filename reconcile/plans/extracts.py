"""Jobs that compare the left and right policy extracts cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import KEY, NULL_TOKEN, POLICY_COLUMNS
from reconcile.operators import compare, prepare
from reconcile.plans import sqltext
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table

LEFT_TABLE = "policy_extract_left"
RIGHT_TABLE = "policy_extract_right"

# Column whose agreement `matched_rows` and `mismatched_rows` select on (bodily-injury limit).
FILTER_COLUMN = "bi_limit"
# Column whose split-and-append `union_reports` shows (property-damage limit).
UNION_COLUMN = "pd_limit"
# Column `column_report` reports on (total term premium).
REPORT_COLUMN = "all_cov_term_prem"
# Columns whose reports `combine_reports` joins (policy number and bodily-injury limit).
COMBINE_COLUMNS = ("plcy_nb", "bi_limit")
# Partition count the report is spread over before it is written.
OUTPUT_PARTITIONS = 1000
# Join hint for comparing the two extracts. They are of similar size and large, so the
# report is always a shuffled sort-merge join on the key; broadcasting a whole extract
# would copy it to every executor. Adaptive execution still splits skewed key partitions.
EXTRACT_JOIN = "merge"


_TEXT_COLUMNS = ["rowkey"] + POLICY_COLUMNS + ["src_system", "last_modified", "remarks"]
_RIGHT_ORDER = ["rowkey", "src_system", "last_modified"] + POLICY_COLUMNS[::-1] + ["remarks"]

# DuckDB statements of what the jobs below return, over views named after the tables.
POLICY_EXTRACT_DIFF_SQL = sqltext.diff_query(POLICY_COLUMNS)
TABLE_DIFF_SQL = sqltext.diff_query(POLICY_COLUMNS + ["src_system", "last_modified", "remarks"])
NULL_FILL_SQL = "SELECT " + ", ".join(f"coalesce({c}, 'NULL') AS {c}" for c in _TEXT_COLUMNS) + " FROM policy_extract_left"
PERSIST_INPUT_SQL = "SELECT " + ", ".join(f"coalesce({c}, 'NULL') AS {c}" for c in _RIGHT_ORDER) + " FROM policy_extract_right"
SELECT_COLUMNS_SQL = "SELECT rowkey, " + ", ".join(POLICY_COLUMNS) + " FROM policy_extract_right"
SUFFIX_COLUMNS_SQL = "SELECT rowkey, " + ", ".join(f"{c} AS {c}_x" for c in POLICY_COLUMNS) + " FROM policy_extract_left"
ALIGN_ON_KEY_SQL = sqltext.aligned_query(POLICY_COLUMNS)
MATCHED_ROWS_SQL = f"SELECT * FROM ({ALIGN_ON_KEY_SQL}) WHERE bi_limit_x = bi_limit_y"
MISMATCHED_ROWS_SQL = f"SELECT * FROM ({ALIGN_ON_KEY_SQL}) WHERE bi_limit_x <> bi_limit_y"
UNION_REPORTS_SQL = f"SELECT *, CAST(pd_limit_x = pd_limit_y AS INTEGER) AS pd_limit_matched FROM ({ALIGN_ON_KEY_SQL})"
COLUMN_REPORT_SQL = (
    "SELECT rowkey, all_cov_term_prem_x, all_cov_term_prem_y, "
    f"CAST(all_cov_term_prem_x = all_cov_term_prem_y AS INTEGER) AS all_cov_term_prem_matched FROM ({ALIGN_ON_KEY_SQL})"
)
COMBINE_REPORTS_SQL = (
    f"WITH a AS ({ALIGN_ON_KEY_SQL}), "
    "p AS (SELECT rowkey, plcy_nb_x, plcy_nb_y, CAST(plcy_nb_x = plcy_nb_y AS INTEGER) AS plcy_nb_matched FROM a), "
    "b AS (SELECT rowkey, bi_limit_x, bi_limit_y, CAST(bi_limit_x = bi_limit_y AS INTEGER) AS bi_limit_matched FROM a) "
    "SELECT p.rowkey, plcy_nb_x, plcy_nb_y, plcy_nb_matched, bi_limit_x, bi_limit_y, bi_limit_matched "
    "FROM p JOIN b ON p.rowkey = b.rowkey"
)


def extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LEFT_TABLE), read_table(spark, data_dir, RIGHT_TABLE)


def policy_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side report of the two extracts: per compared column left, right and a flag."""
    left, right = extracts(spark, data_dir)
    return compare.diff_tables(left, right, KEY, POLICY_COLUMNS, strategy=EXTRACT_JOIN)


def policy_extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned pairs (key, 25 left values, 25 right values), null-filled."""
    left, right = extracts(spark, data_dir)
    return compare.align(left, right, KEY, POLICY_COLUMNS, strategy=EXTRACT_JOIN)


def strict_key_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, failing at run time with the key's value when a key repeats on a side."""
    left, right = extracts(spark, data_dir)
    return compare.diff_tables(left, right, KEY, POLICY_COLUMNS, on_duplicate="error", strategy=EXTRACT_JOIN)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic diff: every non-key column of the left extract, right bound by name."""
    left, right = extracts(spark, data_dir)
    return compare.diff_tables(left, right, KEY, strategy=EXTRACT_JOIN)


def null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left extract with every null, key included, replaced by the text NULL."""
    left, _ = extracts(spark, data_dir)
    return prepare.fill_nulls(left, NULL_TOKEN)


def persist_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The null-filled right extract, filled once and stored while two tables are written from it.

    The tables are the filled rows, which are returned, and the number of rows of each key.
    """
    _, right = extracts(spark, data_dir)
    root = shared_folder(spark, "filled-extract")
    with prepare.persisted(prepare.fill_nulls(right, NULL_TOKEN)) as stored:
        stored.write.parquet(f"{root}/rows")
        stored.groupBy(KEY).count().write.parquet(f"{root}/keys")
    return spark.read.parquet(f"{root}/rows")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right extract narrowed to the key and the compared columns, in report order."""
    _, right = extracts(spark, data_dir)
    return prepare.select_columns(right, KEY, POLICY_COLUMNS)


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left extract's key and compared columns, the latter renamed with `_x`."""
    left, _ = extracts(spark, data_dir)
    return prepare.suffix_columns(left, KEY, "_x", POLICY_COLUMNS)


def align_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left and right rows paired on the filled key, with suffixed values."""
    return policy_extract_pairs(spark, data_dir)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned pairs whose bodily-injury limit agrees."""
    return compare.matched_rows(policy_extract_pairs(spark, data_dir), FILTER_COLUMN)


def mismatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned pairs whose bodily-injury limit differs."""
    return compare.mismatched_rows(policy_extract_pairs(spark, data_dir), FILTER_COLUMN)


def match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned pairs with a struct of left value, right value and flag per compared column."""
    return compare.with_match_flags(policy_extract_pairs(spark, data_dir), KEY, POLICY_COLUMNS)


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching and differing pairs for the property-damage limit, tagged 1 and 0, appended."""
    pairs = policy_extract_pairs(spark, data_dir)
    x, y = (F.col(UNION_COLUMN + s) for s in compare.SUFFIXES)
    # Every pair is in exactly one of the two sets, so one pass over one join gives both.
    return pairs.withColumn(UNION_COLUMN + compare.MATCHED, compare.equal_flag(x, y))


def column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total term premium's report: key, left value, right value and flag."""
    return compare.column_report(policy_extract_pairs(spark, data_dir), KEY, REPORT_COLUMN)


def combine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy-number and bodily-injury-limit reports joined on the key."""
    pairs = policy_extract_pairs(spark, data_dir)
    return compare.combine_reports([compare.column_report(pairs, KEY, c) for c in COMBINE_COLUMNS], KEY)


def repartition_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report spread round-robin over a fixed number of partitions before writing."""
    return policy_extract_diff(spark, data_dir).repartition(OUTPUT_PARTITIONS)
