"""Jobs that estimate with bounded memory or a sample, and the break-triage model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.columns import KEY, LEFT, POLICY_COLUMNS, RIGHT
from reconcile.operators import approx, quality, summaries, triage
from reconcile.plans.extracts import extracts, policy_extract_diff
from reconcile.session import cut_lineage
from reconcile.sources.tables import read_table

LABELS_TABLE = "review_labels"
SAMPLE_RATE = 0.01
HEAVY_SHARE = 0.01
# Labels whose id is divisible by this are held out from training for evaluation.
HOLDOUT_MODULUS = 5


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per extract."""
    left, right = extracts(spark, data_dir)
    return approx.approx_distinct_keys({LEFT: left, RIGHT: right}, KEY)


def approx_amount_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the total-premium difference between paired rows."""
    return approx.amount_delta_quantiles(policy_extract_diff(spark, data_dir), "all_cov_term_prem")


def sampled_column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatch rate per column estimated from a 1% sample of keys."""
    left, right = extracts(spark, data_dir)
    return approx.sampled_mismatch_rates(left, right, POLICY_COLUMNS, SAMPLE_RATE, key=KEY)


def hashed_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose paired rows differ, found by row fingerprints."""
    left, right = extracts(spark, data_dir)
    return approx.hashed_row_diff(left, right, POLICY_COLUMNS, KEY)


def approx_heavy_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies carrying at least 1% of all mismatched cells."""
    return approx.heavy_policies(policy_extract_diff(spark, data_dir), POLICY_COLUMNS, HEAVY_SHARE)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest verdict per reviewed cell among the labels that are not held out."""
    labels = read_table(spark, data_dir, LABELS_TABLE)
    return quality.latest_labels(labels).where(F.col("label_id") % HOLDOUT_MODULUS != 0)


def mismatch_triage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every differing cell scored as a genuine break or formatting noise.

    The model is fitted once and materialised: it holds at most one row per compared
    column and cause, and every scored cell reads it.
    """
    model = cut_lineage(triage.fit_break_model(training_labels(spark, data_dir)))
    cells = summaries.mismatched_cells_long(policy_extract_diff(spark, data_dir), POLICY_COLUMNS)
    return triage.score_cells(cells.drop("report_position"), model)
