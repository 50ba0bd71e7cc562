"""Checks and clean-ups of one extract: current row per key, repeated rows, row validation,
premium totals per policy and conflicting analyst labels.

Per-key choices use `max` over a struct of the ordering fields followed by the payload,
an aggregate Spark pre-combines in every task, so a key holding a third of all rows is
reduced to one row per task before the shuffle instead of being sorted in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.functions.text import cents_and_rest, is_plain_decimal, rounded_to_cents, strip_ws, timestamp_sort_key
from reconcile.operators.prepare import qcol, resolve_name
from reconcile.session import stored

# Reasons a row is quarantined by `validate_extract`.
MISSING_KEY, REPEATED_KEY, BAD_AMOUNT = "missing_key", "repeated_key", "bad_amount"


def latest_row_per_key(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "rowkey",
    modified_column: str = "last_modified",
) -> DataFrame:
    """One row per non-null key: the most recently modified one.

    `modified_column` is text read as `yyyy-MM-dd HH:mm:ss` (with `T` or a space); unreadable
    or null text counts as earliest. Ties go to the row whose compared values, in order,
    are greatest as binary text (null lowest). Output: key, `columns`, `modified_column`.
    """
    k = qcol(resolve_name(df, key))
    order = F.struct(
        timestamp_sort_key(qcol(resolve_name(df, modified_column))).alias("__ts"),
        *[qcol(resolve_name(df, c)).alias(c) for c in columns],
        qcol(resolve_name(df, modified_column)).alias(modified_column),
    )
    best = df.where(k.isNotNull()).groupBy(k.alias(key)).agg(F.max(order).alias("__best"))
    return best.select(key, *[F.col("__best").getField(c).alias(c) for c in columns], F.col("__best").getField(modified_column).alias(modified_column))


def exact_duplicate_removal(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """One row per distinct full row (null equals null) with its number of copies."""
    cols = [qcol(c) for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_column))


def missing_key(c) -> object:
    """True when a key is null, empty after trimming, or spells NULL in any case."""
    t = F.upper(strip_ws(c))
    return c.isNull() | (t == F.lit("")) | (t == F.lit("NULL"))


def validate_extract(
    df: DataFrame,
    amount_columns: Sequence[str],
    key: str = "rowkey",
) -> DataFrame:
    """Attach `reasons`, the sorted array of problems of each row (empty when clean).

    `missing_key`: the key is null, blank or spells NULL. `repeated_key`: another row has the
    same non-missing key. `bad_amount`: a column of `amount_columns` holds a non-null value
    that is not a plain decimal numeral. Repeated keys come from a partially aggregated
    count per key. It is stored first, so that adaptive execution can split a hot key in the
    join that follows.
    """
    k = qcol(resolve_name(df, key))
    repeated = stored(
        df.where(~missing_key(k))
        .groupBy(k.alias("__key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > 1)
        .select("__key", F.lit(True).alias("__repeated"))
    )
    flagged = df.join(repeated, k == F.col("__key"), "left")
    bad = F.lit(False)
    for c in amount_columns:
        v = qcol(resolve_name(df, c))
        bad = bad | (v.isNotNull() & ~is_plain_decimal(v))
    reasons = F.array(
        F.when(missing_key(k), F.lit(MISSING_KEY)),
        F.when(F.col("__repeated"), F.lit(REPEATED_KEY)),
        F.when(bad, F.lit(BAD_AMOUNT)),
    )
    reasons = F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))
    return flagged.select(*[qcol(c) for c in df.columns], reasons.alias("reasons"))


def split_validated(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_extract` into (validated rows, quarantined rows)."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return clean, quarantined


def premium_totals(df: DataFrame, amount_column: str, group_column: str = "plcy_nb") -> DataFrame:
    """Per non-null group: rows, and the exact sum of the readable (plain decimal) amounts.

    The sum comes in two parts, `cents` and `rest`, so that large amounts keep all their digits.
    """
    g = qcol(resolve_name(df, group_column))
    v = qcol(resolve_name(df, amount_column))
    cents, rest = cents_and_rest(F.when(is_plain_decimal(v), v))
    return df.where(g.isNotNull()).groupBy(g.alias(group_column)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(cents).alias("cents"), F.sum(rest).alias("rest")
    )


def premium_totals_diff(
    left: DataFrame, right: DataFrame, amount_column: str = "all_cov_term_prem", group_column: str = "plcy_nb"
) -> DataFrame:
    """Compare per-policy premium totals of two extracts; delta = right − left."""
    lt = premium_totals(left, amount_column, group_column).alias("l")
    rt = premium_totals(right, amount_column, group_column).alias("r")
    parts = [F.col(f"{side}.{part}") for side in "lr" for part in ("cents", "rest")]
    return lt.join(rt, group_column, "full_outer").select(
        group_column,
        F.coalesce("l.rows", F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce("r.rows", F.lit(0)).cast("long").alias("right_rows"),
        rounded_to_cents(parts[0], parts[1]).alias("left_total"),
        rounded_to_cents(parts[2], parts[3]).alias("right_total"),
        rounded_to_cents(parts[2] - parts[0], parts[3] - parts[1]).alias("delta"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Cells reviewed with both verdicts: reviews, breaks and the latest verdict."""
    latest = F.max_by(F.col("is_break"), F.struct("reviewed_at", "label_id"))
    grouped = labels.groupBy("rowkey", "column_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("is_break").cast("long")).alias("breaks"),
        F.min("is_break").alias("__lo"),
        F.max("is_break").alias("__hi"),
        latest.cast("int").alias("latest_is_break"),
    )
    return grouped.where((F.col("__lo") == 0) & (F.col("__hi") == 1)).select(
        "rowkey", "column_name", "reviews", "breaks", "latest_is_break"
    )


def latest_labels(labels: DataFrame) -> DataFrame:
    """One verdict per reviewed cell: the latest review, ties by the larger label_id."""
    best = F.max(F.struct("reviewed_at", "label_id", "is_break", "left_value", "right_value", "reviewer"))
    return labels.groupBy("rowkey", "column_name").agg(best.alias("__b")).select(
        "rowkey",
        "column_name",
        F.col("__b.label_id").alias("label_id"),
        F.col("__b.is_break").alias("is_break"),
        F.col("__b.left_value").alias("left_value"),
        F.col("__b.right_value").alias("right_value"),
        F.col("__b.reviewed_at").alias("reviewed_at"),
    )
