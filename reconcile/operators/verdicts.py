"""Who has to look at a differing cell, and which side is wrong: earlier verdicts and third values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.functions.text import PLAIN_DECIMAL_PATTERN, is_missing_text, strip_ws
from reconcile.operators.prepare import qcol, sql_text
from reconcile.operators.rules import AMOUNT_CHARS

NEW, CHANGED, BREAK, ACCEPTED = "new", "changed", "break", "accepted"


def _cells(left: DataFrame, right: DataFrame, columns: Sequence[str], key: str, value: str, more: Sequence[str] | None = None) -> DataFrame:
    """Each column's two values for the keys on both sides; `value` formats a column as stored."""
    l = left.select(qcol(key).alias(key), *[qcol(c).alias(f"__l{i}") for i, c in enumerate(columns)])
    r = right.select(qcol(key).alias(key), *[qcol(c).alias(f"__r{i}") for i, c in enumerate(columns)])
    cells = [
        f"named_struct('column_name', {sql_text(c)}, 'left_value', {value.format(f'__l{i}')}, 'right_value', {value.format(f'__r{i}')}"
        f"{more[i] if more else ''})"
        for i, c in enumerate(columns)
    ]
    return l.join(r, key).select(key, F.expr(f"inline(array({', '.join(cells)}))"))


def review_status(
    left: DataFrame, right: DataFrame, verdicts: DataFrame, columns: Sequence[str], key: str = "rowkey", null_token: str = NULL_TOKEN
) -> DataFrame:
    """Every differing cell with the verdict that still holds for it, if there is one.

    `left` and `right` have one row per key. A verdict holds while both values are those that were
    judged; the latest decides, then the larger label_id. Output: key, column_name, left_value,
    right_value, status and label_id. Status is break or accepted, `changed` where only other values of
    the cell were judged, or `new`. Nulls count as `null_token`; verdicts without a key or column as none.
    """
    cells = _cells(left, right, columns, key, f"coalesce({{}}, {sql_text(null_token)})").where("left_value <> right_value")
    cell, values = [key, "column_name"], ["left_value", "right_value"]
    judged = verdicts.select(*cell, *[F.coalesce(c, F.lit(null_token)).alias(c) for c in values], "reviewed_at", "label_id", "is_break")
    last = judged.groupBy(*cell, *values).agg(F.max(F.struct("reviewed_at", "label_id", "is_break")).alias("verdict"))
    known = judged.select(*cell).distinct().withColumn("known", F.lit(True))
    status = (
        F.when(F.col("verdict.is_break") == 1, BREAK).when(F.col("verdict").isNotNull(), ACCEPTED).when(F.col("known"), CHANGED).otherwise(NEW)
    )
    found = cells.join(last, [*cell, *values], "left").join(known, cell, "left")
    return found.select(*cell, *values, status.alias("status"), F.col("verdict.label_id").alias("label_id"))


def _form(value: Column) -> Column:
    """A value as it is compared: trimmed text (null when missing) and its exact amount, if it is one."""
    text = F.when(~is_missing_text(value), strip_ws(value))
    amount = F.when((F.length(text) <= AMOUNT_CHARS) & text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("decimal(29,14)"))
    return F.struct(text.alias("text"), amount.alias("amount"))


def _match(x: str, y: str) -> Column:
    """Whether two forms agree: both missing, equal texts, or amounts within the row's tolerance."""
    limit = f"greatest(absolute, relative * greatest(abs({x}.amount), abs({y}.amount)))"
    return F.expr(f"({x}.text <=> {y}.text) OR coalesce(abs({x}.amount - {y}.amount) <= {limit}, false)")


def arbitrate(
    left: DataFrame, right: DataFrame, recalculated: DataFrame, absolute: Mapping[str, Decimal], relative: Mapping[str, Decimal],
    columns: Sequence[str], key: str = "rowkey",
) -> DataFrame:
    """For amounts on which two tables disagree, which side a third table backs.

    `left` and `right` have one row per key; `recalculated` may have several, of which any can back a
    side. White space around values doesn't count, nor does how a missing value is spelled, and amounts
    match within the column's tolerance, `absolute` or `relative` to the larger one. Output: key,
    column_name, left_value and right_value as stored, and verdict: left_wrong, right_wrong,
    both_backed, neither_backed, or no_recalc for keys that the third table lacks.
    """
    tolerances = [
        f", 'place', {i}, 'absolute', CAST({absolute.get(c, 0)} AS DECIMAL(18,8)), 'relative', CAST({relative.get(c, 0)} AS DECIMAL(8,8))"
        for i, c in enumerate(columns)
    ]
    cells = _cells(left, right, columns, key, "{}", tolerances)
    cells = cells.withColumns({"l": _form(F.col("left_value")), "r": _form(F.col("right_value"))}).where(~_match("l", "r"))
    third = recalculated.select(qcol(key).alias(key), F.array(*[qcol(c) for c in columns]).alias("third")).distinct()
    backed = (
        cells.join(third, key, "left")
        .withColumn("t", _form(F.col("third")[F.col("place")]))
        .groupBy(key, "column_name", "left_value", "right_value")
        .agg(F.max(F.col("third").isNotNull()).alias("known"), F.max(_match("l", "t")).alias("left_backed"), F.max(_match("r", "t")).alias("right_backed"))
    )
    verdict = (
        F.when(~F.col("known"), "no_recalc")
        .when(F.col("left_backed") & F.col("right_backed"), "both_backed")
        .when(F.col("left_backed"), "right_wrong")
        .when(F.col("right_backed"), "left_wrong")
        .otherwise("neither_backed")
    )
    return backed.select(key, "column_name", "left_value", "right_value", verdict.alias("verdict"))
