"""Comparison flags that forgive formatting, chosen per column by the kind of value it holds.

Values are trimmed (no-break space included); empty text and NULL or null in any case count
as missing. Amounts and counts compare by numeric value when both are plain decimal
numerals, codes and identifiers compare ignoring case.

Each rule is expressed as a normal form: two values match exactly when their normal forms are
equal (both missing counting as equal).
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.functions.text import PLAIN_DECIMAL_PATTERN, canonical_decimal, is_plain_decimal, strip_ws
from reconcile.operators import compare
from reconcile.operators.prepare import qcol, sql_name, sql_text

NUMERIC_KINDS = ("amount", "count")
TEXT_KINDS = ("code", "id")


def lenient_form(value: Column, kind: str) -> Column:
    """The normal form of a value under the rule for `kind`; null when the value is missing.

    Numerals become their exact canonical text prefixed by `#`, other texts their trimmed
    (for codes also upper-cased) text prefixed by `=`, so the two kinds of form never meet.
    """
    t = strip_ws(value)
    u = F.upper(t)
    missing = value.isNull() | (t == F.lit("")) | (u == F.lit("NULL"))
    if kind in NUMERIC_KINDS:
        present = F.when(is_plain_decimal(t), F.concat(F.lit("#"), canonical_decimal(t))).otherwise(F.concat(F.lit("="), t))
    elif kind in TEXT_KINDS:
        present = F.concat(F.lit("="), u)
    else:
        raise ValueError(f"unknown value kind {kind!r}")
    return F.when(missing, F.lit(None).cast("string")).otherwise(present)


def lenient_flag(x: Column, y: Column, kind: str) -> Column:
    """1 when two values agree under the rule for `kind`, else 0."""
    return lenient_form(x, kind).eqNullSafe(lenient_form(y, kind)).cast("int")


_WS_SQL = "' \\t\\n\\u000B\\u000C\\r\\u00A0'"
_PLAIN_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\\\z'"


def _staged_forms(df: DataFrame, value_cols: list[str], kinds: list[str], tag: str) -> DataFrame:
    """Add the normal form of each value column, computed in three small projections.

    Each stage computes a part once (trimmed text; its upper case, numeral test and numeral
    parts; the form), and Spark keeps stages apart when a part is used several times, so
    no part is evaluated twice per cell. Same result as `lenient_form`.
    """
    t = [f"__t{tag}{i}" for i in range(len(value_cols))]
    stage1 = df.selectExpr("*", *[f"trim(BOTH {_WS_SQL} FROM `{v}`) AS `{t[i]}`" for i, v in enumerate(value_cols)])
    exprs = []
    for i, kind in enumerate(kinds):
        ti = f"`{t[i]}`"
        exprs.append(f"upper({ti}) AS `__u{tag}{i}`")
        if kind in NUMERIC_KINDS:
            body = f"trim(LEADING '-' FROM trim(LEADING '+' FROM {ti}))"
            exprs += [
                f"{ti} RLIKE {_PLAIN_SQL} AS `__p{tag}{i}`",
                f"left({ti}, 1) = '-' AS `__s{tag}{i}`",
                f"trim(LEADING '0' FROM substring_index({body}, '.', 1)) AS `__i{tag}{i}`",
                f"CASE WHEN instr({ti}, '.') > 0 THEN trim(TRAILING '0' FROM substring_index({ti}, '.', -1)) ELSE '' END AS `__f{tag}{i}`",
            ]
    stage2 = stage1.selectExpr("*", *exprs)
    forms = []
    for i, kind in enumerate(kinds):
        ti, ui = f"`{t[i]}`", f"`__u{tag}{i}`"
        missing = f"({ti} = '' OR {ui} = 'NULL')"
        if kind in NUMERIC_KINDS:
            ii, fi, si, pi = f"`__i{tag}{i}`", f"`__f{tag}{i}`", f"`__s{tag}{i}`", f"`__p{tag}{i}`"
            zero = f"({ii} = '' AND {fi} = '')"
            canonical = (
                f"concat(CASE WHEN {si} AND NOT {zero} THEN '-' ELSE '' END, CASE WHEN {ii} = '' THEN '0' ELSE {ii} END, "
                f"CASE WHEN {fi} = '' THEN '' ELSE concat('.', {fi}) END)"
            )
            present = f"CASE WHEN {pi} THEN concat('#', {canonical}) ELSE concat('=', {ti}) END"
        elif kind in TEXT_KINDS:
            present = f"concat('=', {ui})"
        else:
            raise ValueError(f"unknown value kind {kind!r}")
        forms.append(f"CASE WHEN {missing} THEN CAST(NULL AS STRING) ELSE {present} END AS `__n{tag}{i}`")
    keep = [c for c in df.columns]
    return stage2.selectExpr(*[f"`{c}`" for c in keep], *forms)


def rule_based_diff(
    left: DataFrame,
    right: DataFrame,
    kinds: Mapping[str, str],
    key: str = "rowkey",
    null_token: str = NULL_TOKEN,
    strategy: str | None = None,
) -> DataFrame:
    """Side-by-side report whose values are those of the exact report and whose flags follow
    each column's value kind (`kinds` maps column to amount, count, code or id, in order).

    The raw values are joined first and the normal forms computed on the joined rows, so
    nothing stands between the shuffle and the join and adaptive execution can split hot keys.
    """
    columns = list(kinds)
    pairs = compare.align(left, right, key, columns, null_token, strategy=strategy)
    for tag, suffix in zip("lr", compare.SUFFIXES, strict=True):
        pairs = _staged_forms(pairs, [c + suffix for c in columns], list(kinds.values()), tag)
    cells = [
        f"named_struct('x', {sql_name(c + '_x')}, 'y', {sql_name(c + '_y')}, 'matched', CAST(`__nl{i}` <=> `__nr{i}` AS INT)) AS {sql_name(c)}"
        for i, c in enumerate(columns)
    ]
    return pairs.selectExpr(sql_name(key), *cells)


def current_row_differences(left: DataFrame, right: DataFrame, kinds: Mapping[str, str], key: str = "rowkey") -> DataFrame:
    """Every real difference between two tables that have one row for each non-null key.

    For a key on both sides, one row per column whose values don't agree under the rule for its
    kind; for a key on one side, one row that names the key column. Output: key, presence
    (both, left_only or right_only), column_name, left_value and right_value as stored.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        raw = df.select(qcol(key).alias(f"__k{tag}"), *[qcol(c).alias(f"__v{tag}{i}") for i, c in enumerate(kinds)])
        return _staged_forms(raw, [f"__v{tag}{i}" for i in range(len(kinds))], list(kinds.values()), tag)

    joined = side(left, "l").join(side(right, "r"), F.col("__kl") == F.col("__kr"), "full_outer")
    presence = F.when(F.col("__kr").isNull(), "left_only").when(F.col("__kl").isNull(), "right_only").otherwise("both")
    cell = "named_struct('column_name', {}, 'left_value', {}, 'right_value', {}, 'found', {})".format
    both = "__kl IS NOT NULL AND __kr IS NOT NULL"
    cells = [cell(sql_text(key), "__kl", "__kr", f"NOT ({both})")]
    cells += [cell(sql_text(c), f"__vl{i}", f"__vr{i}", f"{both} AND NOT (__nl{i} <=> __nr{i})") for i, c in enumerate(kinds)]
    return (
        joined.select(F.coalesce("__kl", "__kr").alias(key), presence.alias("presence"), F.expr(f"inline(array({', '.join(cells)}))"))
        .where("found")
        .drop("found")
    )


#: Longest text that counts as an amount in `tolerance_diff`, so that its arithmetic is exact.
AMOUNT_CHARS = 15


def tolerance_diff(
    left: DataFrame,
    right: DataFrame,
    absolute: Mapping[str, Decimal],
    relative: Mapping[str, Decimal],
    columns: list[str],
    key: str = "rowkey",
    strategy: str | None = None,
) -> DataFrame:
    """Side-by-side report in which amounts also match when they are close enough.

    Each column has a tolerance, either `absolute` or `relative` to the larger absolute value.
    An amount is a plain decimal numeral of at most `AMOUNT_CHARS` characters; other texts
    match only when equal. Decimals keep the arithmetic exact for tolerances of up to eight
    decimals, so a difference of just the tolerance matches.
    """
    pairs = compare.align(left, right, key, columns, strategy=strategy)
    pattern = sql_text(PLAIN_DECIMAL_PATTERN)

    def amount(name: str, alias: str) -> str:
        v = sql_name(name)
        return f"CASE WHEN length({v}) <= {AMOUNT_CHARS} AND {v} RLIKE {pattern} THEN try_cast({v} AS DECIMAL(29,14)) END AS {alias}"

    amounts = [amount(c + s, f"__{t}{i}") for i, c in enumerate(columns) for s, t in zip(compare.SUFFIXES, "xy", strict=True)]
    cells = []
    for i, c in enumerate(columns):
        x, y = (sql_name(c + s) for s in compare.SUFFIXES)
        limit = f"greatest(abs(__x{i}), abs(__y{i})) * {relative[c]:f}BD" if c in relative else f"{absolute[c]:f}BD"
        matched = f"CAST({x} = {y} OR coalesce(abs(__x{i} - __y{i}) <= {limit}, false) AS INT)"
        cells.append(f"named_struct('x', {x}, 'y', {y}, 'matched', {matched}) AS {sql_name(c)}")
    return pairs.selectExpr("*", *amounts).selectExpr(sql_name(key), *cells)
