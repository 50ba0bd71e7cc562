"""Pairing two tables on a key and flagging, column by column, whether their values agree.

The whole side-by-side report is one equi-join followed by one projection: each side is
narrowed to the key and the compared columns, null-filled, shuffled once on the key and
joined; every flag is a built-in expression evaluated inside the join's output stage.
Skewed keys are left to adaptive execution, which splits an oversized join partition at
run time (`spark.sql.adaptive.skewJoin.enabled`, on by default).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from reconcile.columns import NULL_TOKEN
from reconcile.operators.prepare import as_list, qcol, resolve_name, sql_name, sql_text
from reconcile.session import stored

SUFFIXES = ("_x", "_y")
MATCHED = "_matched"


def _check_names(keys: list[str], columns: list[str], suffixes: tuple[str, str]) -> None:
    """Reject compared columns that repeat, or output names that collide ignoring case."""
    dupes = {c for c in columns if columns.count(c) > 1} | {k for k in keys if k in columns}
    if dupes:
        raise ValueError(f"columns listed twice or used as key and value: {sorted(dupes)}")
    layouts = [
        list(keys) + list(columns),
        list(keys) + [c + s for c in columns for s in (suffixes[0], suffixes[1], MATCHED)],
    ]
    for produced in layouts:
        seen: dict[str, str] = {}
        for name in produced:
            low = name.lower()
            if low in seen:
                raise ValueError(f"generated column names collide ignoring case: {seen[low]!r} and {name!r}")
            seen[low] = name


def _side(
    df: DataFrame,
    keys: list[str],
    columns: list[str],
    suffix: str,
    null_token: str | None,
    key_normalizer: Callable[[Column], Column] | None,
    key_prefix: str,
    on_duplicate: str,
    side_name: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Project one side to (carried columns, normalised key columns, suffixed value columns).

    The projection is written as SQL expressions, one per output column, which keeps the
    number of calls into the JVM per column at one however wide the tables are.
    """
    exprs = [F.expr(f"{sql_name(resolve_name(df, c))} AS {sql_name(c)}") for c in carry]
    token = sql_text(null_token) if null_token is not None else None
    for i, k in enumerate(keys):
        name = sql_name(resolve_name(df, k))
        if key_normalizer is None:
            e = f"CAST({name} AS STRING)" if token else name
            e = f"coalesce({e}, {token})" if token else e
            exprs.append(F.expr(f"{e} AS {key_prefix}{i}"))
        else:
            c = F.expr(f"CAST({name} AS STRING)") if token else F.expr(name)
            c = key_normalizer(c)
            if token:
                c = F.coalesce(c, F.lit(null_token))
            exprs.append(c.alias(f"{key_prefix}{i}"))
    for c in columns:
        name = sql_name(resolve_name(df, c))
        e = f"coalesce(CAST({name} AS STRING), {token})" if token else name
        exprs.append(F.expr(f"{e} AS {sql_name(c + suffix)}"))
    out = df.select(*exprs)
    if on_duplicate not in ("pairs", "error"):
        raise ValueError("on_duplicate must be 'pairs' or 'error'")
    return out


def _refuse_repeated_keys(side: DataFrame, keys: list[str], key_prefix: str, side_name: str) -> None:
    """Stop with the name of a repeated key, if there is one.

    Rows per key come from a partially aggregated count, so a key holding a large share of
    the rows is pre-counted in every task instead of being gathered in one.
    """
    key_cols = [f"{key_prefix}{i}" for i in range(len(keys))]
    repeated = side.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1)
    named = F.to_json(F.struct(*[F.col(k).alias(keys[i]) for i, k in enumerate(key_cols)]))
    for row in repeated.select(named).take(1):
        raise ValueError(f"key repeats on the {side_name} side: {row[0]}")


def align(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str] = "rowkey",
    columns: Sequence[str] | None = None,
    null_token: str | None = NULL_TOKEN,
    suffixes: tuple[str, str] = SUFFIXES,
    on_duplicate: str = "pairs",
    key_normalizer: Callable[[Column], Column] | None = None,
    carry_left: Sequence[str] = (),
    strategy: str | None = None,
) -> DataFrame:
    """Inner equi-join of two tables on `key`, one key column in the result.

    Columns: the key columns, every compared column `c` as `c + suffixes[0]` from the
    left, then every one as `c + suffixes[1]` from the right. A key with m left rows and
    n right rows gives m·n rows; a key on one side only gives none.

    With `null_token` set (the default) keys and values are cast to text and nulls are
    replaced by the token before the join, so null keys pair with each other and with
    the token text. With `null_token=None` native types are kept and keys pair null-safely.
    `key_normalizer` rewrites each key column before filling, for instance to trim it.
    `on_duplicate="error"` checks both sides first and fails naming a repeated key, so no row of such a report is ever returned.
    `carry_left` names left columns passed through unchanged, first in the result.
    `strategy` is an optional join hint such as "merge" (sort-merge) or "broadcast";
    without it Spark and adaptive execution choose from the sizes they measure.
    """
    keys = as_list(key)
    if columns is None:
        key_set = {k.lower() for k in keys} | {c.lower() for c in carry_left}
        columns = [c for c in left.columns if c.lower() not in key_set]
    columns = list(columns)
    _check_names(keys, columns, suffixes)
    if null_token is None:
        for c in columns + keys:
            lt = left.schema[resolve_name(left, c)].dataType
            rt = right.schema[resolve_name(right, c)].dataType
            if lt != rt:
                raise TypeError(f"column {c!r} has type {lt.simpleString()} on the left and {rt.simpleString()} on the right")
    lp = _side(left, keys, columns, suffixes[0], null_token, key_normalizer, "__lk", on_duplicate, "left", carry_left)
    rp = _side(right, keys, columns, suffixes[1], null_token, key_normalizer, "__rk", on_duplicate, "right")
    cond = [
        (F.col(f"__lk{i}") == F.col(f"__rk{i}")) if null_token is not None else F.col(f"__lk{i}").eqNullSafe(F.col(f"__rk{i}"))
        for i in range(len(keys))
    ]
    if strategy:
        lp = lp.hint(strategy)
    if on_duplicate == "error":
        _refuse_repeated_keys(lp, keys, "__lk", "left")
        _refuse_repeated_keys(rp, keys, "__rk", "right")
    joined = lp.join(rp, reduce(lambda a, b: a & b, cond), "inner")
    return joined.select(
        *[qcol(c) for c in carry_left],
        *[F.col(f"__lk{i}").alias(k) for i, k in enumerate(keys)],
        *[qcol(c + suffixes[0]) for c in columns],
        *[qcol(c + suffixes[1]) for c in columns],
    )


def equal_flag(x: Column, y: Column, data_type=None) -> Column:
    """1 when the two values are equal (two nulls are equal), else 0."""
    if isinstance(data_type, MapType):
        x, y = F.array_sort(F.map_entries(x)), F.array_sort(F.map_entries(y))
    return F.coalesce(x.eqNullSafe(y), F.lit(False)).cast("int")


def matched_rows(pairs: DataFrame, column: str, suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """Aligned pairs whose two values of `column` are equal."""
    return pairs.where(qcol(column + suffixes[0]).eqNullSafe(qcol(column + suffixes[1])))


def mismatched_rows(pairs: DataFrame, column: str, suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """Aligned pairs whose two values of `column` differ; with `matched_rows` a partition."""
    return pairs.where(~qcol(column + suffixes[0]).eqNullSafe(qcol(column + suffixes[1])))


def report_columns(
    pairs: DataFrame,
    columns: Sequence[str],
    layout: str = "struct",
    suffixes: tuple[str, str] = SUFFIXES,
) -> list[Column]:
    """Per compared column, the report cells: a struct (x, y, matched) or three flat columns."""
    if layout not in ("struct", "flat"):
        raise ValueError("layout must be 'struct' or 'flat'")
    out = []
    for c in columns:
        x, y = sql_name(c + suffixes[0]), sql_name(c + suffixes[1])
        if isinstance(pairs.schema[c + suffixes[0]].dataType, MapType):
            fx, fy = f"array_sort(map_entries({x}))", f"array_sort(map_entries({y}))"
        else:
            fx, fy = x, y
        flag = f"CAST(coalesce({fx} <=> {fy}, false) AS INT)"
        if layout == "struct":
            out.append(F.expr(f"named_struct('x', {x}, 'y', {y}, 'matched', {flag}) AS {sql_name(c)}"))
        else:
            out += [F.expr(x), F.expr(y), F.expr(f"{flag} AS {sql_name(c + MATCHED)}")]
    return out


def with_match_flags(
    pairs: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str],
    layout: str = "struct",
    suffixes: tuple[str, str] = SUFFIXES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Turn aligned pairs into the report: the key, then each column's values and flag."""
    keys = as_list(key)
    return pairs.select(*[qcol(c) for c in carry], *[qcol(k) for k in keys], *report_columns(pairs, columns, layout, suffixes))


def column_report(
    pairs: DataFrame, key: str | Sequence[str], column: str, suffixes: tuple[str, str] = SUFFIXES
) -> DataFrame:
    """One column's report: key, left value, right value and its 1/0 flag."""
    return with_match_flags(pairs, key, [column], "flat", suffixes)


def union_reports(*reports: DataFrame) -> DataFrame:
    """Append reports by column name, keeping duplicates (UNION ALL)."""
    if not reports:
        raise ValueError("union_reports needs at least one report")
    return reduce(lambda a, b: a.unionByName(b), reports)


def combine_reports(reports: Sequence[DataFrame], key: str | Sequence[str] = "rowkey") -> DataFrame:
    """Inner-join column reports on the key into one wide report.

    Each report already holds m·n rows for a key with m left and n right rows, so joining
    k reports gives (m·n)^k rows for that key, pairing values from different source rows.
    Use `diff_tables` for a report with one row per real pair.
    """
    keys = as_list(key)
    return reduce(lambda a, b: a.join(b, keys, "inner"), reports)


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str] = "rowkey",
    columns: Sequence[str] | None = None,
    null_token: str | None = NULL_TOKEN,
    suffixes: tuple[str, str] = SUFFIXES,
    on_duplicate: str = "pairs",
    layout: str = "struct",
    key_normalizer: Callable[[Column], Column] | None = None,
    carry_left: Sequence[str] = (),
    strategy: str | None = None,
) -> DataFrame:
    """Side-by-side report of two tables: one row per pair of rows with equal key.

    Per compared column `c` the report holds the left value, the right value and a 1/0
    flag, either as a struct `c` of (x, y, matched) or, with `layout="flat"`, as columns
    `c_x`, `c_y`, `c_matched`. See `align` for key pairing, null filling and duplicates.
    """
    keys = as_list(key)
    if columns is None:
        key_set = {k.lower() for k in keys} | {c.lower() for c in carry_left}
        columns = [c for c in left.columns if c.lower() not in key_set]
    pairs = align(
        left, right, keys, columns, null_token, suffixes, on_duplicate, key_normalizer, carry_left, strategy
    )
    return with_match_flags(pairs, keys, columns, layout, suffixes, carry_left)


def full_outer_diff(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str] = "rowkey",
    columns: Sequence[str] | None = None,
    null_token: str | None = NULL_TOKEN,
    suffixes: tuple[str, str] = SUFFIXES,
    presence_column: str = "presence",
    strategy: str | None = None,
) -> DataFrame:
    """The report plus rows whose key is on one side only, marked in `presence_column`.

    Shared keys give `both` rows exactly as `diff_tables`; a row whose key is missing on
    the other side gives one `left_only` or `right_only` row whose absent value is null
    and whose flags are 0. Built as an inner join plus two anti joins over the same two
    projected sides, so Spark shuffles each side once and reuses the exchange, and each
    join keeps adaptive skew splitting, which a full outer join lacks.
    """
    keys = as_list(key)
    if columns is None:
        key_set = {k.lower() for k in keys}
        columns = [c for c in left.columns if c.lower() not in key_set]
    columns = list(columns)
    _check_names(keys, columns, suffixes)
    lp = _side(left, keys, columns, suffixes[0], null_token, None, "__lk", "pairs", "left")
    rp = _side(right, keys, columns, suffixes[1], null_token, None, "__rk", "pairs", "right")
    if strategy:
        lp, rp = lp.hint(strategy), rp.hint(strategy)
    lk = [F.col(f"__lk{i}") for i in range(len(keys))]
    rk = [F.col(f"__rk{i}") for i in range(len(keys))]
    if null_token is not None:
        cond = reduce(lambda a, b: a & b, [a == b for a, b in zip(lk, rk)])
    else:
        cond = reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(lk, rk)])
    pairs = lp.join(rp, cond, "inner").select(
        *[F.col(f"__lk{i}").alias(k) for i, k in enumerate(keys)],
        *[qcol(c + suffixes[0]) for c in columns],
        *[qcol(c + suffixes[1]) for c in columns],
    )
    both = with_match_flags(pairs, keys, columns, "struct", suffixes)
    both = both.select(F.lit("both").alias(presence_column), *[qcol(c) for c in both.columns])

    def one_sided(rows: DataFrame, prefix: str, label: str, present_suffix: str) -> DataFrame:
        cells = []
        for c in columns:
            value = qcol(c + present_suffix)
            missing = F.lit(None).cast(rows.schema[c + present_suffix].dataType)
            x, y = (value, missing) if present_suffix == suffixes[0] else (missing, value)
            cells.append(F.struct(x.alias("x"), y.alias("y"), F.lit(0).alias("matched")).alias(c))
        return rows.select(
            F.lit(label).alias(presence_column),
            *[F.col(f"{prefix}{i}").alias(k) for i, k in enumerate(keys)],
            *cells,
        )

    left_only = one_sided(lp.join(rp, cond, "left_anti"), "__lk", "left_only", suffixes[0])
    right_only = one_sided(rp.join(lp, cond, "left_anti"), "__rk", "right_only", suffixes[1])
    return union_reports(both, left_only, right_only)


def flatten_report(report: DataFrame, columns: Sequence[str], suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """Turn each struct column `c` of a report into `c_x`, `c_y`, `c_matched`, for text sinks."""
    struct_cols = set(columns)
    exprs = []
    for name in report.columns:
        if name in struct_cols:
            exprs += [
                qcol(name).getField("x").alias(name + suffixes[0]),
                qcol(name).getField("y").alias(name + suffixes[1]),
                qcol(name).getField("matched").alias(name + MATCHED),
            ]
        else:
            exprs.append(qcol(name))
    return report.select(*exprs)


def nest_report(flat: DataFrame, columns: Sequence[str], suffixes: tuple[str, str] = SUFFIXES) -> DataFrame:
    """Regroup flat `c_x`, `c_y`, `c_matched` columns into struct columns `c`."""
    generated = set()
    for c in columns:
        generated |= {c + suffixes[0], c + suffixes[1], c + MATCHED}
    first_of = {}
    for c in columns:
        first_of[c + suffixes[0]] = c
    exprs = []
    for name in flat.columns:
        if name in first_of:
            c = first_of[name]
            exprs.append(
                F.struct(
                    qcol(c + suffixes[0]).alias("x"),
                    qcol(c + suffixes[1]).alias("y"),
                    qcol(c + MATCHED).alias("matched"),
                ).alias(c)
            )
        elif name not in generated:
            exprs.append(qcol(name))
    return flat.select(*exprs)


def rejoin_factors(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], columns: Sequence[str], null_token: str = NULL_TOKEN
) -> DataFrame:
    """The factors of `combine_reports` over every column report, without expanding them.

    For each key the joined reports hold every combination of one row per column report,
    so they are fully described by each column's bag of (x, y, matched) rows. Output: key,
    column_name, x, y, matched, `row_count` (the triple's count in that column's report for the
    key) and `joined_rows` (the key's row count after the joins, a double
    because it grows as (m·n)^len(columns)). Keys and values are cast to text and filled first.

    A key with one row on each side is joined as it is and split into columns afterwards. For the
    others, each side is reduced to its distinct values per key and column before the two meet, so
    the m·n pairs of a repeated key are multiplied out of counts and never built.
    """
    keys = as_list(key)

    def filled(df: DataFrame, name: str) -> Column:
        return F.coalesce(qcol(resolve_name(df, name)).cast("string"), F.lit(null_token))

    def side(df: DataFrame, value: str) -> DataFrame:
        return df.select(*[filled(df, k).alias(k) for k in keys], *[filled(df, c).alias(f"__{value}{i}") for i, c in enumerate(columns)])

    def cells(*values: str) -> Column:
        named = [", ".join([f"'column_name', {sql_text(c)}", *[f"'{v}', __{v}{i}" for v in values]]) for i, c in enumerate(columns)]
        return F.expr(f"inline(array({', '.join(f'named_struct({n})' for n in named)}))")

    def values(df: DataFrame, value: str) -> DataFrame:
        return df.select(*keys, cells(value)).groupBy(*keys, "column_name", value).agg(F.count(F.lit(1)).alias(f"__{value}_rows"))

    lp, rp = side(left, "x"), side(right, "y")
    counts = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n)) for df, n in ((lp, "__m"), (rp, "__n"))]
    repeated = stored(counts[0].join(counts[1], keys).where("__m > 1 OR __n > 1"))
    single = [df.join(repeated.select(*keys), keys, "left_anti") for df in (lp, rp)]
    several = [df.join(repeated.select(*keys), keys, "left_semi") for df in (lp, rp)]

    ones = single[0].hint("merge").join(single[1], keys).select(*keys, cells("x", "y"), F.lit(1).cast("long").alias("row_count"), F.lit(1.0).alias("joined_rows"))
    pairs = F.col("__m").cast("double") * F.col("__n")
    per_key = repeated.select(*keys, F.pow(pairs, F.lit(float(len(columns)))).alias("joined_rows"))
    factors = values(several[0], "x").join(values(several[1], "y"), [*keys, "column_name"]).join(per_key, keys)
    factors = factors.withColumn("row_count", F.col("__x_rows") * F.col("__y_rows")).select(*ones.columns)
    return ones.unionByName(factors).select(
        *keys, "column_name", "x", "y", equal_flag(F.col("x"), F.col("y")).alias("matched"), "row_count", "joined_rows"
    )
