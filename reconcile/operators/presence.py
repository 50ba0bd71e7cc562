"""Which columns are filled together, and which column's values stand where.

For every pair of columns these need counts over all rows. A row's filled columns are packed into
the bits of one number, and equal numbers are counted first. Real tables have few distinct ones,
so the pairs of columns are worked out on a small table instead of on every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import KEY
from reconcile.functions.text import strip_ws
from reconcile.operators.prepare import qcol
from reconcile.session import stored


def is_filled(value: Column) -> Column:
    """Whether a value is neither null nor, trimmed, empty or NULL in any case."""
    return F.coalesce(~F.upper(strip_ws(value)).isin("", "NULL"), F.lit(False))


def bits(columns: Sequence[str], test: Callable[[Column], Column] = F.isnotnull) -> Column:
    """The columns that pass `test` as a number; the first column is the lowest bit. At most 63 columns."""
    return reduce(lambda a, b: a + b, [F.when(test(qcol(c)), F.lit(1 << i)).otherwise(0).cast("long") for i, c in enumerate(columns)])


def _bit(number: str, place: Column) -> Column:
    return F.getbit(F.col(number), place.cast("int")).cast("int")


def _with_column_pairs(counted: DataFrame, n: int) -> DataFrame:
    """Each row once for every pair (i, j) of `n` columns."""
    pair = F.explode(F.sequence(F.lit(0), F.lit(n * n - 1)))
    return counted.withColumn("pair", pair).withColumns({"i": F.expr(f"pair div {n}"), "j": F.expr(f"pair % {n}")})


def presence_rules(rows: DataFrame, columns: Sequence[str], with_percent: int = 95, without_percent: int = 50) -> list[tuple[int, int]]:
    """Pairs (a, b) of column numbers where b is filled with a but mostly not without it.

    b is filled in at least `with_percent` of the rows that have a, and in less than
    `without_percent` of those that don't; rows of both sorts exist.
    """
    counted = rows.groupBy(bits(columns, is_filled).alias("filled")).agg(F.count("*").alias("n"))
    has_a, has_b, n = _bit("filled", F.col("i")), _bit("filled", F.col("j")), F.col("n")
    sums = _with_column_pairs(counted, len(columns)).where("i != j").groupBy("i", "j").agg(
        F.sum(n * has_a).alias("a"), F.sum(n * has_a * has_b).alias("both"), F.sum(n * (1 - has_a)).alias("no_a"), F.sum(n * (1 - has_a) * has_b).alias("only_b")
    )
    holds = f"a > 0 and no_a > 0 and both * 100 >= a * {with_percent} and only_b * 100 < no_a * {without_percent}"
    return sorted((r["i"], r["j"]) for r in sums.where(holds).collect())  # no more than pairs of columns


def presence_breaks(learned_from: DataFrame, rows: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """Each row of `rows` and rule that it breaks: key, filled_column, missing_column."""
    rules = presence_rules(learned_from, columns)
    listed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in rules]).cast("array<struct<a: int, b: int>>")
    broken = F.filter(listed, lambda r: (_bit("filled", r["a"]) == 1) & (_bit("filled", r["b"]) == 0))
    names = F.array(*map(F.lit, columns))
    found = rows.select(qcol(key), bits(columns, is_filled).alias("filled")).select(key, F.inline(broken))
    return found.select(key, F.get(names, F.col("a")).alias("filled_column"), F.get(names, F.col("b")).alias("missing_column"))


def column_agreement(left: DataFrame, right: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """For each left column, the right column whose values agree with it most.

    The agreement of two columns is the share of row pairs with equal values among those where at
    least one has a value. column_name, found_in (ties: the first column), agreement, misnamed.
    """
    n = len(columns)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(qcol(key).isNotNull()).select(key, *[qcol(c).alias(f"__{name}{i}") for i, c in enumerate(columns)])

    def filled(name: str) -> Column:
        return bits([f"__{name}{i}" for i in range(n)])

    # Both tables are joined once, by merging, and each pair of rows gives all that is counted of it:
    # the pairs of columns that are equal, and which columns are filled.
    pairs = side(left, "x").hint("merge").join(side(right, "y"), key)
    pairs = pairs.select(*[F.array(*[F.col(f"__{name}{i}") for i in range(n)]).alias(name) for name in "xy"], filled("x").alias("x_bits"), filled("y").alias("y_bits"))
    places = F.sequence(F.lit(0), F.lit(n - 1))
    equal = F.flatten(F.transform("x", lambda v, i: F.transform(F.filter(places, lambda j: F.get("y", j) == v), lambda j: i * n + j)))
    none = F.lit(-1).cast("long")
    found = F.concat(
        F.transform(equal, lambda p: F.struct(p.alias("pair"), none.alias("x_bits"), none.alias("y_bits"))),
        F.array(F.struct(F.lit(-1).alias("pair"), F.col("x_bits"), F.col("y_bits"))),
    )
    tallied = stored(pairs.select(F.inline(found)).groupBy("pair", "x_bits", "y_bits").agg(F.count("*").alias("n")))
    agreeing = tallied.where("pair >= 0").select("pair", F.col("n").alias("equal"))
    counted = tallied.where("pair < 0").select("x_bits", "y_bits", "n")
    either = F.sum(F.col("n") * _bit("x_bits", F.col("i")).bitwiseOR(_bit("y_bits", F.col("j")))).alias("either")
    filled = _with_column_pairs(counted, n).groupBy("pair").agg(either)
    every = left.sparkSession.range(n * n).select(F.col("id").cast("int").alias("pair"))
    share = F.when(F.col("either") > 0, F.coalesce("equal", F.lit(0)) / F.col("either")).otherwise(0.0)
    shares = every.join(filled, "pair", "left").join(agreeing, "pair", "left").select(
        F.expr(f"pair div {n}").cast("int").alias("i"), F.expr(f"pair % {n}").alias("j"), F.coalesce(share, F.lit(0.0)).alias("agreement")
    )
    best = shares.groupBy("i").agg(F.max(F.struct("agreement", (-F.col("j")).alias("first"))).alias("b"))
    names = F.array(*map(F.lit, columns))
    return best.select(
        F.get(names, F.col("i")).alias("column_name"),
        F.get(names, -F.col("b.first")).alias("found_in"),
        "b.agreement",
        (F.col("i") != -F.col("b.first")).cast("int").alias("misnamed"),
    )
