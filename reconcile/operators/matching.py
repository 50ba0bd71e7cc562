"""Pairing rows that found no key partner with their most similar counterpart.

Candidates must share a blocking column (the policy number) and agree on at least
`min_equal` of the compared columns. Instead of comparing every pair inside a block, which
is quadratic in a large policy, the other columns are split into `d + 1` bands, where `d`
is the number of disagreements allowed: by the pigeonhole principle two rows with at most
`d` differing columns agree on every column of at least one band. Joining on
(block, band values) for each band therefore finds every qualifying pair exactly, and
only rows that share a whole band are ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.operators.prepare import qcol, resolve_name
from reconcile.session import stored


def bands(columns: Sequence[str], allowed_differences: int) -> list[list[str]]:
    """Split `columns` round-robin into `allowed_differences + 1` bands (fewer if short)."""
    n = allowed_differences + 1
    if n > len(columns):
        return [[]]
    return [list(columns[i::n]) for i in range(n)]


def orphan_rows(
    df: DataFrame, other: DataFrame, key: str, columns: Sequence[str], null_token: str, block_column: str
) -> DataFrame:
    """Distinct rows of `df` whose filled key is absent from `other` and whose block value is
    not null, with filled values and their copy count.

    The keys that `other` lacks are found first, from the keys alone. A stored table of their hashes
    is small enough to broadcast as long as there are few, and keeps all other rows out of the shuffle.
    """
    fk = F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token))
    keys = df.where(qcol(resolve_name(df, block_column)).isNotNull()).select(fk.alias(key)).distinct()
    other_keys = other.select(F.coalesce(qcol(resolve_name(other, key)), F.lit(null_token)).alias(key)).distinct()
    lone = stored(keys.join(other_keys, key, "left_anti").select(key, F.xxhash64(key).alias("__hash")))
    filled = df.select(
        fk.alias(key),
        *[F.coalesce(qcol(resolve_name(df, c)), F.lit(null_token)).alias(c) for c in columns],
        qcol(resolve_name(df, block_column)).alias("__block"),
    ).where(F.col("__block").isNotNull()).drop("__block")
    likely = filled.join(lone.select("__hash"), F.xxhash64(key) == F.col("__hash"), "left_semi")
    orphans = likely.join(lone.select(key), key, "left_semi")
    return orphans.groupBy(key, *columns).agg(F.count(F.lit(1)).alias("__copies"))


def _similar_pairs(
    lo: DataFrame, ro: DataFrame, columns: list[str], others: list[str], allowed: int, block_column: str, min_equal: int, key: str
) -> DataFrame:
    """Pairs with at least `min_equal` equal columns, as l_ and r_ columns with the count in `__equal`."""
    lcols = [F.col(c).alias("l_" + c) for c in [key] + columns] + [F.col(c) for c in lo.columns if c == "__copies"]
    rcols = [F.col(c).alias("r_" + c) for c in [key] + columns]
    lsel, rsel = lo.select(*lcols), ro.select(*rcols)
    candidate_sets = []
    for band in bands(others, allowed):
        on = [F.col("l_" + block_column) == F.col("r_" + block_column)]
        on += [F.col("l_" + c) == F.col("r_" + c) for c in band]
        candidate_sets.append(lsel.join(rsel, reduce(lambda a, b: a & b, on), "inner"))
    candidates = reduce(lambda a, b: a.unionByName(b), candidate_sets).dropDuplicates(
        ["l_" + key, *["l_" + c for c in columns], "r_" + key, *["r_" + c for c in columns]]
    )
    equal = reduce(lambda a, b: a + b, [(F.col("l_" + c) == F.col("r_" + c)).cast("int") for c in columns])
    return candidates.select("*", equal.alias("__equal")).where(F.col("__equal") >= min_equal)


def best_partner(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    block_column: str = "plcy_nb",
    min_equal: int = 20,
    key: str = "rowkey",
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """For each left row whose key has no right partner, the most similar right orphan.

    Similarity is the number of `columns` (which include `block_column`) whose filled values
    are equal; candidates share a non-null block value. The best candidate with at least
    `min_equal` equal columns wins, ties broken by the smaller right key. One output row per
    left orphan row (repeats kept): left_rowkey, right_rowkey, block value, equal_columns.

    The orphans are found once and stored. Each band gets one of the columns with the most
    distinct values among them, so that few rows share a band by chance.
    """
    columns = list(columns)
    others = [c for c in columns if c != block_column]
    allowed = len(others) - (min_equal - 1)
    if allowed < 0:
        raise ValueError("min_equal exceeds the number of compared columns")
    lo = stored(orphan_rows(left, right, key, columns, null_token, block_column))
    ro = stored(orphan_rows(right, left, key, columns, null_token, block_column).drop("__copies"))
    if others:
        values = ro.agg(*[F.approx_count_distinct(qcol(c)).alias(c) for c in others]).first()
        others.sort(key=lambda c: -values[c])
    scored = _similar_pairs(lo, ro, columns, others, allowed, block_column, min_equal, key)
    best = scored.groupBy("l_" + key, *["l_" + c for c in columns], "__copies").agg(
        F.min(F.struct((-F.col("__equal")).alias("neg"), F.col("r_" + key).alias("rk"))).alias("__b")
    )
    out = best.select(
        F.col("l_" + key).alias("left_rowkey"),
        F.col("__b.rk").alias("right_rowkey"),
        F.col("l_" + block_column).alias(block_column),
        (-F.col("__b.neg")).cast("int").alias("equal_columns"),
        F.col("__copies"),
    )
    return out.select("*", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__one")).drop(
        "__copies", "__one"
    )


def one_to_one(
    left: DataFrame, right: DataFrame, columns: Sequence[str], block_column: str = "plcy_nb", min_equal: int = 20, key: str = "rowkey"
) -> DataFrame:
    """Pair rows of `left` with similar rows of `right`, each at most once; keys are unique on both sides.

    Candidates share a non-null block value and at least `min_equal` equal columns. They are
    settled as if one by one: more equal columns first, then the smaller left and right key. In
    each round, a candidate that comes first for both its rows is sure to be kept, and the other
    candidates of those rows go. So many are settled at once, and no pair would rather swap.
    """
    columns = list(columns)
    others = [c for c in columns if c != block_column]
    lo, ro = (
        stored(df.where(qcol(block_column).isNotNull()).select(key, *[F.coalesce(qcol(c), F.lit(NULL_TOKEN)).alias(c) for c in columns]))
        for df in (left, right)
    )
    values = ro.agg(*[F.approx_count_distinct(qcol(c)).alias(c) for c in others]).first()
    others.sort(key=lambda c: -values[c])
    pairs = _similar_pairs(lo, ro, columns, others, len(others) - (min_equal - 1), block_column, min_equal, key)
    rank = F.struct((-F.col("__equal")).alias("fewer"), F.col(f"l_{key}").alias("l"), F.col(f"r_{key}").alias("r"))
    open_ = stored(pairs.select(rank.alias("rank"), F.col(f"l_{block_column}").alias(block_column)))
    kept = []
    while not open_.isEmpty():
        firsts = [open_.groupBy(F.col(f"rank.{side}").alias(side)).agg(F.min("rank").alias("rank")) for side in "lr"]
        kept.append(stored(open_.join(firsts[0].select("rank"), "rank", "left_semi").join(firsts[1].select("rank"), "rank", "left_semi")))
        for side in "lr":
            open_ = open_.join(kept[-1].select(F.col(f"rank.{side}").alias("settled")), F.col(f"rank.{side}") == F.col("settled"), "left_anti")
        open_ = stored(open_)
    settled = reduce(lambda a, b: a.unionByName(b), kept, open_)
    return settled.select(F.col("rank.l").alias("left_rowkey"), F.col("rank.r").alias("right_rowkey"), block_column, (-F.col("rank.fewer")).alias("equal_columns"))
