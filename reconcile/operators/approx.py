"""Estimates that trade exactness for memory or time, each with a stated error bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.functions.text import cents_and_rest, is_plain_decimal
from reconcile.operators import compare
from reconcile.operators.prepare import qcol, resolve_name
from reconcile.operators.summaries import mismatch_count

# Relative standard deviation of the distinct-count sketch; 2% is four deviations away.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Sampling resolution: a key is kept when its hash falls in the first `rate` of this many buckets.
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_keys(tables: dict[str, DataFrame], key: str = "rowkey") -> DataFrame:
    """Per table: an estimate of its distinct non-null keys (HyperLogLog++, small memory)."""
    parts = [
        df.agg(F.approx_count_distinct(qcol(resolve_name(df, key)), DISTINCT_RSD).cast("double").alias("approx_keys"))
        .select(F.lit(side).alias("side"), "approx_keys")
        for side, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amount_delta_quantiles(
    report: DataFrame, column: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of right − left for pairs where both values are plain numerals."""
    x, y = qcol(column).getField("x"), qcol(column).getField("y")
    both = is_plain_decimal(x) & is_plain_decimal(y)
    (x_cents, x_rest), (y_cents, y_rest) = (cents_and_rest(F.when(both, v)) for v in (x, y))
    deltas = report.where(both).select(
        F.round((y_cents - x_cents).cast("double") + (y_rest - x_rest).cast("double"), 10).alias("delta")
    )
    qs = [float(q) for q in quantiles]
    est = deltas.agg(F.percentile_approx("delta", qs, QUANTILE_ACCURACY).alias("__v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__v").alias("delta_at_q")))
    )


def key_sample(key: Column, rate: float, seed: int) -> Column:
    """True for about `rate` of all keys, decided independently per key by a seeded hash."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SAMPLE_BUCKETS)) < F.lit(int(round(rate * SAMPLE_BUCKETS)))


def sampled_mismatch_rates(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    rate: float = 0.01,
    seed: int = 17,
    key: str = "rowkey",
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Mismatch rate per column over all pairs of a hash sample of the filled keys.

    The sample predicate depends only on the key, so both sides are filtered before the
    join and the shuffle carries about `rate` of the rows.
    """
    def keep(df: DataFrame) -> DataFrame:
        return df.where(key_sample(F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token)), rate, seed))

    report = compare.diff_tables(keep(left), keep(right), key, columns, null_token)
    aggs = [F.count(F.lit(1)).alias("__pairs")]
    aggs += [F.count(F.when(qcol(c).getField("matched") == 0, 1)).alias(f"__b{i}") for i, c in enumerate(columns)]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("__pairs").alias("sampled_pairs"),
                F.when(F.col("__pairs") > 0, F.col(f"__b{i}") / F.col("__pairs")).alias("est_mismatch_rate"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return report.agg(*aggs).select(F.inline(rows))


def row_fingerprint(values: Sequence[Column]) -> tuple[Column, Column]:
    """A 96-bit fingerprint of a row's values: two independent hashes of the column sequence."""
    return F.xxhash64(*values), F.hash(F.lit("fp"), *values).cast("long")


def hashed_row_diff(
    left: DataFrame, right: DataFrame, columns: Sequence[str], key: str = "rowkey", null_token: str = NULL_TOKEN
) -> DataFrame:
    """Keys with at least one differing pair, found by comparing row fingerprints.

    Each side is reduced per key to the smallest and largest value of each hash, four long
    columns aggregated in a hash table with map-side combining, so only one small row per
    key crosses the join. A key has a differing pair unless both sides hold a single
    fingerprint and it is the same one.
    """
    def per_key(df: DataFrame, tag: str) -> DataFrame:
        vals = [F.coalesce(qcol(resolve_name(df, c)), F.lit(null_token)) for c in columns]
        h1, h2 = row_fingerprint(vals)
        fk = F.coalesce(qcol(resolve_name(df, key)), F.lit(null_token)).alias(key)
        return df.select(fk, h1.alias("__h1"), h2.alias("__h2")).groupBy(key).agg(
            F.min("__h1").alias(f"{tag}_lo1"), F.max("__h1").alias(f"{tag}_hi1"),
            F.min("__h2").alias(f"{tag}_lo2"), F.max("__h2").alias(f"{tag}_hi2"),
        )

    both = per_key(left, "l").join(per_key(right, "r"), key, "inner")
    same = F.lit(True)
    for i in ("1", "2"):
        lo_l, hi_l, lo_r, hi_r = (F.col(f"{t}_{b}{i}") for t, b in (("l", "lo"), ("l", "hi"), ("r", "lo"), ("r", "hi")))
        same = same & (lo_l == hi_l) & (lo_r == hi_r) & (lo_l == lo_r)
    return both.where(~same).select(key)


# Policies that the frequent-items sketch tracks; its estimates are then within 0.1% of the total.
HEAVY_TRACKED = 10_000


def heavy_policies(report: DataFrame, columns: Sequence[str], share: float = 0.01, policy_column: str = "plcy_nb") -> DataFrame:
    """Policies carrying at least `share` of all mismatched cells, with estimated cell counts.

    One aggregate over the mismatched cells gives both their number and Spark's frequent-items
    sketch, whose size is fixed. Estimates are never low, so no heavy policy is missed.
    """
    weights = report.select(qcol(policy_column).getField("x").alias("__p"), mismatch_count(columns).cast("int").alias("__w"))
    cells = weights.where("__w > 0").select("__p", F.explode(F.sequence(F.lit(1), F.col("__w"))))
    most = int(1 / share) + 1
    found = cells.agg(F.count(F.lit(1)).alias("__total"), F.expr(f"approx_top_k(__p, {most}, {HEAVY_TRACKED})").alias("__top"))
    return found.select("__total", F.inline("__top").alias("__item", "__count")).where(F.col("__count") >= share * F.col("__total")).select(
        F.col("__item").alias(policy_column), F.col("__count").cast("double").alias("est_cells")
    )
