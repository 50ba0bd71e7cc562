"""Keys that a single typing error may have parted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.columns import KEY
from reconcile.session import stored


def _without(key: Column, place: Column) -> Column:
    return F.concat(F.substr(key, F.lit(1), place - 1), F.substr(key, place + 1, F.length(key)))


def one_edit_apart(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Pairs of a left-only and a right-only key that one inserted, removed or replaced character makes equal.

    Keys one replacement apart are equal without the character at that place, and keys one
    insertion apart are equal once the longer one loses a character. So each key is listed with
    every single character left out, and equal remains are joined instead of comparing all keys.
    Only hashes of the remains are joined, and matches are then compared as text.
    """
    ours, theirs = (df.select(F.col(f"`{key}`").alias("k")).where("k is not null").distinct() for df in (left, right))
    only = [stored(a.join(b, "k", "left_anti")) for a, b in ((ours, theirs), (theirs, ours))]

    def remains(keys: DataFrame, name: str) -> DataFrame:
        places = F.when(F.length("k") > 0, F.sequence(F.lit(1), F.length("k"))).otherwise(F.array().cast("array<int>"))
        return keys.select(F.col("k").alias(name), F.explode(places).alias("place")).withColumn("rest", F.xxhash64(_without(F.col(name), F.col("place"))))

    def whole(keys: DataFrame, name: str) -> DataFrame:
        return keys.select(F.col("k").alias(name), F.xxhash64("k").alias("rest"))

    a, b = remains(only[0], "left_rowkey"), remains(only[1], "right_rowkey")
    place, one, other = F.col("place"), F.col("left_rowkey"), F.col("right_rowkey")
    replaced = a.join(b, ["place", "rest"]).where(_without(one, place) == _without(other, place))
    removed = a.join(whole(only[1], "right_rowkey"), "rest").where(_without(one, place) == other)
    inserted = b.join(whole(only[0], "left_rowkey"), "rest").where(_without(other, place) == one)
    names = ["left_rowkey", "right_rowkey"]
    return replaced.select(names).union(removed.select(names)).union(inserted.select(names)).distinct()
