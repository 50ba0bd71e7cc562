"""Where differences between two tables gather: stretches of neighbouring keys, and segments of units.

Both start from the versions of each key's row: how many rows of each side hold exactly the same
compared values. Counts of versions tell which pairs of rows differ, so the m·n pairs of a repeated
key are multiplied out of counts and never built, and a key with a large share of all rows is
counted in every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcile.columns import NULL_TOKEN
from reconcile.operators.prepare import qcol, resolve_name, sql_text
from reconcile.session import stored


def row_versions(
    left: DataFrame, right: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), key: str = "rowkey", null_token: str = NULL_TOKEN
) -> DataFrame:
    """Distinct rows of each key: key, version (a digest of `columns`), `keep`, left_rows and right_rows.

    Keys and values are cast to text and filled first. `keep` names some of `columns`.
    """

    def side(df: DataFrame, on_left: int) -> DataFrame:
        filled = {c: F.coalesce(qcol(resolve_name(df, c)).cast("string"), F.lit(null_token)) for c in (key, *columns)}
        version = F.unhex(F.sha2(F.to_json(F.array(*[filled[c] for c in columns])), 256))
        sides = F.lit(on_left).alias("__l"), F.lit(1 - on_left).alias("__r")
        return df.select(filled[key].alias(key), version.alias("version"), *[filled[c].alias(c) for c in keep], *sides)

    both = side(left, 1).unionByName(side(right, 0))
    return both.groupBy(key, "version", *keep).agg(F.sum("__l").alias("left_rows"), F.sum("__r").alias("right_rows"))


def difference_runs(left: DataFrame, right: DataFrame, columns: Sequence[str], key: str = "rowkey") -> DataFrame:
    """Longest sequences of neighbouring keys, in binary order, that all differ or lack a partner.

    Output: first_<key>, last_<key>, key_count, left_only_keys and right_only_keys. Two empty tables
    give no row. Keys are cut into ranges that are numbered side by side; a table of one row for each
    range then tells how many runs began before it and whether its first run began there too.
    """
    state = (
        row_versions(left, right, columns, key=key)
        .groupBy(key)
        .agg(F.count("version").alias("versions"), (F.sum("left_rows") > 0).alias("in_left"), (F.sum("right_rows") > 0).alias("in_right"))
        .select(key, "in_left", "in_right", (~F.col("in_left") | ~F.col("in_right") | (F.col("versions") > 1)).alias("differs"))
    )
    # The range of each key is written down, as it must not change between the two uses below.
    ranged = stored(state.repartitionByRange(key).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy(key)
    begins = F.col("differs") & ~F.coalesce(F.lag("differs").over(inside), F.lit(False))
    pieces = stored(
        ranged.withColumn("begins", begins.cast("long"))
        .withColumn("nth", F.sum("begins").over(inside))
        .groupBy("part", "nth")
        .agg(
            F.min(F.when(F.col("differs"), F.col(key))).alias("first"),
            F.max(F.when(F.col("differs"), F.col(key))).alias("last"),
            F.count_if("differs").alias("key_count"),
            F.count_if(~F.col("in_right")).alias("left_only_keys"),
            F.count_if(~F.col("in_left")).alias("right_only_keys"),
            F.max_by("differs", key).alias("ends_open"),
        )
    )
    # A range whose first key differs has no piece 0.
    parts = pieces.groupBy("part").agg(
        F.max("nth").alias("begun"), (F.min("nth") > 0).alias("starts_open"), F.max_by("ends_open", "nth").alias("ends_open")
    )
    in_order = Window.orderBy("part")
    goes_on = (F.col("starts_open") & F.coalesce(F.lag("ends_open").over(in_order), F.lit(False))).cast("long")
    earlier = F.coalesce(F.sum(F.col("begun") - F.col("goes_on")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.withColumn("goes_on", goes_on).select("part", (earlier - F.col("goes_on")).alias("offset"))
    return (
        pieces.where("key_count > 0")
        .join(offsets, "part")
        .groupBy((F.col("offset") + F.col("nth")).alias("run"))
        .agg(
            F.min("first").alias(f"first_{key}"), F.max("last").alias(f"last_{key}"),
            *[F.sum(c).alias(c) for c in ("key_count", "left_only_keys", "right_only_keys")],
        )
        .drop("run")
    )


def difference_hotspots(
    left: DataFrame, right: DataFrame, columns: Sequence[str], segment_by: Sequence[str], min_percent: int = 1, key: str = "rowkey"
) -> DataFrame:
    """How much more often pairs differ in segments given by one or two left values.

    Segments hold at least `min_percent` of all pairs. Output: segment_columns, segment_values, pairs,
    differing_pairs, and lift, the segment's share of differing pairs over that of all pairs (null if
    no pair differs). No pairs at all give no row.

    A segment of two values is never larger than that of either value, so only values that are
    frequent by themselves, at most 100 / `min_percent` for each column, are combined.
    """
    versions = stored(row_versions(left, right, columns, segment_by, key))
    partners = stored(versions.groupBy(key).agg(F.sum("right_rows").alias("partners")).where("partners > 0"))
    units = stored(
        versions.where("left_rows > 0")
        .join(partners, key)
        .groupBy(*segment_by)
        .agg(
            F.sum(F.col("left_rows") * F.col("partners")).alias("pairs"),
            F.sum(F.col("left_rows") * (F.col("partners") - F.col("right_rows"))).alias("differing"),
        )
    )
    total, differing = units.agg(F.coalesce(F.sum("pairs"), F.lit(0)), F.coalesce(F.sum("differing"), F.lit(0))).first()

    def counted(cells: DataFrame, *by: str) -> DataFrame:
        sums = cells.groupBy(*by).agg(F.sum("pairs").alias("pairs"), F.sum("differing").alias("differing_pairs"))
        return sums.where(F.col("pairs") * 100 >= F.lit(total * min_percent))

    cell = "named_struct('place', {}, 'value', {})".format
    single = units.select("pairs", "differing", F.expr(f"inline(array({', '.join(cell(i, f'`{c}`') for i, c in enumerate(segment_by))}))"))
    frequent = stored(counted(single, "place", "value"))
    values: dict[int, list[str]] = {}
    for place, value in frequent.select("place", "value").collect():  # at most 100 / min_percent for each column
        values.setdefault(place, []).append(value)
    cells = [
        f"CASE WHEN `{segment_by[i]}` IN ({', '.join(map(sql_text, found))}) THEN {cell(i, f'`{segment_by[i]}`')} END"
        for i, found in sorted(values.items())
    ]
    known = F.array_compact(F.array(*map(F.expr, cells))) if cells else F.expr(f"filter(array({cell(0, repr(''))}), x -> false)")
    pairs_of_cells = F.flatten(
        F.transform("cells", lambda a: F.transform(F.filter("cells", lambda b: b["place"] > a["place"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    double = counted(units.select("pairs", "differing", known.alias("cells")).select("pairs", "differing", F.inline(pairs_of_cells)), "a", "b")
    names = F.array(*map(F.lit, segment_by))
    segments = frequent.select(F.array(names[F.col("place")]).alias("segment_columns"), F.array("value").alias("segment_values"), "pairs", "differing_pairs")
    segments = segments.unionByName(
        double.select(
            F.array(names[F.col("a.place")], names[F.col("b.place")]).alias("segment_columns"),
            F.array("a.value", "b.value").alias("segment_values"), "pairs", "differing_pairs",
        )
    )
    overall = F.lit(differing / total if differing else None).cast("double")
    return segments.withColumn("lift", F.col("differing_pairs") / F.col("pairs") / overall)
