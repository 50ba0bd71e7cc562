"""Mixing the sources of a corpus to target weights.

The mix is a schedule of slots. Slot i looks up the point i·φ mod 1 (φ the golden ratio) among the
sources' cumulated weights. These points fill the unit interval more evenly than random ones, so
any stretch of the mix has every source close to its weight. Each source's documents are
shuffled, laid end to end and cut into blocks of equally many words, and the source's k-th slot
takes its k-th block, starting over when the source is used up.

The whole mix has as many words as the corpus. A source gets its share by weight, but at most
`max_repeats` times its own words; what it can't take goes to the others by weight.

No step gathers a source in one task: places in the shuffled order and slot numbers are running
sums, taken within small ranges and then over the ranges' totals. Everything is built from
DataFrame functions.

Defined results for odd input: documents without words, null or empty, take part with size 0;
null is a source of its own, the last; rows with a null or repeated doc_id are mixed each for
itself; an empty table gives an empty mix. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcile.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 1_000
#: Rows in one range of a running sum, about.
RANGE_ROWS = 20_000
#: Points are whole numbers below this, and this odd number is nearest to the golden ratio's share of them.
POINTS, GOLDEN = 1 << 31, 1_327_217_885


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _running_sum(rows: DataFrame, group: str, part: str, order: Sequence[str], value: Column) -> DataFrame:
    """`rows` with `before`: the sum of `value` over the group's rows that come earlier.

    `part` numbers ranges of the order; it is dropped.
    """
    rows = rows.withColumn("__value", value)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, part).agg(F.sum("__value").alias("__total"))
    offsets = totals.select(group, part, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    return placed.join(offsets, [group, part]).withColumn("before", F.col("__offset") + F.col("__within")).drop(
        part, "__value", "__offset", "__within"
    )


def _targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """`sources` (source, source_size) with number, weight and target; one row for each source.

    With the sources in the order in which a rising water level fills them, a source is full if
    its limit lies below the level that all later ones would share.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    numbered = sources.withColumn("number", number).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights)))).cast("double")
    )
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), "number")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = (everything - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    filled = numbered.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "number", "level"))).over(Window.partitionBy())
    return filled.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(shared["level"] * F.col("weight"))).drop("level", "full")


def _schedule(plan: DataFrame) -> DataFrame:
    """The slots of the mix: position, number (of the source) and k (the source's k-th slot, from 0)."""
    size = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("number")).first()
    total, cells = size[0], 1024 + 4 * size[1]
    upto = F.sum("slots").over(Window.orderBy("number"))
    # Bounds in points; each source is listed in all cells of the unit interval that it touches.
    bounds = plan.where("slots > 0").select(
        "number", F.floor((upto - F.col("slots")) / total * POINTS).alias("low"), F.floor(upto / total * POINTS).alias("high")
    ).where("low < high")
    cell = lambda point: F.floor(point * cells / POINTS)
    bounds = bounds.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))))
    point = F.pmod(F.pmod("position", F.lit(POINTS)) * GOLDEN, F.lit(POINTS))
    spark = plan.sparkSession
    drawn = spark.range(total).withColumnRenamed("id", "position").withColumn("point", point).withColumn("cell", cell(F.col("point")))
    drawn = drawn.join(bounds, "cell").where("low <= point and point < high").select("number", "position")
    ranked = _running_sum(drawn.withColumn("part", F.expr(f"position div {RANGE_ROWS}")), "number", "part", ["position"], F.lit(1))
    # Points come close to the wanted number of slots; slots beyond it go, and missing ones follow at the end.
    needed = plan.select("number", "slots")
    kept = ranked.join(needed, "number").where("before < slots").select("position", "number", F.col("before").alias("k"))
    found = drawn.groupBy("number").agg(F.count("position").alias("found"))
    missing = needed.join(found, "number", "left").withColumn("found", F.coalesce("found", F.lit(0))).where("found < slots")
    late = missing.select("number", F.explode(F.sequence("found", F.col("slots") - 1)).alias("k"))
    return kept.unionByName(late.select((F.lit(total) + F.col("k")).alias("position"), "number", "k"))


def _placed(documents: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their places in the shuffled sources, and what is planned for each source."""
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("shuffle"))
    sized = stored(sized)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    words = F.round("target").cast("long")
    rest = F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0)
    rounds = F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0)
    plan = stored(
        _targets(sources, weights, max_repeats)
        .withColumn("words", words)
        .withColumns({"blocks": blocks, "rounds": rounds, "rest": rest})
        .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    )
    parts = sized.count() // RANGE_ROWS + 1
    rows = sized.join(plan.select("source", "number"), sized["source"].eqNullSafe(plan["source"])).select("doc_id", "number", "size", "shuffle")
    part = F.expr(f"shiftrightunsigned(shuffle, 32) * {parts} div {1 << 32}L")
    # The order of negative hashes follows that of positive ones, as in the ranges.
    order = [F.shiftrightunsigned("shuffle", 32), "shuffle", "doc_id", "size"]
    return _running_sum(rows.withColumn("part", part), "number", "part", order, F.col("size")), plan


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix `documents` (doc_id, text, source) to `weights`, which repeat over the sources in order.

    Returns three tables. The spans of the mix: position (slots in order), number, start, doc_id,
    first_word and n_words; a slot's spans follow each other by `start`. The documents: doc_id,
    number, size and before, their place in the shuffled source. And the sources: source, number,
    source_size, weight, target.
    """
    placed, plan = _placed(documents, weights, max_repeats, block_words)
    placed = stored(placed.drop("shuffle"))
    end = F.col("before") + F.col("size")
    touched = F.sequence(F.expr(f"before div {block_words}"), F.expr(f"(before + size - 1) div {block_words}"))
    pieces = placed.where("size > 0").withColumn("block", F.explode(touched)).select(
        "number",
        "block",
        "doc_id",
        "before",
        F.greatest("before", F.col("block") * block_words).alias("start"),
        F.least(end, (F.col("block") + 1) * block_words).alias("stop"),
    )
    slots = _schedule(plan).join(plan.select("number", "blocks", "rounds", "rest"), "number").select(
        "position",
        "number",
        F.expr("k % blocks").alias("block"),
        # The last time through a source may end inside a block.
        F.when(F.expr("k div blocks = rounds"), F.col("rest")).alias("limit"),
    )
    stop = F.least("stop", "limit")
    spans = slots.join(pieces, ["number", "block"]).where(F.col("start") < stop).select(
        "position", "number", "start", "before", "doc_id", (F.col("start") - F.col("before")).alias("first_word"), (stop - F.col("start")).alias("n_words")
    )
    return spans, placed, plan


def words_taken(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target (its source's), taken."""
    spans, placed, plan = mix(documents, weights, max_repeats)
    # A document with words is known by its place in its source.
    taken = spans.groupBy("number", "before").agg(F.sum("n_words").alias("taken")).withColumn("has_words", F.lit(True))
    rows = placed.withColumn("has_words", F.col("size") > 0).join(taken, ["number", "before", "has_words"], "left")
    return rows.join(plan.select("number", "source_size", "target"), "number").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
