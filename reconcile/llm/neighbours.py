"""Each document beside the one with the next larger id, without ordering the whole table at once.

Documents are cut into ranges of about equal size, whatever the gaps between their ids. Each range
is ordered by itself, so no task holds more than a range.

Defined results for odd input: the last document's neighbour is the first, also where there is only
one. Ids aren't repeated. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of ids that are ordered separately, at most; as many rows are broadcast.
RANGES = 10_000
#: Documents in a range, on average.
RANGE_DOCUMENTS = 1_000


def place_among(value: Column, bounds: Sequence[int]) -> Column:
    """How many of the ascending `bounds` aren't larger than `value`, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    known = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")

    def search(found: Column, step: Column) -> Column:
        return F.when(F.get(known, found + step - 1) <= value, found + step).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), search) if steps else F.lit(0)


def with_next(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`doc_id` and `columns` of each document, and as next_<column> those of the next one.

    The first document of each range is also sent to the range before it, so each range finds all
    its next documents by itself.
    """
    ranges = min(RANGES, documents.count() // RANGE_DOCUMENTS + 1)
    cuts = documents.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges) if ranges > 1 else []
    part = place_among(F.col("doc_id"), sorted({int(cut) for cut in cuts}))
    firsts = documents.groupBy(part.alias("part")).agg(F.min("doc_id").alias("doc_id"))
    # One row for each range, so this window is small whatever the table's size.
    order = Window.orderBy("part")
    last_part = F.last("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = firsts.select("doc_id", F.coalesce(F.lag("part").over(order), last_part).alias("before"))
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))
    placed = documents.join(F.broadcast(before), "doc_id", "left").withColumn("at", F.explode(F.array_compact(F.array(own, guest))))
    following = Window.partitionBy("part").orderBy("guest", "doc_id")
    beside = [F.lead(c).over(following).alias(f"next_{c}") for c in columns]
    return placed.select("doc_id", *columns, "at.part", "at.guest").select("*", *beside).where("not guest").drop("part", "guest")
