"""Finding benchmark items inside training documents.

An item is searched for in windows of as many words as the item has. A window can only resemble
an item if they share a run of five words, so windows are laid where such a run puts the two in
line. Each window gets a 64-bit SimHash of its weighted shingles (weight: how often the shingle
occurs). Fingerprints are cut into five blocks; two fingerprints that differ in at most 19 bits
differ in at most three bits of some block, so looking up every item block with up to three bits
flipped finds all fingerprints within that radius. A window is looked up only among items of the
length it was cut to. The candidates are then checked by their exact weighted Jaccard similarity. Everything is built from DataFrame functions.

Defined results for odd input: null texts count as empty and match nothing; items and documents
of fewer than five words have one shingle of all their words, so such items are found only as
whole documents; documents with a null id are never reported; repeated rows are reported once; an
empty table on either side gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.words import let, shingle_hashes
from reconcile.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
#: First bit and width of each block of a fingerprint.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def _bag(hashes: Column) -> Column:
    """Shingles numbered by occurrence, so that set operations respect how often each occurs."""
    return let(F.sort_array(hashes), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h))))


def _with_simhash(bags: DataFrame) -> DataFrame:
    """Add the 64-bit SimHash of `bag` to distinct rows of (bag_id, bag).

    Each sum counts two bits of the hashes: bit b in its lower and bit b + 32 in its upper half.
    """
    h = F.col("h")
    low_and_high = F.lit((1 << 32) + 1)
    sums = [F.sum(F.shiftrightunsigned(h, b).bitwiseAND(low_and_high)).alias(f"s{b}") for b in range(32)]
    votes = bags.select("bag_id", F.explode("bag").alias("h")).groupBy("bag_id").agg(F.count("h").alias("n"), *sums)
    bits = F.lit(0).cast("long")
    for b in range(32):
        for bit, count in ((b, F.col(f"s{b}").bitwiseAND(F.lit((1 << 32) - 1))), (b + 32, F.shiftrightunsigned(f"s{b}", 32))):
            bits = bits.bitwiseOR(F.shiftleft((count * 2 > F.col("n")).cast("long"), bit))
    return bags.join(votes.select("bag_id", bits.alias("simhash")), "bag_id")


def _blocks(simhash: Column, flips: int) -> Column:
    """(block, value) for each block of a fingerprint, with up to `flips` of its bits flipped."""

    def near(k: int, start: int, width: int) -> Column:
        value = F.shiftrightunsigned(simhash, start).bitwiseAND((1 << width) - 1).cast("int")
        masks = [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(width), n)]
        flipped = F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m))
        return F.transform(flipped, lambda v: F.struct(F.lit(k).alias("block"), v.alias("value")))

    return F.flatten(F.array(*(near(k, *block) for k, block in enumerate(BLOCKS))))


def _windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Windows that a shared shingle lines up with an item: doc_id, first_word, length (the item's), bag."""
    known = items.select(F.posexplode("hashes").alias("place", "h"), F.size("hashes").alias("length")).distinct()
    hashed = documents.select("doc_id", shingle_hashes(F.col("text"), SHINGLE_WORDS).alias("hashes"))
    spots = hashed.select("doc_id", F.posexplode("hashes").alias("at", "h")).join(known, "h")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    places = spots.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "length")).alias("places"))
    return documents.join(places, "doc_id").select(
        "doc_id", "places", shingle_hashes(F.col("text"), SHINGLE_WORDS).alias("hashes")
    ).select(
        "doc_id",
        F.explode(
            F.transform("places", lambda p: F.struct(p["start"].alias("first_word"), p["length"].alias("length"), F.slice("hashes", p["start"] + 1, p["length"]).alias("hashes")))
        ).alias("w"),
    ).select("doc_id", "w.first_word", "w.length", _bag(F.col("w.hashes")).alias("bag")).where(F.size("bag") > 0)


def find_leaks(documents: DataFrame, benchmark: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word, similarity.

    `documents` has doc_id and text, `benchmark` item_id and text. One row for each document
    and item, at the most similar window; `first_word` counts from 0.
    """
    items = benchmark.select("item_id", shingle_hashes(F.col("text"), SHINGLE_WORDS).alias("hashes")).where(F.size("hashes") > 0)
    rows = documents.where("doc_id is not null").select("doc_id", "text")
    windows = stored(_windows(rows, items).withColumn("bag_id", F.xxhash64("bag")))
    # Copies of a passage are fingerprinted and compared once.
    passages = stored(_with_simhash(windows.groupBy("bag_id").agg(F.first("bag").alias("bag"))))
    wanted = stored(_with_simhash(
        items.select(_bag(F.col("hashes")).alias("bag")).distinct().withColumn("bag_id", F.xxhash64("bag"))
    ).select(F.col("bag_id").alias("wanted_id"), F.col("bag").alias("wanted"), F.col("simhash").alias("wanted_simhash")))
    lengths = windows.select("bag_id", "length").distinct()
    flipped = F.inline(_blocks(F.col("wanted_simhash"), RADIUS // len(BLOCKS)))
    near = (
        passages.join(lengths, "bag_id")
        .select("bag_id", "simhash", "length", F.inline(_blocks(F.col("simhash"), 0)))
        # Flipping makes nearly 2,000 rows of an item, so neither side is ever broadcast.
        .join(wanted.select("wanted_id", "wanted_simhash", F.size("wanted").alias("length"), flipped).hint("merge"), ["length", "block", "value"])
        .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("wanted_simhash"))) <= RADIUS)
        .select("bag_id", "wanted_id")
        .distinct()
    )
    shared = F.size(F.array_intersect("bag", "wanted"))
    similar = (
        near.join(passages.select("bag_id", "bag"), "bag_id")
        .join(wanted.select("wanted_id", "wanted"), "wanted_id")
        .select("bag_id", "wanted_id", (shared / (F.size("bag") + F.size("wanted") - shared)).alias("similarity"))
        .where(F.col("similarity") >= at_least)
    )
    names = items.select("item_id", F.xxhash64(_bag(F.col("hashes"))).alias("wanted_id"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place")))
    return (
        windows.select("doc_id", "first_word", "bag_id")
        .join(similar.join(names, "wanted_id").select("bag_id", "item_id", "similarity"), "bag_id")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("b"))
        .select("doc_id", "item_id", (-F.col("b.place")).alias("first_word"), "b.similarity")
    )


def remove_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those that hold a benchmark item."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
