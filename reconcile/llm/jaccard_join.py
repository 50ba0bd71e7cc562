"""Groups of documents whose n-gram sets are similar, found by vertical partitioning.

N-grams are put into one global order and that order is cut into fragments. Every fragment is
worked on by itself, and the partial counts of a document, or of a pair, are summed afterwards.
No task ever needs whole documents of a group together. The join goes through these steps:

1. Documents with equal n-gram sets form a class, so exact copies are compared once.
2. Each fragment counts which of a set's n-grams occur in any other set. Two sets of Jaccard
   similarity t share at least t of their n-grams, so only sets whose sum reaches t go on.
3. With the rarest n-grams first, similar sets must share one of the first few. Sets that share
   one are candidates. They are first paired with the most central set at each n-gram, which
   joins large groups of near copies with few pairs, and then with whatever such pairs left
   apart. So a link is only skipped between sets that are already known to be connected.
4. The overlaps of candidate pairs are counted fragment by fragment and summed per pair.

Results are exact and don't depend on the order, the fragments or the order of the pairs.

Defined results for odd input: a null or empty text has no n-grams and is linked with nothing;
rows with a null doc_id are their own component (null); repeated rows are returned each. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.llm.shingles import set_id, shingle_sets
from reconcile.session import stored

#: N-grams that one fragment holds, about, while whole sets are counted.
FRAGMENT_NGRAMS = 3_000_000
#: N-grams that a task cuts into fragments together.
FLUSH_NGRAMS = 500_000
#: Fragments in which the overlaps of pairs are counted.
PAIR_FRAGMENTS = 8


def _fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of each n-gram: the order of hashes cut into equal ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)


def _describe(length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for s in shingle_sets(batch["text"], length)]
            sizes = pa.array([n for n, _ in found], pa.int64())
            ids = pa.array(np.array([i for _, i in found], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, ids], names=["doc_id", "n_shingles", "set_id"])

    return describe


def _cut(length: int, fragments: int):
    """Cut the sets of a task's documents into fragments.

    An n-gram that several of these sets hold is known to be shared and sent once, so a very
    common one costs a fragment one entry for each task, not one for each document.
    """
    names = ["fragment", "part", "sets", "counts", "known", "ngrams", "shared"]

    def flush(sets: dict[int, np.ndarray], part: int) -> pa.RecordBatch:
        part_id = (TaskContext.get().partitionId() << 32) + part
        ids = np.fromiter(sets, np.uint64, len(sets))
        hashes = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets.values()])
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        same = hashes[1:] == hashes[:-1]
        again, repeats = np.append(False, same), np.append(same, False)
        several = again | repeats
        bounds = np.searchsorted(_fragment_of(hashes, fragments), np.arange(fragments + 1))
        rows = []
        for f, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            low, whose, known = hashes[a:b].astype(np.uint32), owner[a:b], several[a:b]
            by_set = np.argsort(whose[~known], kind="stable")
            present = np.unique(whose)
            rows.append(
                (
                    f,
                    part_id,
                    ids[present].tobytes(),
                    np.bincount(whose[~known], minlength=len(ids))[present].astype(np.int32).tobytes(),
                    np.bincount(whose[known], minlength=len(ids))[present].astype(np.int32).tobytes(),
                    low[~known][by_set].tobytes(),
                    low[known & ~again[a:b]].tobytes(),
                )
            )
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size, part = {}, 0, 0
        for batch in batches:
            for found in shingle_sets(batch["text"], length):
                if len(found) and (key := int(set_id(found))) not in sets:
                    sets[key] = found
                    size += len(found)
                    if size >= FLUSH_NGRAMS:
                        yield flush(sets, part)
                        sets, size, part = {}, 0, part + 1
        if sets:
            yield flush(sets, part)

    return cut


def _column(rows: pd.DataFrame, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """In one fragment: how many of each set's n-grams another set holds too, one row for each part."""
    sets, counts = _column(rows, "sets", np.uint64), _column(rows, "counts", np.int32)
    ngrams, shared = _column(rows, "ngrams", np.uint32), _column(rows, "shared", np.uint32)
    found = _column(rows, "known", np.int32).copy()
    if len(ngrams):
        order = np.argsort(ngrams)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), counts)[order]
        ngrams = ngrams[order]
        starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        whose = sets[owner]
        # The same set may come from several tasks, so it is the sets that must differ.
        several = np.minimum.reduceat(whose, starts) != np.maximum.reduceat(whose, starts)
        several |= np.isin(ngrams[starts], shared)
        hit = np.repeat(several, np.diff(np.append(starts, len(ngrams))))
        found += np.bincount(owner[hit], minlength=len(sets)).astype(np.int32)
    ends = np.cumsum([len(s) // 8 for s in rows["sets"]])[:-1]
    return pd.DataFrame({"part": rows["part"], "sets": rows["sets"], "found": [x.tobytes() for x in np.split(found, ends)]})


def _sum_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The fragments' counts summed for each set of a part."""
    ids, place = np.unique(_column(rows, "sets", np.uint64), return_inverse=True)
    shared = np.bincount(place, _column(rows, "found", np.int32), len(ids))
    return pd.DataFrame({"set_id": ids.view(np.int64), "shared": shared.astype(np.int64)})


def _sets_of(length: int):
    """The n-grams of documents by fragment, for counting overlaps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, found in zip(batch["node"].to_pylist(), shingle_sets(batch["text"], length), strict=True):
                parts = np.split(found.view(np.int64), np.searchsorted(_fragment_of(found, PAIR_FRAGMENTS), np.arange(1, PAIR_FRAGMENTS)))
                kind = pa.list_(pa.list_(pa.int64()))
                columns = [pa.array([node], pa.int64()), pa.array([len(found)], pa.int64()), pa.array([parts], kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "parts"])

    return read


def _link_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of `links` (a, b) reaches.

    Each round takes the smallest label among a node's neighbours and then that label's own
    label, so distances shrink by half and more.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = step.join(jump, "component", "left").select("node", "before", F.least("component", F.coalesce("further", "component")).alias("component"))
        step = stored(step)
        labels = step.select("node", "component")
        if step.where("component != before").isEmpty():
            return labels


class _Similarity:
    """Bounds on sets with a Jaccard similarity of at least num / den, in whole numbers."""

    def __init__(self, num: int, den: int) -> None:
        self.num, self.den = num, den

    def prefix(self, size: Column) -> Column:
        """How many of its rarest n-grams a set needs to share one with every similar set."""
        return size - F.ceil(size * self.num / F.lit(self.den) - 1e-9) + 1

    def may_link(self, a: str, b: str) -> Column:
        """Whether sizes and the places of a shared n-gram allow two sets to be similar."""
        size_a, size_b, place_a, place_b = (F.col(f"{s}.{c}") for c in ("size", "place") for s in (a, b))
        before = F.least(place_a - F.col(f"{a}.single"), place_b - F.col(f"{b}.single"))
        most = 1 + before + F.least(size_a - place_a - 1, size_b - place_b - 1)
        return (F.least(size_a, size_b) * self.den >= F.greatest(size_a, size_b) * self.num) & self.links(most, size_a + size_b)

    def links(self, overlap: Column, sizes: Column) -> Column:
        return overlap * self.den >= (sizes - overlap) * self.num


def _rare_ngrams(sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """The first n-grams of each set in the order of rarity that other sets hold too.

    node, size, single (n-grams that no other set has, which come first), ngram, place.
    """
    listed = sets.select("node", "size", F.explode(F.flatten("parts")).alias("ngram"))
    often = stored(listed.groupBy("ngram").agg(F.count("node").alias("sets")).where("sets > 1"))
    common = listed.join(often, "ngram").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "ngram"))).alias("c"))
    single = (F.col("size") - F.size("c")).cast("int")
    first = F.slice("c", F.lit(1), F.greatest(similarity.prefix(F.col("size")).cast("int") - single, F.lit(0)))
    return common.select("node", "size", single.alias("single"), F.posexplode(first).alias("i", "n")).select(
        "node", "size", "single", "n.ngram", (F.col("i") + F.col("single")).alias("place")
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """The pairs (a, b) that are similar: overlaps are counted in each fragment and summed."""
    one, other = (sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    partial = F.zip_with("parts_a", "parts_b", lambda x, y: F.size(F.array_intersect(x, y)))
    overlap = F.aggregate(partial, F.lit(0), lambda total, n: total + n)
    sizes = F.col("size_a") + F.col("size_b")
    return pairs.join(one, "a").join(other, "b").where(similarity.links(overlap, sizes)).select("a", "b")


def _components_of(rare: DataFrame, links: DataFrame) -> DataFrame:
    """`rare` with the component that `links` put each set into so far."""
    return stored(rare.join(_link_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))


def _links(sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Links (a, b) between sets that connect all similar ones."""
    rare = stored(_rare_ngrams(sets, similarity))
    row = F.struct("node", "size", "single", "place").alias("x")

    def linked(candidates: DataFrame) -> DataFrame:
        pairs = candidates.select(F.least("x.node", "c.node").alias("a"), F.greatest("x.node", "c.node").alias("b")).distinct()
        return stored(_verified(pairs, sets, similarity))

    # The most central set at an n-gram is the one with the fewest n-grams of its own.
    centre = F.min(F.struct("single", "node", "size", "place")).alias("c")
    centres = stored(rare.groupBy("ngram").agg(centre, F.count("node").alias("n")).where("n > 1").select("ngram", "c"))
    beside = rare.select("ngram", row).join(centres, "ngram").where("x.node != c.node").where(similarity.may_link("x", "c"))
    links = linked(beside.groupBy("x.node").agg(F.min(F.struct("c", "x")).alias("m")).select("m.c", "m.x"))
    # Then the centres at a set's other n-grams, where they aren't connected with it yet.
    joined = _components_of(rare, links)
    centres = joined.groupBy("ngram").agg(
        F.min(F.struct("single", "node", "size", "place", "component")).alias("c"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    mixed = stored(centres.where("low != high").select("ngram", "c"))
    apart = joined.select("ngram", "component", row).join(mixed, "ngram").where("component != c.component")
    links = links.unionByName(linked(apart.where(similarity.may_link("x", "c"))))
    # What is still apart from most sets at an n-gram is compared with all that it isn't connected with.
    joined = _components_of(rare, links)
    sizes = joined.groupBy("ngram", "component").agg(F.count("node").alias("n"))
    main = sizes.groupBy("ngram").agg(F.max(F.struct("n", "component")).alias("m"), F.count("n").alias("parts")).where("parts > 1")
    main = stored(main.select("ngram", F.col("m.component").alias("main")))
    apart = joined.select("ngram", "component", row).join(main, "ngram").where("component != main")
    rest = joined.select("ngram", F.col("component").alias("other"), F.struct("node", "size", "single", "place").alias("c"))
    return links.unionByName(linked(apart.join(rest, "ngram").where("component != other").where(similarity.may_link("x", "c"))))


def similar_groups(documents: DataFrame, shingle_words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of `documents` (doc_id, text).

    Documents link when the Jaccard similarity of their n-gram sets is at least `num` / `den`.
    component_id is the smallest doc_id reachable over links, the document itself included.
    """
    similarity = _Similarity(num, den)
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    described = stored(rows.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_id long"))
    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node")))
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = total // FRAGMENT_NGRAMS + 1
    parts = rows.select("text").mapInArrow(
        _cut(shingle_words, fragments), "fragment int, part long, sets binary, counts binary, known binary, ngrams binary, shared binary"
    )
    found = parts.groupBy("fragment").applyInPandas(_count_shared, "part long, sets binary, found binary")
    sums = found.groupBy("part").applyInPandas(_sum_shared, "set_id long, shared long")
    shared = sums.groupBy("set_id").agg(F.max("shared").alias("shared"))
    near = classes.join(shared, "set_id").where(F.col("shared") * den >= F.col("n_shingles") * num).select("node")
    texts = rows.join(near, rows["doc_id"] == near["node"]).dropDuplicates(["node"]).select("node", "text")
    sets = stored(texts.mapInArrow(_sets_of(shingle_words), "node long, size long, parts array<array<long>>"))
    links = stored(_links(sets, similarity))
    classes = stored(classes.join(_link_components(links), "node", "left"))
    groups = classes.select("set_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return described.join(groups, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """`documents` without those that are similar to a kept one: each group keeps its smallest doc_id."""
    copies = similar_groups(documents, shingle_words, num, den).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")
