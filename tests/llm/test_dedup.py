"""Line dedup and n-gram groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reconcile.llm import jaccard_join, line_dedup, shingles, spot_signatures

SCHEMA = "doc_id long, text string, text_id string"


def near_copies(seed: int = 3) -> list[tuple]:
    """Texts with exact copies, near copies of several degrees, and odd rows."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        base = [pick.choice(words) for _ in range(pick.choice([4, 12, 60, 150]))]
        for _ in range(pick.choice([1, 2, 12])):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 4])):
                text[pick.randrange(len(text))] = pick.choice(words)
            rows.append(" ".join(text))
    rows += [None, "", " \t\n", "One", "ONE", "one two", "É a b c", "é a b c"]
    return [(i, text, "x") for i, text in enumerate(rows)]


def brute_groups(rows: list[tuple], length: int, num: int, den: int) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets, parent = {}, {}
    for i, text, _ in rows:
        words = [w for w in (text or "").translate(lower).replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[i] = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("length", "num", "den"), [(3, 9, 10), (5, 4, 5), (1, 1, 2)])
def test_groups_equal_brute_force(spark, length, num, den):
    rows = near_copies()
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA), length, num, den).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, length, num, den)


def test_groups_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_groups(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c", "x"), (5, "a b c", "x"), (5, "a b c", "x")], SCHEMA)
    got = jaccard_join.similar_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (5, 5), (5, 5)]
    assert jaccard_join.keep_one_of_each_group(rows).count() == 3


LINES = [
    (1, "Shared line of some length\nown", "x"),
    (2, "  shared LINE of some length\t\nshared line of some length\nkeep", "x"),
    (3, "shared line of some length", "x"),
    (4, "short\nshort", "x"),
    (5, None, "x"),
    (None, "shared line of some length", "x"),
]


def cleaned(index, rows) -> dict:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.clean(rows).collect()}


def test_lines_are_dropped_and_come_back(spark):
    rows = spark.createDataFrame(LINES, SCHEMA)
    index = line_dedup.LineIndex.build(rows)
    full = cleaned(index, rows)
    assert full[1] == ("own", 2, 1) and full[2] == ("keep", 3, 2)
    assert full[3] == ("shared line of some length", 1, 0) and full[5] == ("", 1, 0) and full[4][2] == 0
    assert full[None] == ("shared line of some length", 1, 0)
    fewer = index.delete(rows.where("doc_id = 3"))
    assert all(dropped == 0 for _, _, dropped in cleaned(fewer, rows.where("doc_id <> 3")).values())
    assert cleaned(fewer.insert(rows.where("doc_id = 3")), rows) == full
    assert index.clean(rows).columns == ["doc_id", "text_id", "text", "n_lines", "n_dropped"]


def test_filters_grow_with_the_repeated_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 50)
    rows = [(d, "\n".join(f"repeated line number {n:06}" for n in range(d % 5, 600, 5)) + f"\nown {d}", "x") for d in range(20)]
    few, more = (spark.createDataFrame(part, SCHEMA) for part in (rows[:5] + [(90 + i, rows[0][1], "x") for i in range(3)], rows[5:]))
    small = line_dedup.LineIndex.build(few, shards=2)
    grown = small.insert(more)
    assert small.shards == 3 and grown.shards == 12
    every = few.unionByName(more)
    assert cleaned(grown, every) == cleaned(line_dedup.LineIndex.build(every), every)
    assert cleaned(grown.delete(more), few) == cleaned(small, few)


def test_lines_beside_clashing_columns(spark):
    names = ["__gone", "gone", "row", "kept", "digest", "N_Lines"]
    rows = spark.createDataFrame(LINES, SCHEMA)
    wide = rows.select("*", *[F.lit(name).alias(name) for name in names])
    got = line_dedup.LineIndex.build(wide).clean(wide)
    assert got.columns == ["doc_id", "text_id", *names[:-1], "text", "n_lines", "n_dropped"]
    assert all(r[name] == name for r in got.collect() for name in names[:-1])
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == cleaned(line_dedup.LineIndex.build(rows), rows)


def test_empty_line_index(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.LineIndex.build(empty).clean(empty).collect() == []


def test_cuckoo_filter_keeps_members_through_deletions():
    members = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter.for_size(1500)  # too small on purpose, so some spill
    held.insert(members)
    held = line_dedup.CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(members).all()
    held.delete(members[:1000])
    assert held.contains(members[1000:]).all()
    assert held.contains(members[:1000]).mean() < 0.05


def test_spot_signatures(spark):
    body = "the quick fox of the brown wood is a friend to the small bear and the old owl in the hollow tree"
    rows = [(1, body, ""), (2, body, ""), (3, body + " now", ""), (4, "completely different words stand here", ""), (5, None, ""), (6, "the of", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    prints = {r.doc_id: r.s for r in frame.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()}
    assert prints[1] == prints[2] and prints[5] == [] and len(prints[6]) == 1
    members, pairs = spot_signatures.similar_documents(frame, 0.7)
    assert {r.doc_id: r.class_id for r in members.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    want = defaultdict(float)
    for a in (1, 3, 4, 6):
        for b in (1, 3, 4, 6):
            one, other = set(prints[a]), set(prints[b])
            if a < b and len(one & other) / len(one | other) >= 0.7:
                want[a, b] = len(one & other) / len(one | other)
    assert {tuple(sorted((r.class_id, r.other_id))): r.likeness for r in pairs.collect()} == pytest.approx(dict(want))


def test_signatures_cover_texts_without_common_words(spark):
    listed = [f"item{i}" for i in range(200)]
    half = listed[:100] + [f"other{i}" for i in range(100)]
    led = ["the", *listed]
    rows = [(i, " ".join(x), "") for i, x in enumerate((listed, half, listed[:-1] + ["last"], led, ["the", *half]))]
    prints = spark.createDataFrame(rows, SCHEMA).select("doc_id", spot_signatures.signatures(F.col("text")).alias("s"))
    whole = prints.where("doc_id = 0").select(F.col("s").alias("whole"))
    alike = {r.doc_id: r.x for r in prints.join(whole).select("doc_id", spot_signatures.likeness(F.col("s"), F.col("whole")).alias("x")).collect()}
    assert alike[0] == alike[3] == 1 and 0.9 < alike[2] < 1
    assert alike[1] == alike[4] == pytest.approx(1 / 3, abs=0.02)


def test_hashing_shingles_needs_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 977}" for j in range(400)) for i in range(2000)])
    tracemalloc.start()
    assert sum(1 for _ in shingles.shingle_sets(texts, 5)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
