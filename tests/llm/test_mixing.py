"""Mixing sources to weights, against targets found by raising a water level step by step."""

from collections import Counter, defaultdict

import pytest

from reconcile.llm.mixing import mix, words_taken

SCHEMA = "doc_id long, text string, source string, extra int"


def water_level(sizes: list[int], weights: list[float], repeats: int) -> list[float]:
    """Targets by bisection of the level at which all words are dealt out."""
    low, high = 0.0, repeats * sum(sizes) + 1.0
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(w * level, repeats * s) for s, w in zip(sizes, weights, strict=True))
        low, high = (level, high) if total < sum(sizes) else (low, level)
    return [min(w * high, repeats * s) for s, w in zip(sizes, weights, strict=True)]


def corpus() -> list[tuple]:
    rows = [(i, "w " * (i % 37), "big", 0) for i in range(600)]
    rows += [(1000 + i, "a\tb \x0b c\x85d " * 5, "mid", 0) for i in range(60)]
    rows += [(2000, "only three words", "tiny", 0), (2001, None, "void", 0), (2002, "", "void", 0), (2003, "x " * 5_000, None, 1)]
    return rows + [(None, "no id here", "mid", None)] * 2


def test_each_source_gets_its_target_and_reruns_agree(spark):
    rows = corpus()
    found = words_taken(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_id = {i: s for i, _, s, _ in rows}
    taken, sizes, targets = Counter(), Counter(), {}
    for row in found:
        source = by_id[row["doc_id"]]
        taken[source] += row["taken"]
        sizes[source] += row["size"]
        targets[source] = row["target"]
        assert row["taken"] <= 3 * row["size"]
    assert all(row["source_size"] == sizes[by_id[row["doc_id"]]] for row in found)
    order = ["big", "mid", "tiny", "void", None]
    wanted = water_level([sizes[s] for s in order], [5, 2, 1, 5, 2], 3)
    assert [targets[s] for s in order] == pytest.approx(wanted, abs=1e-6)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    again = words_taken(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).collect()
    assert Counter(again) == Counter(found)


def test_spans_are_whole_slots_spread_evenly(spark):
    rows = [(i, "word " * 40, f"s{i % 3}", 0) for i in range(900)]
    spans, _, _ = mix(spark.createDataFrame(rows, SCHEMA), weights=(6, 3, 1), block_words=100)
    slots, source = defaultdict(list), {}
    for row in spans.collect():
        slots[row["position"]].append((row["start"], row["first_word"], row["n_words"], row["doc_id"]))
        source[row["position"]] = row["number"]
    assert sum(n for parts in slots.values() for _, _, n, _ in parts) == 36_000
    for parts in slots.values():
        parts.sort()
        assert sum(n for _, _, n, _ in parts) <= 100
        assert all(0 <= first and first + n <= 40 for _, first, n, _ in parts)
        assert all(a[0] + a[2] == b[0] for a, b in zip(parts, parts[1:]))
    # Any stretch of the mix keeps the weights, to within a few slots.
    for start in range(0, 300, 50):
        seen = Counter(source[p] for p in range(start, start + 50) if p in source)
        assert abs(seen[0] - 30) <= 3 and abs(seen[1] - 15) <= 3 and abs(seen[2] - 5) <= 3


def test_empty_table_and_texts_without_words(spark):
    assert words_taken(spark.createDataFrame([], SCHEMA)).collect() == []
    found = words_taken(spark.createDataFrame([(1, None, None, 0), (2, " \n", "a", 0)], SCHEMA)).collect()
    assert sorted((r["doc_id"], r["size"], r["target"], r["taken"]) for r in found) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
