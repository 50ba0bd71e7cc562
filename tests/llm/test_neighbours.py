"""Next documents in id order, on rows made up for the test."""

from __future__ import annotations

import pytest

from reconcile.llm import neighbours


@pytest.mark.parametrize("ids", [[], [7], [-5, 3], [*range(40), *range(900, 2000, 31), 10**15, 10**15 + 1]])
def test_next_documents(spark, monkeypatch, ids):
    monkeypatch.setattr(neighbours, "RANGE_DOCUMENTS", 9)
    rows = spark.createDataFrame([(i, f"text {i}") for i in reversed(ids)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.next_text) for r in neighbours.with_next(rows, ["text"]).collect()}
    assert got == {i: (f"text {i}", f"text {after}") for i, after in zip(ids, [*ids[1:], *ids[:1]], strict=True)}


def test_ranges_are_even_whatever_the_gaps(spark):
    rows = spark.range(1000).selectExpr("if(id = 999, 1000000000000, id) as doc_id")
    cuts = [100, 300, 500, 900]
    counts = rows.groupBy(neighbours.place_among(rows.doc_id, cuts).alias("part")).count().collect()
    assert {r.part: r["count"] for r in counts} == {0: 100, 1: 200, 2: 200, 3: 400, 4: 100}
