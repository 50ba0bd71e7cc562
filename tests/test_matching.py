"""Orphan matching and rename resolution against brute-force versions in plain Python."""

from __future__ import annotations

import pytest

from reconcile.columns import POLICY_COLUMNS
from reconcile.operators import matching, renames
from reconcile.plans import feed
from reconcile.sources.tables import read_table


def brute_force_partners(left_rows, right_rows, min_equal=20):
    def fill(v):
        return "NULL" if v is None else v

    lkeys = {fill(r["rowkey"]) for r in left_rows}
    rkeys = {fill(r["rowkey"]) for r in right_rows}
    lo = [r for r in left_rows if fill(r["rowkey"]) not in rkeys and r["plcy_nb"] is not None]
    ro = [r for r in right_rows if fill(r["rowkey"]) not in lkeys and r["plcy_nb"] is not None]
    out = []
    for l in lo:
        best = None
        for r in ro:
            if r["plcy_nb"] != l["plcy_nb"]:
                continue
            eq = sum(fill(l[c]) == fill(r[c]) for c in POLICY_COLUMNS)
            cand = (-eq, fill(r["rowkey"]))
            if eq >= min_equal and (best is None or cand < best):
                best = cand
        if best is not None:
            out.append((fill(l["rowkey"]), best[1], l["plcy_nb"], -best[0]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphan_matching_equals_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    left = read_table(spark, d, "policy_extract_left").collect()
    right = read_table(spark, d, "policy_extract_right").collect()
    got = sorted(tuple(r) for r in feed.orphan_row_matching(spark, d).collect())
    assert got == brute_force_partners(left, right)


def test_bands_cover_every_close_pair():
    cols = [f"c{i}" for i in range(24)]
    groups = matching.bands(cols, 5)
    assert len(groups) == 6 and sorted(c for g in groups for c in g) == sorted(cols)
    assert matching.bands(cols, 30) == [[]]


def brute_force_resolution(rows):
    latest = {}
    for r in rows:
        cur = latest.get(r["old_rowkey"])
        if cur is None or (r["renamed_at"], r["new_rowkey"]) > cur:
            latest[r["old_rowkey"]] = (r["renamed_at"], r["new_rowkey"])
    nxt = {k: v[1] for k, v in latest.items()}
    out = {}
    for start in nxt:
        seen, cur, hops = {start}, nxt[start], 1
        while cur in nxt:
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
            cur, hops = nxt[cur], hops + 1
        out[start] = (cur, hops)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rename_resolution_equals_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = read_table(spark, d, "key_renames").collect()
    got = {r["old_rowkey"]: (r["final_rowkey"], r["hops"]) for r in feed.renamed_key_resolution(spark, d).collect()}
    assert got == brute_force_resolution(rows)


def test_rename_chains_and_cycles(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    rows = [
        ("a", "b", t), ("b", "c", t), ("c", "d", t), ("x", "y", t), ("y", "x", t), ("s", "s", t),
        ("m", "n1", t), ("m", "n2", t + dt.timedelta(days=1)), ("p", "q", t), ("p", "q", t),
    ]
    df = spark.createDataFrame(rows, "old_rowkey string, new_rowkey string, renamed_at timestamp_ntz")
    got = {r["old_rowkey"]: (r["final_rowkey"], r["hops"]) for r in renames.resolve_renames(df).collect()}
    assert got == {
        "a": ("d", 3), "b": ("d", 2), "c": ("d", 1), "x": (None, None), "y": (None, None),
        "s": (None, None), "m": ("n2", 1), "p": ("q", 1),
    }


def test_orphans_are_found_from_the_keys_alone(spark, monkeypatch):
    kept = []
    keep = matching.stored
    monkeypatch.setattr(matching, "stored", lambda df: kept.append(df.columns) or keep(df))
    schema = "rowkey string, plcy_nb string, a string"
    left = spark.createDataFrame([("k", "p", "1"), ("l", "p", "1"), ("l", "p", "1"), ("m", None, "1")], schema)
    found = matching.orphan_rows(left, left.where("rowkey = 'k'"), "rowkey", ["plcy_nb", "a"], "NULL", "plcy_nb")
    assert [tuple(r) for r in found.collect()] == [("l", "p", "1", 2)] and kept == [["rowkey", "__hash"]]
