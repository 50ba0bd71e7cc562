"""CSV reading by header name, delivered-line parsing, and report writing."""

from __future__ import annotations

import csv as pycsv
import io
import os

import pytest

from reconcile.columns import EXTRACT_COLUMNS, POLICY_COLUMNS
from reconcile.operators import compare
from reconcile.plans import jobs


def write_text(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


def python_parse(line: str, names: list[str]) -> dict[str, str | None]:
    fields = next(pycsv.reader(io.StringIO(line)))
    values = {}
    for c in EXTRACT_COLUMNS:
        i = names.index(c) if c in names else -1
        v = fields[i] if 0 <= i < len(fields) else None
        values[c] = None if v == "" else v
    return values


def test_positional_report_binds_by_the_first_header_and_trims(spark, scratch):
    # Made-up extract files; b.csv swaps its columns, which binding by position doesn't notice.
    write_text(f"{scratch}/l/a.csv", "\ufeffROWKEY,V,W\n1,a,x\n")
    write_text(f"{scratch}/l/b.csv", "rowkey,w,v\n2,\" b, c \",y\n")
    write_text(f"{scratch}/r/a.csv", "rowkey,v,w\n1,a ,x\n2,\" b, c \",\u00a0y\n")
    jobs.diff_csv(spark, f"{scratch}/l", f"{scratch}/r", f"{scratch}/out", columns=["v", "w"], partitions=2, by_name=False, keep_spaces=False)
    got = sorted((r["rowkey"], tuple(r["v"]), tuple(r["w"])) for r in jobs.read_report(spark, f"{scratch}/out", ["v", "w"]).collect())
    assert got == [("1", ("a", "a", 0), ("x", "x", 1)), ("2", ("b, c", "b, c", 1), ("y", "\u00a0y", 0))]


def test_diff_csv_round_trip_and_overlap_guard(spark, scratch):
    cols = ["rowkey"] + POLICY_COLUMNS
    left_row = ["k1"] + [f"{i}" for i in range(25)]
    right_row = ["k1"] + [f"{i}" for i in range(24)] + ["X"]
    write_text(f"{scratch}/l/x.csv", ",".join(cols) + "\n" + ",".join(left_row) + "\n")
    write_text(f"{scratch}/r/y.csv", ",".join(reversed(cols)) + "\n" + ",".join(reversed(right_row)) + "\n")
    jobs.diff_csv(spark, f"{scratch}/l", f"{scratch}/r", f"{scratch}/out", partitions=4)
    back = jobs.read_report(spark, f"{scratch}/out").collect()
    assert len(back) == 1 and back[0]["pip_ded"]["matched"] == 0 and back[0]["mbi_ded"]["matched"] == 1
    with pytest.raises(ValueError, match="overlaps"):
        jobs.diff_csv(spark, f"{scratch}/l", f"{scratch}/r", f"{scratch}/l/report")
    flat = compare.flatten_report(jobs.read_report(spark, f"{scratch}/out"), POLICY_COLUMNS)
    assert len(flat.columns) == 76
