"""End-to-end jobs: CSV extracts in, comparison report out as CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reconcile.columns import KEY, NULL_TOKEN, POLICY_COLUMNS
from reconcile.operators import compare
from reconcile.sources import csv

# Part files the written report is spread over: small enough files for downstream readers.
REPORT_PARTITIONS = 1000


def diff_csv(
    spark: SparkSession,
    input1: str | Sequence[str],
    input2: str | Sequence[str],
    output: str,
    key: str = KEY,
    columns: Sequence[str] = POLICY_COLUMNS,
    partitions: int | None = REPORT_PARTITIONS,
    null_token: str = NULL_TOKEN,
    by_name: bool = True,
    keep_spaces: bool = True,
) -> None:
    """Compare two folders of CSV extracts and write the flat report as CSV files.

    Each file binds its own header by name (any column order, any case, with or without a
    byte-order mark); every value is text. The report holds the key and, per compared
    column, `c_x`, `c_y` and `c_matched`, and replaces whatever `output` held. An output
    folder that overlaps an input folder is refused, so a run can never destroy its input.
    `by_name=False` binds all files of a folder by position to the first header, and
    `keep_spaces=False` trims written values.
    """
    for given in [input1, input2]:
        for p in [given] if isinstance(given, str) else list(given):
            if csv.paths_overlap(csv.qualified_path(spark, p), csv.qualified_path(spark, output)):
                raise ValueError(f"output folder {output!r} overlaps input {p!r}")
    left = csv.read_csv(spark, input1, [key] + list(columns), by_name)
    right = csv.read_csv(spark, input2, [key] + list(columns), by_name)
    report = compare.diff_tables(left, right, key, columns, null_token=null_token, layout="flat")
    csv.write_csv(report, output, partitions=partitions, keep_spaces=keep_spaces)


def read_report(spark: SparkSession, output: str, columns: Sequence[str] = POLICY_COLUMNS) -> DataFrame:
    """Read a written report back, regrouping each column's fields into a struct with an int flag."""
    flat = csv.read_report_csv(spark, output)
    flags = {c + compare.MATCHED: flat[c + compare.MATCHED].cast("int") for c in columns}
    return compare.nest_report(flat.withColumns(flags), columns)
