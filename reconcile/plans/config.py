"""The compared-column configuration table: report position, group and value kind per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcile.columns import POLICY_COLUMNS
from reconcile.sources.tables import read_table

CONFIG_TABLE = "compare_columns"


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONFIG_TABLE)


def column_kinds(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Compared column -> value kind, in report order.

    The configuration decides the shape of the plan (which rule each column's flag uses),
    so it is read on the driver. It holds one row per compared column; a longer table is
    rejected rather than collected.
    """
    info = column_info(spark, data_dir).select("column_name", "report_position", "value_kind")
    rows = info.limit(len(POLICY_COLUMNS) + 1).collect()
    if len(rows) > len(POLICY_COLUMNS):
        raise ValueError(f"{CONFIG_TABLE} lists more columns than an extract compares")
    rows.sort(key=lambda r: r["report_position"])
    unknown = [r["column_name"] for r in rows if r["column_name"] not in POLICY_COLUMNS]
    if unknown:
        raise ValueError(f"{CONFIG_TABLE} names columns that are not compared: {unknown}")
    return {r["column_name"]: r["value_kind"] for r in rows}
