"""Reading the named Parquet tables a reconciliation job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`.

    Parquet keeps filters and column pruning at the scan, so callers should select and
    filter on the returned frame rather than on a materialised copy.
    """
    return spark.read.parquet(table_path(data_dir, name))
