"""CSV files whose quoted fields hold line breaks, read in parallel.

A line break ends a record only outside quotes, that is, where an even number of quotes precedes
it in the file. Reading splits files anywhere, so a split can't know by itself where it stands.
Each split therefore counts its quotes first. Running sums over the few splits of a file tell
each one how many came before, and from then on every line knows whether it continues a record.
Lines of one record are put together again wherever they were read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconcile.session import stored
from reconcile.sources.csv import header_names, split_fields


def _before(lines: DataFrame, value: Column) -> DataFrame:
    """`lines` with `before`: the sum of `value` over all earlier lines of the file."""
    lines = lines.withColumn("value", value)
    splits = lines.groupBy("file", "split").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("within", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return counted.join(offsets, ["file", "split"]).withColumn("before", F.col("offset") + F.col("within")).drop("value", "within", "offset")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files under `path`: file, record (from 0, the header) and its text."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = stored(lines.withColumnRenamed("value", "line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    begins = _before(lines, quotes).withColumn("begins", (F.col("before") % 2 == 0).cast("int")).drop("before")
    numbered = _before(begins, F.col("begins")).withColumn("record", F.col("before") + F.col("begins") - 1)
    together = F.array_sort(F.collect_list(F.struct("split", "place", "line")))
    return numbered.groupBy("file", "record").agg(F.array_join(together["line"], "\n").alias("text"))


def field_value(field: Column) -> Column:
    """A field without its quotes; an empty one is null."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def read_multiline_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of all CSV files under `path`, bound by each file's header; every value is text, exactly as written.

    Commas separate fields, a line feed ends a record, and quotes inside quoted fields are
    doubled. A column that a file lacks is null.
    """
    records = stored(read_records(spark, path))
    headers = stored(records.where("record = 0").select("file", header_names(F.col("text")).alias("names")))
    rows = records.where("record > 0").join(headers, "file").select("names", split_fields(F.col("text")).alias("fields"))
    places = F.transform(F.array(*[F.lit(c.lower()) for c in columns]), lambda c: F.array_position("names", c).cast("int") - 1)
    rows = rows.select("fields", places.alias("places"))
    return rows.select(
        *[F.when(F.get("places", F.lit(i)) >= 0, field_value(F.get("fields", F.get("places", F.lit(i))))).alias(c) for i, c in enumerate(columns)]
    )
