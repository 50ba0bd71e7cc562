"""Streaming jobs over the change feed: windowed counts, the current right table, the report.

Every job reads the feed as a file stream, keeps its progress in a checkpoint folder, and
writes each micro-batch to a folder named after the batch id with overwrite, so a batch
replayed after a failure rewrites the same rows: nothing is lost or applied twice.

Watermarks need an instant, while the feed's times are zone-less wall clocks; they are
mapped to instants through epoch microseconds, which is independent of the session zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reconcile.columns import KEY, NULL_TOKEN
from reconcile.operators import compare
from reconcile.operators.changes import DELETE, LATE_AFTER_HOURS, apply_changes, is_late
from reconcile.operators.prepare import qcol

_EPOCH = dt.datetime(1970, 1, 1)
BATCH = "batch_id"
#: Column and number of the folders that a refreshed report keeps its left rows in.
FOLDER, LEFT_FOLDERS = "key_folder", 256


def change_schema(columns: Sequence[str]) -> str:
    cols = ", ".join(f"{c} string" for c in columns)
    return f"change_id bigint, rowkey string, op string, changed_at timestamp_ntz, loaded_at timestamp_ntz, {cols}"


def read_change_stream(spark: SparkSession, source: str, columns: Sequence[str], max_files: int | None = None) -> DataFrame:
    """The change files under `source` as a stream, in arrival order of the files."""
    reader = spark.readStream.schema(change_schema(columns)).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def as_instant(wall: Column) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall clock."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), wall))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of `as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def windowed_change_counts(changes: DataFrame, window: str = "1 hour", lateness_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Count changes per event-time window and operation, each change_id once.

    A change that arrives more than `lateness_hours` after it happened is not counted. The
    watermark trails the latest event time by the same delay, so once it passes a window's
    end no countable change can still arrive for it and the window is emitted, once, in
    append mode. Rows without a change_id are heartbeats: they move event time forward
    (closing quiet windows) and are never counted. The filter names the event time so it
    stays above the watermark and heartbeats reach it.
    """
    event = as_instant(F.col("changed_at"))
    countable = F.col("change_id").isNotNull() & ~is_late(F.col("changed_at"), F.col("loaded_at"), lateness_hours)
    counted = (
        changes.withColumn("__event", event)
        .withWatermark("__event", f"{lateness_hours} hours")
        .where(F.when(F.col("__event").isNotNull(), countable).otherwise(F.lit(False)))
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("__event", window).alias("__w"), F.upper(F.col("op")).alias("op"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return counted.select(
        as_wall_clock(F.col("__w.start")).alias("window_start"),
        as_wall_clock(F.col("__w.end")).alias("window_end"),
        "op",
        "changes",
    )


def start_windowed_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, columns: Sequence[str], available_now: bool = True
) -> StreamingQuery:
    """Run `windowed_change_counts` from `source` into a Parquet folder (exactly-once file sink)."""
    counts = windowed_change_counts(read_change_stream(spark, source, columns))
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per rowkey, the deciding change among `changes` (latest changed_at, then larger change_id).

    The maximum over the results of several batches is that of all their changes, so a stream
    needs no state for it, and a redelivered or older change changes nothing.
    """
    best = F.max(F.struct(F.col("changed_at"), F.col("change_id"), F.upper(F.col("op")).alias("op"), *[qcol(c) for c in columns]))
    return changes.where(F.col("change_id").isNotNull()).groupBy("rowkey").agg(best.alias("__c")).select(
        "rowkey", "__c.changed_at", "__c.change_id", "__c.op", *[F.col("__c").getField(c).alias(c) for c in columns]
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def start_change_apply(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, columns: Sequence[str],
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the right table current: each batch writes the keys it changed with their latest change.

    The table is the base extract plus these per-batch upserts (see `current_table`), so a
    batch costs work in proportion to the changes it carries, not to the table.
    """
    changes = read_change_stream(spark, source, columns, max_files)
    _write_batch(latest_changes(spark.createDataFrame([], changes.schema), columns), f"{table_root}/changes", -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(latest_changes(batch, columns), f"{table_root}/changes", batch_id)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def applied_changes(spark: SparkSession, table_root: str, columns: Sequence[str]) -> DataFrame:
    """The deciding change per key over every batch written so far."""
    batches = spark.read.parquet(f"{table_root}/changes").drop(BATCH)
    best = F.max(F.struct("changed_at", "change_id", "op", *[qcol(c) for c in columns]))
    return batches.groupBy("rowkey").agg(best.alias("__c")).select(
        "rowkey", "__c.changed_at", "__c.change_id", "__c.op", *[F.col("__c").getField(c).alias(c) for c in columns]
    )


def current_table(spark: SparkSession, base: DataFrame, table_root: str, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """The right table now: the base extract with every applied change upserted."""
    return apply_changes(base, applied_changes(spark, table_root, columns), columns, key)


def _right_rows_for(latest: DataFrame, base_right: DataFrame, columns: Sequence[str], key: str, null_token: str) -> DataFrame:
    """Right rows of the filled keys a batch touched, after its changes.

    A changed key's rows are its change image unless deleted. The filled key NULL also
    covers right rows whose key is null, which changes never replace.
    """
    images = latest.where(F.col("op") != F.lit(DELETE)).select(F.col("rowkey").alias(key), *[qcol(c) for c in columns])
    null_touched = latest.where(F.col("rowkey") == F.lit(null_token)).select(F.count(F.lit(1)) > 0).scalar()
    null_rows = base_right.where(qcol(key).isNull() & null_touched).select(qcol(key), *[qcol(c) for c in columns])
    return images.unionByName(null_rows)


def _folder_of(filled_key: Column) -> Column:
    return F.pmod(F.xxhash64(filled_key), F.lit(LEFT_FOLDERS)).cast("int")


def _has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stream has started from this checkpoint folder before."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/metadata")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def start_report_refresh(
    spark: SparkSession,
    left: DataFrame,
    base_right: DataFrame,
    source: str,
    report_root: str,
    checkpoint: str,
    columns: Sequence[str],
    key: str = KEY,
    null_token: str = NULL_TOKEN,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the comparison report of `left` against the changing right table current.

    Before the first batch, the base report is written, and the left rows in folders by a hash
    of their key; a restart finds both. Each batch then writes, for the keys its changes
    touched, the list of those keys and their new report rows, reading only the folders of the
    left table that hold such keys. `current_report` replaces the rows of every touched key by
    those of the batch that brought its deciding change, so no batch needs the changes of earlier ones.
    """
    base_path, left_path = f"{report_root}/base", f"{report_root}/left"
    foldered = left.select(qcol(key), *[qcol(c) for c in columns], _folder_of(F.coalesce(qcol(key), F.lit(null_token))).alias(FOLDER))
    if not _has_progress(spark, checkpoint):
        compare.diff_tables(left, base_right, key, columns, null_token=null_token).write.mode("overwrite").parquet(base_path)
        # Rebalancing gives small folders one file each and spreads a large one over several tasks.
        foldered.hint("rebalance", F.col(FOLDER)).write.mode("overwrite").partitionBy(FOLDER).parquet(left_path)
    stored_left = spark.read.schema(foldered.schema).parquet(left_path)
    changes = read_change_stream(spark, source, columns, max_files)
    _write_batch(latest_changes(spark.createDataFrame([], changes.schema), columns), f"{report_root}/touched", -1)
    _write_batch(spark.read.parquet(base_path).limit(0), f"{report_root}/patches", -1)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch's latest changes are written first and the rest reads that copy, so they are found once.
        _write_batch(latest_changes(batch, columns), f"{report_root}/touched", batch_id)
        latest_now = spark.read.parquet(f"{report_root}/touched/{BATCH}={batch_id}")
        touched = latest_now.select(F.col("rowkey").alias("__touched")).distinct()
        right_rows = _right_rows_for(latest_now, base_right, columns, key, null_token)
        folders = [row[0] for row in touched.select(_folder_of(F.col("__touched"))).distinct().collect()]  # LEFT_FOLDERS at most
        left_rows = stored_left.where(F.col(FOLDER).isin(folders)).join(touched,F.coalesce(qcol(key), F.lit(null_token)) == F.col("__touched"), "left_semi")
        patch = compare.diff_tables(left_rows, right_rows, key, columns, null_token=null_token)
        _write_batch(patch, f"{report_root}/patches", batch_id)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_report(spark: SparkSession, report_root: str, key: str = KEY) -> DataFrame:
    """The refreshed report: base rows of untouched keys, and each touched key's rows after its deciding change."""
    base = spark.read.parquet(f"{report_root}/base")
    touched = spark.read.parquet(f"{report_root}/touched").groupBy(F.col("rowkey").alias("__k"))
    last_touch = touched.agg(F.max(F.struct("changed_at", "change_id", BATCH)).alias("__last")).select("__k", F.col(f"__last.{BATCH}").alias("__b"))
    patches = spark.read.parquet(f"{report_root}/patches")
    kept = base.join(last_touch, qcol(key) == F.col("__k"), "left_anti")
    fresh = patches.join(last_touch, (qcol(key) == F.col("__k")) & (F.col(BATCH) == F.col("__b")), "left_semi").drop(BATCH)
    return kept.unionByName(fresh)
