"""Session-level helpers: the shared checkpoint folder and cutting long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; where the session names none, one in its warehouse folder."""
    found = checkpoint_dir(spark) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path that every executor can reach."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in the shared folder, so later steps don't replay its whole history.

    The copy survives the loss of executors.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back.

    Spark then knows its true size, so it can broadcast a small table, and a join with it can
    split the hot keys of the other side, which it can't do beside an aggregate.
    """
    folder = shared_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Session settings the library's plans are designed around. Adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions (a key holding a large share of
# the rows, such as all null keys filled to NULL) and merges small shuffle partitions.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


def apply_recommended(spark: SparkSession, overwrite: bool = False) -> dict[str, str]:
    """Set `RECOMMENDED_SQL_CONF` on the session, leaving values the caller already set.

    Returns the settings that were changed.
    """
    explicit = dict(spark.sparkContext.getConf().getAll())
    changed = {}
    for key, value in RECOMMENDED_SQL_CONF.items():
        if key in explicit and not overwrite:
            continue
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
            changed[key] = value
    return changed
