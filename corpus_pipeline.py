"""Prepare a corpus for training: from raw documents to token digests, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and
returns a table of the same columns, except the last, which encodes. `run` writes every stage's
result to the shared folder and reads it again, so a later failure never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.llm import bpe, decontaminate, jaccard_join, line_dedup, toxicity
from reconcile.llm.jobs import held_out, read_tokenizer
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them."""
    cleaned = line_dedup.LineIndex.build(docs).clean(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.remove_leaking(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left: number of tokens and digests of each document."""
    return bpe.encode_texts(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = shared_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
