"""The corpus jobs over a folder of tables. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.llm import (
    archive,
    bpe,
    decontaminate,
    jaccard_join,
    licences,
    line_dedup,
    mixing,
    token_alignment,
    toxicity,
    whitening,
)
from reconcile.session import shared_folder
from reconcile.sources.tables import read_table

#: The date line of archived pages.
ARCHIVED_AT = "2026-06-30T00:00:00Z"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; `folder` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their place and similarity."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(documents, toxicity.learn(documents, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    return bpe.encode_texts(read_table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records that read back."""
    return archive.page_records(spark, read_table(spark, data_dir, "pages"), shared_folder(spark, "archive"), ARCHIVED_AT)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name, with the sentences they span."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    return line_dedup.clean_lines(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), shingle_words=3, num=9, den=10)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5 : 2 : 1 in turn, takes from each document."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its 16 strongest directions, each scaled to variance one."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), pieces)
