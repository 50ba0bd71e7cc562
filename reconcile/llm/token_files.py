"""Flat token files, and counting the tokens of their documents without an index.

A flat file is nothing but 16-bit token numbers, one document after the other, with a separator
after each. To count tokens, files are cut into blocks that are searched for separators at once,
independently of each other. A document may begin blocks before the one it ends in, so a running
maximum over the blocks' last separators gives every block the place where its first document
began.

Defined results for odd input: null and empty texts are documents of 0 tokens; tokens behind a
file's last separator are an unfinished document and counted as one; empty files hold none.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reconcile.session import cut_lineage

#: The token number that ends a document. Vocabulary ids are stored one higher, so none is 0.
SEPARATOR = 0
BLOCK_BYTES = 1 << 20
#: Documents in one file, at most; files are read whole before they are cut into blocks.
FILE_DOCUMENTS = 5_000
#: How texts are split before byte-pair merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def write_token_files(documents: DataFrame, ranks: str, folder: str) -> None:
    """Write the texts of `documents` as flat token files into `folder`.

    `ranks` is the content of a rank file (base64 token and rank on each line) of at most 65,535 tokens.
    """
    spec = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in spec.value.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("flat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            ids = (encoding.encode_ordinary(text.as_py() or "") for text in batch["text"])
            stored = [(np.array(x, np.int64) + 1).astype("<u2").tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([pa.array(stored, pa.binary())], names=["tokens"])

    tokens = documents.select("text").mapInArrow(encode, "tokens binary")
    # The text sink writes bytes as they are and ends each row with the separator: two zero bytes.
    tokens.select(F.col("tokens").cast("string")).write.option("lineSep", "\0\0").option("maxRecordsPerFile", FILE_DOCUMENTS).text(folder)


def _separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places in the file at which documents end, for each block."""
    for batch in batches:
        ends = []
        for first, data, is_last in zip(batch["first"].to_pylist(), batch["data"], batch["is_last"].to_pylist(), strict=True):
            tokens = np.frombuffer(data.as_buffer(), "<u2")
            found = np.flatnonzero(tokens == SEPARATOR)
            if is_last and len(tokens) and tokens[-1] != SEPARATOR:
                found = np.append(found, len(tokens))
            ends.append(found + first)
        yield pa.RecordBatch.from_arrays(
            [batch["file"], batch["first"], pa.array(ends, pa.list_(pa.int64()))], names=["file", "first", "ends"]
        )


def count_tokens(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents of all token files in `folder`: file, document (from 0), first_token, n_tokens."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder).where("length > 0")
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block")
    first = F.col("block") * block_bytes
    blocks = files.select("path", "length", "content", block).select(
        F.substring_index("path", "/", -1).alias("file"),
        (first / 2).cast("long").alias("first"),
        F.substring("content", (first + 1).cast("int"), F.lit(block_bytes)).alias("data"),
        (first + block_bytes >= F.col("length")).alias("is_last"),
    )
    ends = cut_lineage(blocks.mapInArrow(_separators, "file string, first long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = ends.select(
        "file",
        "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    start = F.coalesce(F.get("ends", F.col("i") - 1), F.col("last_end")) + 1
    return stitched.select("file", "ends", "last_end", "documents", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("documents") + F.col("i")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens")
    )
