"""Reversible removal of lines that many documents repeat.

An exact table counts, for every line, the documents that hold it. Beside it, each shard of the
line digests has a cuckoo filter of the lines that are repeated often enough to go. Adding
documents inserts the lines that cross the limit, and withdrawing documents deletes the lines
that fall below it again, so the index after a withdrawal equals one that never saw them. To
clean documents, their lines stream past the small filters, and only possible hits are checked
against the exact table.

A line counts by its key: white space is stripped at both ends and A-Z lower-cased. Short keys
never count. The document with the largest id that holds a repeated line keeps it.

Defined results for odd input: a null or empty text is one empty line; documents with a null id
are neither counted nor cleaned; rows with equal ids count as one document and are cleaned
alike. An empty table gives an empty index. Other columns are kept as they are, whatever their
names, but for n_lines and n_dropped, which are set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcile.session import cut_lineage

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = 4
#: Tasks that share the lines of one shard, so that a line found in most documents has no task of its own.
SPREAD = 16
#: Repeated lines that a shard has on average, at most, when filters are made: what one task inserts.
SHARD_LINES = 1 << 16


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def line_digest(line: Column, min_chars: int) -> Column:
    """Digest of a line's key; null if the key is too short to count."""
    key = line_key(line)
    return F.when(F.length(key) >= min_chars, F.unhex(F.md5(key)))


class CuckooFilter:
    """A set of digests in 16 bits each: no false negatives, few false positives, deletion.

    Each digest has two buckets of four slots. What finds no slot after many moves goes to a
    spill list, so no member is ever lost.
    """

    def __init__(self, buckets: int) -> None:
        self.table = np.zeros((1 << max(1, (buckets - 1).bit_length()), SLOTS), np.uint16)
        self.spill: list[tuple[int, int]] = []

    @classmethod
    def for_size(cls, members: int) -> CuckooFilter:
        return cls(int(members / (0.85 * SLOTS)) + 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        size, spilled = np.frombuffer(data, np.int64, 2)
        out = cls(1)
        out.table = np.frombuffer(data, np.uint16, size * SLOTS, 16).reshape(size, SLOTS).copy()
        out.spill = [*map(tuple, np.frombuffer(data, np.int64, 2 * spilled, 16 + 2 * size * SLOTS).reshape(-1, 2).tolist())]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.table), len(self.spill)], np.int64)
        return sizes.tobytes() + self.table.tobytes() + np.array(self.spill, np.int64).tobytes()

    def _place(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark, the first and the second bucket of digests given as rows of two 64-bit numbers."""
        mark = (digests[:, 1] % 65535 + 1).astype(np.int64)
        first = (digests[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket, mark):
        return bucket ^ ((mark * 0x5BD1E995 >> 7) & (len(self.table) - 1))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        mark, first, second = self._place(digests)
        found = (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)
        for i in np.flatnonzero(~found) if self.spill else ():
            found[i] = (first[i], mark[i]) in self.spill or (second[i], mark[i]) in self.spill
        return found

    def insert(self, digests: np.ndarray) -> None:
        moves = np.random.default_rng(len(digests))
        for mark, *buckets in zip(*(x.tolist() for x in self._place(digests)), strict=True):
            for _ in range(200):
                free = [(b, s) for b in buckets for s in range(SLOTS) if not self.table[b, s]]
                if free:
                    self.table[free[0]] = mark
                    break
                bucket, slot = buckets[-1], int(moves.integers(SLOTS))
                moved = int(self.table[bucket, slot])
                self.table[bucket, slot] = mark
                mark, buckets = moved, [int(self._other(bucket, moved))]
            else:
                self.spill.append((buckets[-1], mark))

    def delete(self, digests: np.ndarray) -> None:
        """Remove digests that were inserted before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._place(digests)), strict=True):
            taken = [(b, s) for b in buckets for s in range(SLOTS) if self.table[b, s] == mark]
            if taken:
                self.table[taken[0]] = 0
            else:
                self.spill.remove(next(p for p in self.spill if p[1] == mark and p[0] in buckets))


def _numbers(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


@dataclass
class LineIndex:
    """Counts of repeated lines over a changing set of documents."""

    #: digest, doc_id: one row for each line key and document.
    references: DataFrame
    #: digest, docs, keeper: documents that hold the line, and the largest id among them.
    counts: DataFrame
    #: shard, filter: a cuckoo filter of the digests with at least `min_docs` documents.
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int
    #: Repeated lines at the time when the filters were made; they have room for twice as many.
    made_for: int = 0

    @classmethod
    def build(cls, documents: DataFrame, min_docs: int = 3, min_chars: int = 20, shards: int = 64) -> LineIndex:
        """The index of `documents`, with `shards` shards or as many more as its repeated lines need."""
        references = _references(documents, min_chars)
        return cls(references, *_nothing(references), min_docs, min_chars, shards)._changed(references)

    def insert(self, documents: DataFrame) -> LineIndex:
        """The index with more documents; one that it already holds adds the lines it lacked."""
        return self._changed(self.references.unionByName(_references(documents, self.min_chars)).distinct())

    def delete(self, documents: DataFrame) -> LineIndex:
        """The index without the documents whose ids `documents` lists."""
        return self._changed(self.references.join(documents.select("doc_id").distinct(), "doc_id", "left_anti"))

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int").alias("shard")

    def _changed(self, references: DataFrame) -> LineIndex:
        counts = cut_lineage(_count(references))
        often = F.col("docs") >= self.min_docs
        repeated = counts.where(often).count()
        old = self
        if repeated > 2 * old.made_for:
            # The filters would overflow, so all lines go into new ones.
            none, empty = _nothing(references)
            shards = max(old.shards, -(-repeated // SHARD_LINES))
            old = replace(old, counts=none, filters=empty, shards=shards, made_for=repeated)
        before, now = old.counts.where(often).select("digest"), counts.where(often).select("digest")
        change = (
            now.join(before, "digest", "left_anti")
            .withColumn("gain", F.lit(True))
            .unionByName(before.join(now, "digest", "left_anti").withColumn("gain", F.lit(False)))
            .select(old._shard(), "digest", "gain")
        )

        share = old.made_for // old.shards

        def update(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            shard = int((old if len(old) else changed)["shard"].iloc[0])
            gained, lost = (_numbers(changed["digest"][changed["gain"] == g]) for g in (True, False))
            kept = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.for_size(2 * max(share, len(gained)))
            kept.delete(lost)
            kept.insert(gained)
            return pd.DataFrame({"shard": [shard], "filter": [kept.to_bytes()]})

        filters = old.filters.groupBy("shard").cogroup(change.groupBy("shard")).applyInPandas(update, "shard int, filter binary")
        return replace(old, references=references, counts=counts, filters=cut_lineage(filters))

    def removals(self, documents: DataFrame) -> DataFrame:
        """doc_id and digest of each repeated line that a document must lose."""
        lines = _references(documents, self.min_chars).select(
            self._shard(), F.pmod(F.hash("doc_id"), F.lit(SPREAD)).alias("part"), "digest", "doc_id", F.lit(None).cast("binary").alias("filter")
        )
        parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
        filters = self.filters.select("shard", parts, F.lit(None).alias("digest"), F.lit(None).alias("doc_id"), "filter")
        stream = lines.unionByName(filters).repartition("shard", "part")
        hits = stream.sortWithinPartitions("shard", "part", F.col("filter").isNull()).mapInArrow(
            _probe, stream.select("digest", "doc_id").schema
        )
        repeated = self.counts.where(F.col("docs") >= self.min_docs).select("digest", "keeper")
        return hits.join(repeated, "digest").where("doc_id != keeper").select("doc_id", "digest")

    def clean(self, documents: DataFrame) -> DataFrame:
        """`documents` without their repeated lines, and the columns n_lines and n_dropped."""
        gone = self.removals(documents).groupBy("doc_id").agg(F.collect_set("digest").alias("gone"))
        whole = documents.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
        lines = split_lines(F.col("row.text"))
        kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("gone", line_digest(x, self.min_chars)), F.lit(False)))
        others = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
        return (
            whole.join(gone, "doc_id", "left")
            .withColumn("kept", F.when(F.col("gone").isNotNull(), kept).otherwise(lines))
            .select(
                *others,
                F.array_join("kept", "\n").alias("text"),
                F.size(lines).alias("n_lines"),
                (F.size(lines) - F.size("kept")).alias("n_dropped"),
            )
        )


def _nothing(references: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts and filters of no lines."""
    return _count(references.limit(0)), references.sparkSession.createDataFrame([], "shard int, filter binary")


def _references(documents: DataFrame, min_chars: int) -> DataFrame:
    digests = F.array_distinct(F.array_compact(F.transform(split_lines(F.col("text")), lambda x: line_digest(x, min_chars))))
    return documents.where("doc_id is not null").select("doc_id", F.explode(digests).alias("digest"))


def _count(references: DataFrame) -> DataFrame:
    """Rows are first counted by line and document, so a line of most documents has no task of its own."""
    return (
        references.groupBy("digest", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("digest").agg(F.count("one").alias("docs"), F.max("doc_id").alias("keeper"))
    )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the lines that the filter before them in the stream may hold."""
    at, current = None, None
    for batch in batches:
        place = batch["shard"].to_numpy().astype(np.int64) * SPREAD + batch["part"].to_numpy()
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        wanted = np.zeros(len(place), bool)
        for a, b in zip(starts, [*starts[1:], len(place)], strict=True):
            if place[a] != at:
                at, current = place[a], None
            if batch["filter"][int(a)].is_valid:
                current = CuckooFilter.from_bytes(batch["filter"][int(a)].as_py())
                a += 1
            if current and a < b:
                wanted[a:b] = current.contains(_numbers(batch["digest"].slice(int(a), int(b - a)).to_pylist()))
        yield batch.select(["digest", "doc_id"]).filter(pa.array(wanted))


def clean_lines(documents: DataFrame) -> DataFrame:
    """Clean every document of lines found in at least three: doc_id, n_lines, n_dropped, kept_sha256."""
    rows = documents.select("doc_id", "text")
    return LineIndex.build(rows).clean(rows).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), F.sha2("text", 256).alias("kept_sha256")
    )
