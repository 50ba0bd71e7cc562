"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Tokenizer A is byte-level BPE, tokenizer B a sentence-piece model. Where tokens of both end at the
same byte, a text is cut into groups; every A and B token of a group are linked. The count of an
id pair is the number of documents that hold it linked.

1. Texts are cut into segments at spaces that neither tokenizer merges across. Each distinct
   segment of a chunk of documents is tokenized and aligned once. A chunk keeps its segments'
   ids, and counts the documents that hold each pair.
2. The distinct pairs are dealt to shards by A id. Each shard gives its pairs the numbers 0 to
   n - 1 with a minimal perfect hash, so counts are a plain vector without keys. Tasks add chunks
   to such vectors, and the vectors are added up.
3. Each chunk looks its pairs up; the key stored beside each count is compared. Then the chunk's
   segments are aligned again, and their links take the counts found.

Chunks stream past one shard's table at a time, so memory is bounded by the vocabularies, not by
the corpus. Nothing is collected.

Defined results for odd input: null and empty texts have no tokens, and neither has a text that
the tokens of one side don't spell byte for byte; repeated rows are returned and counted each;
an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reconcile.llm.bpe import byte_alphabet
from reconcile.llm.perfect_hash import PerfectHash
from reconcile.session import stored

#: Characters of text that are aligned together.
CHUNK_CHARS = 3_000_000
#: Parts of all possible id pairs that are counted separately, and tasks that share one of them.
SHARDS, SPREAD = 64, 16
#: Links that are listed at once while a group is expanded.
LINKS_AT_ONCE = 5_000_000
#: How A splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text outside these ranges is left to A's own library.
_UNCOMMON = re.compile(r"[^\t-\r -~\xa0-ɏ]")
#: A space is cut at only between a visible character and a later one.
_CUT = re.compile(r"(?<=\S)(?= )(?!\s+\Z)")
_MIXED_SPACE = re.compile(r"\s(?: |\Z)")


def segments(text: str) -> list[str]:
    """A text cut at its spaces, so that both tokenizers treat each part by itself.

    A space stands before each part, also the first, and is left out.
    """
    if text[0] != " " and not _MIXED_SPACE.search(text):
        return text.split(" ")
    return [part[1:] for part in _CUT.split(" " + text)]


def _ragged(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists end to end, and their lengths."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for x in lists for i in x), np.int64, int(lengths.sum())), lengths


class TokenizerPair:
    """Both tokenizers, from the content of their files."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        self.library = Tokenizer.from_str(byte_level_json)
        self.library.encode_special_tokens = True
        model = json.loads(byte_level_json)["model"]
        byte_of = {c: i for i, c in enumerate(byte_alphabet())}
        vocab = {bytes(map(byte_of.get, piece)): i for piece, i in model["vocab"].items() if set(piece) <= byte_of.keys()}
        special = {t["content"].encode() for t in json.loads(byte_level_json)["added_tokens"]}
        ranks = {piece: i for piece, i in vocab.items() if piece not in special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        made = [model["vocab"][m] for m in merged]
        #: Merging by id is the same as merging by rank only where ids were given in that order.
        self.quick = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if made == sorted(made) else None
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces of this model run over the beginning of a word")
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for piece, i in vocab.items():
            self.bytes_a[i] = piece
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]

    def encode_a(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list = [None] * len(parts)
        rare = [i for i, part in enumerate(parts) if not self.quick or _UNCOMMON.search(part)]
        for i, encoded in zip(rare, self.library.encode_batch_fast([" " + parts[i] for i in rare], add_special_tokens=False), strict=True):
            found[i] = encoded.ids
        for i, part in enumerate(parts):
            if found[i] is None:
                found[i] = self.quick.encode_ordinary(" " + part)
        return _ragged(found)

    def encode_b(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _ragged(self.pieces.encode(parts, num_threads=1))


@dataclass
class Alignment:
    """Groups of the tokens of many segments, end to end."""

    #: Ids, and for each the group it is in.
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    #: The segment of each group.
    segment: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray, lengths_a: np.ndarray) -> Alignment:
        """Align ids; sizes are their bytes, and `lengths_a` says how many A tokens each segment has."""
        ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
        both = ends_a[np.isin(ends_a, ends_b, assume_unique=True)]
        group_a = np.searchsorted(both, ends_a)
        last = np.flatnonzero(np.diff(group_a, append=len(both)))
        return cls(a, b, group_a, np.searchsorted(both, ends_b), np.repeat(np.arange(len(lengths_a)), lengths_a)[last])

    def links(self, per_b: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment and pair (A id times `per_b` plus B id) of all links, a bounded number at a time."""
        count_b = np.bincount(self.group_b, minlength=len(self.segment))
        start_b = np.cumsum(count_b) - count_b
        many = count_b[self.group_a]
        upto, at = np.cumsum(many), 0
        while at < len(many):
            end = max(at + 1, int(np.searchsorted(upto, upto[at] - many[at] + LINKS_AT_ONCE, "right")))
            groups, n = self.group_a[at:end], many[at:end]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            ids_b = self.b[np.repeat(start_b[groups], n) + offset]
            yield np.repeat(self.segment[groups], n), np.repeat(self.a[at:end], n) * per_b + ids_b
            at = end

    def texts(self) -> list[str]:
        """Each segment's groups as text: `a1,a2|b1;a3|b2,b3`."""
        n, side = len(self.a) + len(self.b), np.append(2 * self.group_a, 2 * self.group_b + 1)
        order = np.argsort(side, kind="stable")
        ids, side = np.append(self.a, self.b)[order], side[order]
        # A comma follows within a side of a group, a bar between its sides and a semicolon after it.
        mark = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        words = [f"{i}{m}" for i, m in zip(ids.tolist(), np.array([",", "|", ";"])[mark].tolist(), strict=True)]
        last = np.flatnonzero(np.diff(self.segment[side // 2], append=-1)) + 1 if n else []
        starts = [0, *last[:-1]] if n else []
        return ["".join(words[i:j])[:-1] for i, j in zip(starts, last, strict=True)]


def _distinct_of(*parts: np.ndarray) -> np.ndarray:
    """The distinct numbers of all parts, rising."""
    numbers = np.sort(np.concatenate(parts))
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes; first the low bytes of all, then the next ones, which repeat more."""
    planes = numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    data = value.as_buffer()
    planes = pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8), "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_pairs(pairs: np.ndarray) -> bytes:
    """Rising 32-bit numbers, packed by their steps."""
    return _packed(np.diff(pairs, prepend=pairs.dtype.type(0)))


def _unpacked_pairs(value: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpacked(value, np.uint32), dtype=np.uint32)


def _sum_by_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _align_chunk(pair: TokenizerPair, ids: list, texts: list[str], chunk: int) -> dict:
    """One row for a chunk of documents: what is known of each, its segments, and the chunk's pairs."""
    numbers: dict[str, int] = {}
    listed = [[numbers.setdefault(s, len(numbers)) for s in segments(text)] if text else [] for text in texts]
    parts = list(numbers)
    (a, many_a), (b, many_b) = pair.encode_a(parts), pair.encode_b(parts)
    table_a, table_b = pair.bytes_a, pair.bytes_b
    sizes_a, sizes_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (table_a, table_b))
    # Almost always all segments are spelled as they are; only else each one is looked at.
    good = np.ones(len(parts), bool)
    spelled = [(" " + part).encode() for part in parts]
    ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled)))
    for found, many, table, sizes in ((a, many_a, table_a, sizes_a), (b, many_b, table_b, sizes_b)):
        upto = np.cumsum(many)
        tokens = [table[t] for t in found.tolist()]
        if not np.array_equal(np.append(0, np.cumsum(sizes[found]))[upto], ends) or b"".join(tokens) != b"".join(spelled):
            good &= [b"".join(tokens[i:j]) == s for i, j, s in zip((upto - many).tolist(), upto.tolist(), spelled, strict=True)]
    a, b = a[np.repeat(good, many_a)], b[np.repeat(good, many_b)]
    kept_a, kept_b = many_a[good], many_b[good]
    aligned = Alignment.of(a, b, sizes_a, sizes_b, kept_a)
    # Segments are numbered anew without those that have no tokens; a document that holds one has none either.
    renumbered = np.where(good, np.cumsum(good) - 1, -1)
    flat, lengths = _ragged(listed)
    flat = renumbered[flat] if len(flat) else flat
    whole = np.repeat(_sum_by_document(flat < 0, np.append(0, np.cumsum(lengths))) == 0, lengths)
    lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[whole], minlength=len(lengths))
    flat = flat[whole]
    bounds = np.append(0, np.cumsum(lengths))
    shown = aligned.texts()
    digests = [
        hashlib.sha256(";".join([shown[s] for s in flat[i:j].tolist()]).encode()).hexdigest() if j > i else ""
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    ]
    # Pairs of each segment, then of each document that holds it, each once.
    per_b = len(table_b)
    found = [_distinct_of(s.astype(np.uint64) << np.uint64(32) | p.astype(np.uint64)) for s, p in aligned.links(per_b)]
    of_segment = _distinct_of(np.zeros(0, np.uint64), *found)
    holder, pairs = (of_segment >> np.uint64(32)).astype(np.int64), of_segment & np.uint64(0xFFFFFFFF)
    start, end = (np.searchsorted(holder, np.arange(len(kept_a)), side) for side in ("left", "right"))
    seen = []
    for first in range(0, len(lengths), 2_000):  # documents at a time
        i, j = bounds[first], bounds[min(first + 2_000, len(lengths))]
        held = _distinct_of(np.repeat(np.arange(len(lengths)), lengths)[i:j] << 32 | flat[i:j])
        doc, s = held >> 32, held & 0xFFFFFFFF
        n = (end - start)[s]
        at = np.repeat(start[s], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        each = _distinct_of(np.repeat(doc, n).astype(np.uint64) << np.uint64(32) | pairs[at])
        each = np.sort(each & np.uint64(0xFFFFFFFF))
        starts = np.flatnonzero(np.append(True, each[1:] != each[:-1])[: len(each)])
        seen.append((each[starts], np.diff(starts, append=len(each))))
    distinct = _distinct_of(np.zeros(0, np.uint64), *(p for p, _ in seen))
    documents = np.zeros(len(distinct), np.int64)
    for found_pairs, n in seen:
        documents[np.searchsorted(distinct, found_pairs)] += n
    groups = np.bincount(aligned.segment, minlength=len(kept_a))
    links = np.bincount(aligned.group_a, minlength=len(aligned.segment)) * np.bincount(aligned.group_b, minlength=len(aligned.segment))
    links = np.bincount(aligned.segment, links, len(kept_a)).astype(np.int64)
    counts = [_sum_by_document(x[flat], bounds).tolist() for x in (kept_a, kept_b, groups, links)]
    return {
        "chunk": chunk,
        "documents": [dict(zip(_DOCUMENT, row, strict=True)) for row in zip(ids, *counts, digests, strict=True)],
        "lengths": _packed(lengths.astype(np.int32)),
        "segments": _packed(flat.astype(np.int32)),
        "a": _packed(a.astype(np.int32)),
        "b": _packed(b.astype(np.int32)),
        "many_a": _packed(kept_a.astype(np.int32)),
        "pairs": _packed_pairs(distinct.astype(np.uint32)),
        "counts": _packed(documents.astype(np.int32)),
    }


_DOCUMENT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_DOCUMENT_TYPE = "struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>"
_CHUNK = f"chunk long, documents array<{_DOCUMENT_TYPE}>, lengths binary, segments binary, a binary, b binary, many_a binary, pairs binary, counts binary"
_ARROW_CHUNK = pa.schema(
    [
        ("chunk", pa.int64()),
        ("documents", pa.list_(pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in _DOCUMENT]))),
        *((n, pa.binary()) for n in ("lengths", "segments", "a", "b", "many_a", "pairs", "counts")),
    ]
)


def _deal(per_b: int) -> Callable:
    """Cut each chunk's pairs into shards."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, counts in zip(batch["chunk"].to_pylist(), batch["pairs"], batch["counts"], strict=True):
                pairs, counts = _unpacked_pairs(pairs), _unpacked(counts, np.int32)
                shard = pairs // per_b % SHARDS
                rows = [(s, chunk, _packed_pairs(pairs[shard == s]), _packed(counts[shard == s])) for s in np.unique(shard).tolist()]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "chunk", "pairs", "counts"])

    return deal


def _streamed(rows: DataFrame, tables: DataFrame | None, keys: list[str], work: Callable, schema: str) -> DataFrame:
    """Stream `rows` of each group past the group's row of `tables`, one row at a time.

    `work(rows)` is called for each group with an iterator of rows (dicts of Arrow values) and
    yields results as tuples, so a group may have any number of rows. The table's row comes first.
    """
    both = rows.withColumn("late", F.lit(True))
    if tables is not None:
        both = both.unionByName(tables.withColumn("late", F.lit(False)), allowMissingColumns=True)
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[part.split()[1]] for part in schema.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple[tuple, dict]]:
            for batch in batches:
                for i, key in enumerate(zip(*(batch[k].to_pylist() for k in keys), strict=True)):
                    yield key, {name: batch[name][i] for name in batch.schema.names}

        stream = read()
        ahead = next(stream, None)

        def group(key: tuple) -> Iterator[dict]:
            nonlocal ahead
            while ahead is not None and ahead[0] == key:
                row = ahead[1]
                ahead = next(stream, None)
                yield row

        while ahead is not None:
            for result in work(group(ahead[0])):
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(result, kinds, strict=True)], names=names)

    return both.repartition(*keys).sortWithinPartitions(*keys, "late").mapInArrow(each, schema)


def _union(rows: Iterator[dict]) -> tuple[int, np.ndarray]:
    known, waiting, size, shard = np.zeros(0, np.uint32), [], 0, None
    for row in rows:
        shard = row["shard"].as_py()
        waiting.append(_unpacked_pairs(row["pairs"]))
        size += len(waiting[-1])
        if size > len(known) + 1_000_000:
            known, waiting, size = _distinct_of(known, *waiting), [], 0
    return shard, _distinct_of(known, *waiting)


def _distinct(rows: Iterator[dict]) -> Iterator[tuple]:
    shard, pairs = _union(rows)
    yield shard, _packed_pairs(pairs)


def _hashed(rows: Iterator[dict]) -> Iterator[tuple]:
    """The perfect hash of a shard's pairs, and the pairs in its order."""
    shard, pairs = _union(rows)
    hashed = PerfectHash.build(pairs)
    keys = np.empty_like(pairs)
    keys[hashed.find(pairs)] = pairs
    yield shard, hashed.to_bytes(), _packed(keys)


def _counted(rows: Iterator[dict]) -> Iterator[tuple]:
    """The counts of all chunks of a group, as one vector in the order of the hash."""
    table = next(rows)
    hashed = PerfectHash.from_bytes(table["hash"].as_py())
    total = np.zeros(hashed.first[-1], np.int64)
    for row in rows:
        total[hashed.find(_unpacked_pairs(row["pairs"]))] += _unpacked(row["counts"], np.int32)
    yield table["shard"].as_py(), _packed(total)


def _summed(per_b: int) -> Callable:
    def summed(rows: Iterator[dict]) -> Iterator[tuple]:
        """The sum of a shard's vectors, and whether each count is the highest of its A id."""
        table = next(rows)
        keys = _unpacked(table["keys"], np.uint32)
        total = np.zeros(len(keys), np.int64)
        for row in rows:
            total += _unpacked(row["vector"], np.int64)
        highest = np.zeros(int(keys.max(initial=0)) // per_b + 1, np.int64)
        np.maximum.at(highest, keys // per_b, total)
        best = total == highest[keys // per_b]
        yield table["shard"].as_py(), table["hash"].as_py(), _packed(keys), _packed(total), _packed(best)

    return summed


def _looked_up(rows: Iterator[dict]) -> Iterator[tuple]:
    """Count and rank of each chunk's pairs, after a look at the key stored beside them."""
    table = next(rows)
    hashed = PerfectHash.from_bytes(table["hash"].as_py())
    keys, total, best = (_unpacked(table[n], kind) for n, kind in (("keys", np.uint32), ("total", np.int64), ("best", bool)))
    for row in rows:
        pairs = _unpacked_pairs(row["pairs"])
        place = hashed.find(pairs)
        if (place < 0).any() or (keys[place] != pairs).any():
            raise ValueError("a pair of the second pass is missing from the first")
        yield row["chunk"].as_py(), table["shard"].as_py(), _packed(total[place]), _packed(best[place])


def align_tokenizers(documents: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Align both tokenizers on every document of `documents` (doc_id, text).

    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose count is the highest of
    their A id), count_sum (over links) and groups_sha256 (of the groups as text).
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((byte_level_json, piece_model))
    pair = TokenizerPair(byte_level_json, piece_model)
    per_b = len(pair.bytes_b)
    sizes = [np.array(list(map(len, t))) for t in (pair.bytes_a, pair.bytes_b)]
    if len(pair.bytes_a) * per_b > 1 << 32:
        raise ValueError("vocabularies are too large for 32-bit pairs")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, ids, texts, size = TokenizerPair(*files.value), [], [], 0
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARS:
                    yield pa.RecordBatch.from_pylist([_align_chunk(tokenizers, ids, texts, chunk)], _ARROW_CHUNK)
                    ids, texts, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield pa.RecordBatch.from_pylist([_align_chunk(tokenizers, ids, texts, chunk)], _ARROW_CHUNK)

    chunks = stored(documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(align, _CHUNK))
    dealt = chunks.select("chunk", "pairs", "counts").mapInArrow(_deal(per_b), "shard int, chunk long, pairs binary, counts binary")
    dealt = dealt.withColumn("part", F.pmod(F.hash("chunk"), F.lit(SPREAD)))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    distinct = _streamed(dealt.select("shard", "part", "pairs"), None, ["shard", "part"], _distinct, "shard int, pairs binary")
    hashes = stored(_streamed(distinct, None, ["shard"], _hashed, "shard int, hash binary, keys binary"))
    vectors = _streamed(dealt.drop("chunk"), hashes.select("shard", everywhere, "hash"), ["shard", "part"], _counted, "shard int, vector binary")
    table = stored(_streamed(vectors, hashes, ["shard"], _summed(per_b), "shard int, hash binary, keys binary, total binary, best binary"))
    answers = _streamed(
        dealt.drop("counts"), table.select("*", everywhere), ["shard", "part"], _looked_up, "chunk long, shard int, total binary, best binary"
    )
    # One answer for each shard, at most.
    answers = answers.groupBy("chunk").agg(F.collect_list(F.struct("shard", "total", "best")).alias("answers"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                pairs = _unpacked_pairs(row["pairs"])
                shard, total, best = pairs // per_b % SHARDS, np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
                for found in row["answers"].values if row["answers"].is_valid else []:
                    own = shard == found["shard"].as_py()
                    total[own], best[own] = _unpacked(found["total"], np.int64), _unpacked(found["best"], bool)
                a, b = (_unpacked(row[side], np.int32).astype(np.int64) for side in "ab")
                many_a = _unpacked(row["many_a"], np.int32)
                sums = np.zeros((2, len(many_a)), np.int64)
                for segment, linked in Alignment.of(a, b, *sizes, many_a).links(per_b):
                    place = np.searchsorted(pairs, linked)
                    np.add.at(sums[0], segment, best[place])
                    np.add.at(sums[1], segment, total[place])
                flat, bounds = _unpacked(row["segments"], np.int32), np.append(0, np.cumsum(_unpacked(row["lengths"], np.int32)))
                known = pa.RecordBatch.from_struct_array(row["documents"].values)
                added = [pa.array(_sum_by_document(s[flat], bounds)) for s in sums]
                yield pa.RecordBatch.from_arrays([*known.columns, *added], names=[*_DOCUMENT, "n_best", "count_sum"])

    read = chunks.drop("counts").join(answers, "chunk", "left")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return read.mapInArrow(look_up, columns).select(*_DOCUMENT[:5], "n_best", "count_sum", "groups_sha256")
