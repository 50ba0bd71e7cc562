"""Exact BPE encoding without replaying merges, and decoding.

A word's encoding is found by dynamic programming over its prefixes. For every prefix exactly
one token can stand last, so one back-pointer per prefix is enough. An automaton over the
vocabulary lists the tokens that end at each position; a token is the right one if it may
follow the last token of the prefix before it, that is, if merging would leave the boundary
between the two alone. The back-pointers then spell the ids. The cost is linear in the word
for a fixed vocabulary, also for words of many thousand letters.

Defined results for odd input: a null or empty text has no tokens and decodes to an empty text;
repeated rows are encoded each; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Stands for the end of a word while matching; no byte maps to it.
WORD_END = "\uffff"
#: Distinct words whose tokens one task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Pairs of neighbouring tokens whose test one task remembers.
REMEMBERED_PAIRS = 500_000
#: Characters of text whose words are looked up together.
CHUNK_CHARS = 2_000_000
#: Documents whose ids and texts are held at once.
ROWS_AT_ONCE = 500
#: Text outside these ranges is normalised and split by the tokenizer's own rules.
_UNCOMMON = re.compile(r"[^\t-\r -~\xa0-\u024f]")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes single words, given in the byte alphabet, with the vocabulary of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        end = model["end_of_word_suffix"] or ""
        mark = (lambda s: s[: -len(end)] + WORD_END if s.endswith(end) else s) if end else (lambda s: s)
        self.vocab = {mark(piece): i for piece, i in model["vocab"].items()}
        self.tail = WORD_END if end else ""
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(mark, pair if isinstance(pair, list) else pair.split(" "))
            self.ranks[left, right] = rank
            self.parts.setdefault(left + right, (left, right, rank))
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[str, str], bool] = {}
        self.word = ""
        self.last: list[str | None] = [""]
        self.automaton = ahocorasick.Automaton()
        for piece in self.vocab:
            # Pieces that no merge makes never appear, apart from single characters.
            if piece in self.parts or len(piece.removesuffix(WORD_END)) == 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def _edge(self, piece: str, side: int) -> list[tuple[str, int, int]]:
        """The pieces that touch one edge of a token while it is merged: piece, rank made, rank used up."""
        found = self.edges[side].get(piece)
        if found is None:
            found, at, used = [], piece, len(self.ranks)
            while at in self.parts:
                *halves, made = self.parts[at]
                found.append((at, made, used))
                at, used = halves[side], made
            found.append((at, -1, used))
            self.edges[side][piece] = found
        return found

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two neighbouring tokens alone.

        It doesn't if two pieces exist on both sides of the boundary at the moment their own
        merge has its turn. Of equal merges the leftmost goes first, so a merge inside the
        left token wins a tie and one inside the right token loses it.
        """
        ranks = self.ranks
        rights = self._edge(right, 0)
        for a, made_a, used_a in self._edge(left, 1):
            for b, made_b, used_b in rights:
                if made_a < used_b and made_b < used_a and (a, b) in ranks:
                    rank = ranks[a, b]
                    if made_a < rank < used_a and made_b < rank <= used_b:
                        return False
        return True

    def encode(self, word: str) -> list[str]:
        """The tokens of a word.

        The last token of a prefix doesn't depend on what follows it, so the table of the word
        before serves for the letters that both begin with: words in sorted order are cheapest.
        """
        word += self.tail
        shared = len(commonprefix((word, self.word)))
        last = self.last[: shared + 1]
        last += [None] * (len(word) - shared)
        fits = self.fits
        for at, piece in self.automaton.iter(word):
            if at >= shared and last[at + 1] is None:
                before = last[at + 1 - len(piece)]
                if before == "":
                    last[at + 1] = piece
                elif before is not None:
                    fit = fits.get((before, piece))
                    if fit is None:
                        if len(fits) >= REMEMBERED_PAIRS:
                            fits.clear()
                        fit = fits[before, piece] = self.may_follow(before, piece)
                    if fit:
                        last[at + 1] = piece
        self.word, self.last = word, last
        tokens, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
            tokens.append(piece)
            at -= len(piece)
        return tokens[::-1]


class TextEncoder:
    """Splits texts into words as a tokenizer file says, and encodes each distinct word once."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.words = WordEncoder(spec["model"])
        self.alphabet = byte_alphabet()
        self.special = {t["content"]: str(t["id"]) for t in spec["added_tokens"]}
        self.known = dict(self.special)
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        common = [chr(c) for c in range(0x250)]
        letters = "".join(c for c in common if unicodedata.category(c)[0] == "L")
        numbers = "".join(c for c in common if unicodedata.category(c)[0] == "N")
        self.find_words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\\s{letters}{numbers}]+").findall

    def split(self, text: str) -> list[str]:
        """The words of a text; words that the library split stand in the byte alphabet behind a zero."""
        found = []
        for part in self.special_split.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append(part)
            elif not _UNCOMMON.search(part):
                found += self.find_words(part.lower())
            else:
                plain = self.library.normalizer.normalize_str(part)
                found += ["\0" + word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        return found

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words: their ids, joined by spaces."""
        for word in sorted(words):
            letters = word[1:] if word[0] == "\0" else "".join([self.alphabet[b] for b in word.encode()])
            self.known[word] = " ".join([str(self.words.vocab[p]) for p in self.words.encode(letters)])

    def encode(self, texts: Iterable[str]) -> Iterator[str]:
        """The ids of each text, joined by spaces."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(self.split(text))
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, chunk: list[list[str]]) -> Iterator[str]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known = dict(self.special)
        known = self.known
        self._learn({word for words in chunk for word in words if word not in known})
        for words in chunk:
            yield " ".join([known[word] for word in words])


class TextDecoder:
    """Turns ids back into text: the ids' pieces, joined by spaces, special tokens included."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.pieces = {str(i): piece for piece, i in spec["model"]["vocab"].items()}
        self.pieces |= {str(t["id"]): t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: str) -> str:
        """The text of ids that are joined by spaces."""
        return " ".join([self.pieces[i] for i in ids.split()])


def _encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer_json)
    for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
        found = pa.array(encoder.encode(text.as_py() or "" for text in batch["text"]), pa.string())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], names=["doc_id", "token_ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    decoder = TextDecoder(tokenizer_json)
    for batch in batches:
        texts = pa.array((decoder.decode(ids.as_py() or "") for ids in batch["token_ids"]), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """`documents` (doc_id, text) as doc_id and token_ids, decimal ids joined by spaces.

    `tokenizer_json` is the content of a tokenizer file for lower-case word BPE.
    """
    spec = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(lambda batches: _encode_batches(batches, spec.value), "doc_id long, token_ids string")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """`encoded` (doc_id, token_ids) with the column `decoded`, the text that the ids stand for."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(lambda batches: _decode_batches(batches, spec.value), "doc_id long, token_ids string, decoded string")


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """What `decode_documents` makes of `encode_documents`, with one Python worker for each task instead of two."""
    spec = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(
        lambda batches: _decode_batches(_encode_batches(batches, spec.value), spec.value), "doc_id long, token_ids string, decoded string"
    )


def encode_texts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every document and decode its ids again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    decoded = encode_and_decode(documents, tokenizer_json)
    ids = F.col("token_ids")
    n = F.when(ids == "", 0).otherwise(F.length(ids) - F.length(F.replace(ids, F.lit(" "), F.lit(""))) + 1)
    return decoded.select("doc_id", n.cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
