"""Token alignment against a plain walk over both tokenizers' tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from reconcile.llm import token_alignment
from reconcile.llm.jobs import read_tokenizer
from reconcile.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, n_a int"
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\n then a line \r\n",
    "plain words in a row, don't they repeat?",
    "plain words in a row, don't they repeat?",
    "naïve café ﬁne Ａ １２ 漢字とかな 😀 ​﻿",
    "a▁b is spelled with a space by one side",
    "<|endoftext|> <s> </s> <unk> <0x41> are plain text",
    "tab\there \x85 and \xa0 there\x00",
    "aaaa" * 3_000 + " " * 500 + "end   ",
    "unbroken" * 2_000,
]


def expected(pair: token_alignment.TokenizerPair, texts: list) -> list[tuple]:
    """The same by walking through both lists of tokens for each text."""
    rows, links, count = [], [], Counter()
    for text in texts:
        full, groups, open_a, open_b, at_a, at_b = (" " + (text or "")).encode(), [], [], [], 0, 0
        a = pair.library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.pieces.encode(text) if text else []
        if b"".join(pair.bytes_a[i] for i in a) != full or b"".join(pair.bytes_b[i] for i in b) != full:
            a, b = [], []
        rest_a, rest_b = a[::-1], b[::-1]
        while rest_a or rest_b:
            if at_a <= at_b:
                open_a.append(rest_a.pop())
                at_a += len(pair.bytes_a[open_a[-1]])
            else:
                open_b.append(rest_b.pop())
                at_b += len(pair.bytes_b[open_b[-1]])
            if at_a == at_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        linked = [(x, y) for g, h in groups for x in g for y in h]
        shown = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        count.update(set(linked))
        links.append(linked)
        rows.append((len(a), len(b), len(groups), len(linked), hashlib.sha256(shown.encode()).hexdigest() if a else ""))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return [(*r[:4], sum(count[p] == highest[p[0]] for p in ls), sum(count[p] for p in ls), r[4]) for r, ls in zip(rows, links, strict=True)]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer("byte_bpe_50k.json"), file.read()


def test_alignment_equals_a_plain_walk(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 1_000)
    table = spark.createDataFrame([(i, text, None) for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = {row[0]: tuple(row[1:]) for row in token_alignment.align_tokenizers(table, *files).collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected(token_alignment.TokenizerPair(*files), TEXTS)


def test_empty_table(spark, files):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files).collect() == []


def test_perfect_hash_numbers_all_keys_once():
    for n in (0, 1, 2, 1_000, 100_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 32, n)).astype(np.uint32)
        hashed = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
        assert sorted(hashed.find(keys)) == list(range(len(keys)))
