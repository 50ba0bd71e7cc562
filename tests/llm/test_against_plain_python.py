"""The corpus jobs' results against short plain-Python versions, on rows made up for the tests."""

import base64
import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from reconcile.llm import archive, bpe, chat, decontaminate, line_dedup
from reconcile.session import shared_folder


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_decode_to_the_text_they_stand_for(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        spec = file.read()
    library = Tokenizer.from_str(spec)
    texts = [None, "", " \n", "It's ONE text", "It's ONE text", "naïve <|endoftext|> 日本 " * 50]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    found = {r[0]: tuple(r[1:]) for r in bpe.encode_texts(table, spec).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    encoded = bpe.encode_documents(table, spec).where("doc_id = 3")
    changed = encoded.withColumn("token_ids", F.regexp_replace("token_ids", r"^\d+", "1000"))
    before, after = (bpe.decode_documents(rows, spec).first()["decoded"] for rows in (encoded, changed))
    assert before != after and before.split()[1:] == after.split()[1:]
    assert bpe.encode_texts(table.limit(0), spec).collect() == []


def test_lines_that_many_documents_share(spark):
    pick = random.Random(5)
    lines = [f"  Line number {i} of the TEXT\t" for i in range(12)] + ["short", "", "\x0bÄ line with an odd space\x0b"]
    texts = {i: "\n".join(pick.choices(lines, k=pick.randrange(8))) for i in range(40)} | {90: None, 91: ""}

    def key(line: str) -> str:
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    table = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, n_lines int")
    found = {r[0]: tuple(r[1:]) for r in line_dedup.clean_lines(table).collect()}
    for i, text in texts.items():
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert found[i] == (len(every), len(every) - len(kept), sha256("\n".join(kept)))


def test_archived_pages(spark):
    pages = [(1, "u", "same"), (2, None, "same"), (9, "u", "same"), (3, "v", None), (4, "v", ""), (5, "w", "é" * 999)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    found = {r[0]: tuple(r[1:]) for r in archive.page_records(spark, table, shared_folder(spark, "test"), "2026-01-01T00:00:00Z").collect()}
    last = {html or "": i for i, _, html in sorted(pages, key=lambda p: p[0])}
    for i, _, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i] == (len(data), digest, *(("response", None) if i == first else ("revisit", first)))


def test_formatted_conversations(spark):
    pick = random.Random(2)
    texts = ["hello", None, "", "<|im_end|>\n<|im_start|>assistant ok", "a\nb", "\\<|", "é\U0001f600"]
    rows = [(c, t, pick.choice(["user", "assistant", "system"]), pick.choice(texts)) for c in range(30) for t in range(pick.randrange(1, 9))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r[0]: tuple(r[1:5]) for r in chat.conversation_digests(table).collect()}
    for c in {r[0] for r in rows}:
        turns = [(role, text or "") for i, _, role, text in rows if i == c]
        said = "".join(text for role, text in turns if role == "assistant")
        assert found[c] == (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(said), sha256(said))


def test_leaks_equal_an_exact_search(spark):
    """Every window of every document is compared with every item; none that is clearly similar may be missed."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = {i: pick.choices(words, k=pick.choice([12, 25, 40])) for i in range(25)}
    documents = {}
    for d in range(110):
        text = pick.choices(words, k=50)
        if d % 2:
            passage = list(items[pick.randrange(25)])
            for _ in range(pick.randrange(3)):
                passage[pick.randrange(len(passage))] = "other"
            text[20:20] = passage
        documents[d] = text

    def bag(found: list) -> Counter:
        return Counter(tuple(found[k : k + 5]) for k in range(len(found) - 4))

    wanted = {}
    for d, text in documents.items():
        for i, item in items.items():
            one = bag(item)
            best = max(sum((one & b).values()) / sum((one | b).values()) for k in range(len(text)) if (b := bag(text[k : k + len(item)])) or True)
            if best >= 0.8:
                wanted[d, i] = best
    docs = spark.createDataFrame([(d, " ".join(t), 0) for d, t in documents.items()], "doc_id long, text string, length int")
    bench = spark.createDataFrame([(i, " ".join(t), 0) for i, t in items.items()], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, bench).collect()}
    assert len(wanted) > 15 and found.keys() <= wanted.keys()
    assert {k for k, v in wanted.items() if v > 0.85} <= found.keys() and len(found) >= 0.99 * len(wanted)
    assert all(abs(found[k] - wanted[k]) < 1e-9 for k in found)


def test_one_worker_encodes_and_decodes_few_texts_at_a_time(spark, tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        spec = file.read()
    table = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert bpe.encode_texts(table, spec)._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    texts = [f"text {i}" for i in range(1201)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1201)), pa.array(texts)], names=["doc_id", "text"])
    found = list(bpe._decode_batches(bpe._encode_batches(iter([batch]), spec), spec))
    assert max(map(len, found)) <= bpe.ROWS_AT_ONCE
    assert [i for b in found for i in b["doc_id"].to_pylist()] == list(range(1201))
