"""The corpus pipeline, stage by stage, on a table made up for the test with odd rows."""

import random

import corpus_pipeline
from reconcile.session import shared_folder


def test_stages_keep_clean_documents_and_their_columns(spark, tokenizer_dir):
    words = [a + b + c for a in ("ba", "du", "fi", "ko", "le") for b in ("mi", "no", "ra", "su", "te") for c in ("l", "n", "r", "s")]

    def prose(seed: int) -> str:
        return " ".join(random.Random(seed).choices(words, k=60))

    item = prose(77)
    texts = {i: prose(i) for i in range(1, 13)}
    texts |= {20: prose(1), 21: prose(2) + " more", 30: prose(13) + " " + item, 40: None, 41: "", 50: "you utter scumbag " * 5}
    texts |= {60 + i: f"{prose(20 + i)}\nThis footer stands in many documents." for i in range(4)}
    toxic = {100 + i: f"{prose(100 + i)} scumbag" if i % 2 else prose(100 + i) for i in range(300)}
    rows = [(i, t, None, "web", None if t is None else len(t)) for i, t in (texts | toxic).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = shared_folder(spark, "test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in toxic], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, folder)
        assert out.columns == docs.columns, name
        path = shared_folder(spark, "test")
        out.write.parquet(path)
        kept = spark.read.parquet(path)
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    gone = {20, 21, 30, 50, *(i for i in toxic if i % 2)}
    assert found.keys() == (texts | toxic).keys() - gone
    assert [("footer" in found[60 + i]) for i in range(4)] == [False, False, False, True]
    encoded = corpus_pipeline.STAGES[-1][1](spark, kept, folder).collect()
    assert {r["doc_id"] for r in encoded} == found.keys() and all(r["n_tokens"] > 0 for r in encoded if found[r["doc_id"]])
