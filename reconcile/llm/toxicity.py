"""Toxicity scores from a weighted lexicon.

Text is folded first: letters that look like Latin ones, and digits or signs that stand in for
letters, become the letters they imitate. An automaton then finds all lexicon entries in one
pass. The weight found is set against the length of the text, and hits inside an exception
phrase don't count. The lexicon (whole words and word beginnings) and the final scale are
learned from labelled documents.

Defined results for odd input: null and empty texts have no hits and get the score of a text
without hits; unlabelled rows and labels other than 0 and 1 are not learned from; without
labelled rows of both kinds the lexicon is empty and every score is 0. Repeated rows are scored
each. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Cyrillic and Greek letters, and the Latin letters they look like.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Digits that stand in for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
#: Signs that stand in for letters inside a word.
SIGNS = {"@": "a", "$": "s", "!": "i"}
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "class clown", "clown fish", "sore loser", "pond scum", "idiot proof")

#: Labelled documents that the lexicon and the scale are learned from, at most.
MAX_LABELLED = 20_000
#: Lengths of the word beginnings that may become lexicon entries.
STEMS = range(4, 10)

_FOLD = str.maketrans(HOMOGLYPHS | DIGITS)
_FOLD_SIGNS = str.maketrans(SIGNS)
_WORDS = re.compile(r"[^\W_]+(?:[@$!]+[^\W_]+)*").findall


def fold(text: str) -> list[str]:
    """The folded words of a text."""
    words = _WORDS(text.lower().translate(_FOLD))
    return [w.translate(_FOLD_SIGNS) if not w.isalnum() else w for w in words]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with weights (a trailing space marks a whole word) and the scale of the score."""

    lexicon: dict[str, float] = field(default_factory=dict)
    scale: tuple[float, ...] = ()
    exceptions: tuple[str, ...] = EXCEPTIONS


class Matcher:
    """Finds lexicon entries and exception phrases in folded text."""

    def __init__(self, model: ToxicityModel) -> None:
        self.scale = model.scale
        self.automaton = ahocorasick.Automaton()
        for entry, weight in model.lexicon.items():
            self.automaton.add_word(" " + entry, (len(entry), weight))
        for phrase in model.exceptions:
            entry = " ".join(fold(phrase))
            self.automaton.add_word(f" {entry} ", (len(entry), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight found, weight per square root of the words, and share of words hit."""
        words = fold(text)
        if not words or not len(self.automaton):
            return 0.0, 0.0, 0.0
        best: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                harmless.append((end - length - 1, end - 1))
            else:  # one hit for each word, by its heaviest entry
                start = end - length
                best[start] = max(weight, best.get(start, 0.0))
        if harmless:
            best = {at: w for at, w in best.items() if not any(a <= at < b for a, b in harmless)}
        total = sum(best.values())
        return math.log1p(total), total / math.sqrt(len(words) + 10), len(best) / (len(words) + 10)

    def score(self, text: str) -> float:
        if not self.scale:
            return 0.0
        z = self.scale[0] + sum(c * x for c, x in zip(self.scale[1:], self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _entries(text: str) -> set[str]:
    """What a text may add to the lexicon: its words, and the beginnings of its words."""
    found = set()
    for word in set(fold(text)):
        found.add(word + " ")
        found.update(word[:n] for n in STEMS if n <= len(word))
    return found


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(_entries(text.as_py() or ""))
        # An entry that no toxic text of this batch holds still counts against other batches' entries.
        rows = [(e, counts[1][e], counts[0][e]) for e in counts[0].keys() | counts[1].keys()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["entry", "toxic", "clean"])


def _choose(counts: Iterable, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Weights of the entries that mark toxic texts; an entry adds nothing beside as good a beginning of it."""
    lexicon: dict[str, float] = {}
    for row in sorted(counts, key=lambda r: (len(r["entry"]), r["entry"])):
        weight = math.log((row["toxic"] + 0.5) / (toxic_docs + 1)) - math.log((row["clean"] + 0.5) / (clean_docs + 1))
        entry = row["entry"]
        shorter = max((lexicon.get(entry[:n], 0.0) for n in range(STEMS.start, len(entry))), default=0.0)
        if weight > shorter + 0.5:
            lexicon[entry] = weight
    return lexicon


def _fit_scale(features: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = penalty * len(x) * np.eye(x.shape[1]) * np.array([0, *[1] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - ridge @ w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), slope)
        if np.abs(slope).max() < 1e-6 * len(x):
            break
    return tuple(map(float, w))


def learn(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn a model from `documents` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    At most about `max_labelled` labelled documents are used, chosen by a hash of their id.
    """
    known = labels.where("toxic in (0, 1)").selectExpr("doc_id", "cast(toxic as int) toxic")
    share = max(1, math.ceil(known.count() / max_labelled))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()
    try:
        docs = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(docs) < 2:
            return ToxicityModel()
        counts = (
            rows.mapInArrow(_count_entries, "entry string, toxic long, clean long")
            .groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        # Common to one in a hundred toxic texts and 20 times as likely there: a few thousand entries at most.
        least = max(3, docs[1] // 100)
        telling = counts.where((F.col("toxic") >= least) & (F.col("toxic") * docs[0] >= 20 * F.col("clean") * docs[1]))
        model = ToxicityModel(_choose(telling.toLocalIterator(), docs[1], docs[0]))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(model)
            for batch in batches:
                found = [matcher.features(text.as_py() or "") for text in batch["text"]]
                columns = [pa.array([f[k] for f in found], pa.float64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, batch["toxic"]], names=["a", "b", "c", "toxic"])

        sample = rows.mapInArrow(measure, "a double, b double, c double, toxic int").toPandas().to_numpy(float)
        return ToxicityModel(model.lexicon, _fit_scale(sample[:, :3], sample[:, 3]))
    finally:
        rows.unpersist()


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the column toxicity, from 0 to 1, to `documents`; an existing column of that name is replaced."""
    kept = [c for c in documents.columns if c.lower() != "toxicity"]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*rows.schema.fields, StructField("toxicity", DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            scores = [matcher.score(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return rows.mapInArrow(add, schema)
