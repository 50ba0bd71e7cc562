"""Word lists of texts as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of letters and digits, in lower case. Null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, length: int) -> Column:
    """A 64-bit hash for each run of `length` words, in order.

    A text of fewer words has one, of all its words; a text without words has none.
    """

    def runs(found: Column) -> Column:
        last = F.greatest(F.size(found) - (length - 1), F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(found, i, length)))
        return F.when(F.size(found) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return let(words(text), runs)
