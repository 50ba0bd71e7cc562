"""Minimal perfect hashing of whole numbers."""

from __future__ import annotations

import numpy as np

from reconcile.llm.shingles import mix

#: Cells for each key that still needs a place.
ROOM = 2.0


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1, in a few bits a key.

    Keys are hashed into a bit table. Those alone in their cell are placed there, the rest go on
    to the next, smaller table. A key's number is the count of taken cells before its own. Keys
    that it wasn't built from get some number, or -1, so callers compare the key found there.
    """

    def __init__(self, tables: list[np.ndarray]) -> None:
        self.tables = tables
        self.before = [np.cumsum(t, dtype=np.int64) - 1 for t in tables]
        self.first = np.cumsum([0, *(int(t.sum()) for t in tables)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """A hash of distinct keys."""
        tables = []
        while len(keys):
            cells = int(len(keys) * ROOM) + 1
            places = cls._cells(keys, len(tables), cells)
            alone = np.bincount(places, minlength=cells) == 1
            tables.append(alone)
            keys = keys[~alone[places]]
        return cls(tables)

    @staticmethod
    def _cells(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(cells)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        numbers, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            places = self._cells(keys[open_], level, len(table))
            here = table[places]
            numbers[open_[here]] = self.first[level] + self.before[level][places[here]]
            open_ = open_[~here]
        return numbers

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.tables), *map(len, self.tables)], np.int64)
        return sizes.tobytes() + b"".join(np.packbits(t).tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        levels = int(np.frombuffer(data, np.int64, 1)[0])
        at, tables = 8 * (levels + 1), []
        for size in np.frombuffer(data, np.int64, levels, 8).tolist():
            tables.append(np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        return cls(tables)
