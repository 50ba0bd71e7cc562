"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together. Hashing needs some 50 bytes of memory for each.
CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of `length` words.

    Words are runs of anything but ASCII white space; A-Z count as a-z. A text with fewer words
    has one shingle of all its words, and a text without words, or null, has none.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_sets(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], length)
        at = end


def _chunk_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # Texts touch each other here, so a word also begins and ends where its text does.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.append(True, space[:-1])[: len(data)] | edge[:-1]))
    ends = np.flatnonzero(~space & (np.append(space[1:], True)[: len(data)] | edge[1:])) + 1
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64))
    words = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    bounds = np.searchsorted(starts, offsets)
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        runs = mix(runs + words[k : k + len(runs)] + np.uint64(k + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        else:
            whole = np.zeros(int(b > a), np.uint64)
            for k in range(a, b) if b > a else ():
                whole = mix(whole + words[k : k + 1] + np.uint64(k - a + 1))
            yield whole


def set_id(hashes: np.ndarray) -> np.uint64:
    """One number for a set of hashes."""
    return mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))], np.uint64))[0]
