"""Texts of an Arrow batch as one array of UTF-8 bytes, and hashes of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is bytes[offsets[i]:offsets[i + 1]]; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most `most` bytes together, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


class WordHasher:
    """64-bit hashes of words, computed for all words of a byte array at once."""

    def __init__(self, lower: bool = True, seed: int = 7) -> None:
        value = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2)
        value += np.uint64(1)
        if lower:
            value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
        value[list(SPACES)] = 0
        self.value = value
        self.space = np.isin(np.arange(256), list(SPACES))
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 1 << 18)
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, first): text i has the words hashes[first[i]:first[i + 1]]."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._powers(len(data))
        word = ~self.space[data]
        begin = word.copy()
        begin[1:] &= ~word[:-1]
        at = offsets[:-1][offsets[:-1] < len(data)]
        begin[at] = word[at]
        starts = np.flatnonzero(begin)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        sums = np.add.reduceat(self.value[data] * self.up[:len(data)], starts)
        return mix(sums * self.down[starts]), np.searchsorted(starts, offsets)
