"""Sets of word shingles, their MinHash samples, band keys and odd sketches."""

from __future__ import annotations

import numpy as np

from rebatewise.llm.textbytes import WordHasher, mix


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int,
                 hasher: WordHasher) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, first = hasher.words(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k:k + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.array([whole ^ w]))[0] + np.uint64(1)
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


class Signer:
    """MinHash samples of shingle sets: `bands` band keys of `rows` samples each, and an
    odd sketch, in which every one of `samples` samples flips one of `bits` bits."""

    def __init__(self, bands: int, rows: int, samples: int, bits: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        n = max(samples, bands * rows)
        self.bands, self.rows, self.bits = bands, rows, bits
        self.factors = rng.integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.salts = rng.integers(0, 1 << 63, n, np.uint64)

    def farthest(self, similarity: float, sigmas: float = 5.0) -> int:
        """Most bits in which two sketches differ at this similarity, so many standard
        deviations above the mean."""
        n, m = len(self.factors), self.bits
        apart = 2 * n * (1 - similarity)
        kept = (1 - 2 / m) ** apart
        sampling = kept * 2 * (n * similarity * (1 - similarity)) ** 0.5
        landing = (m / 4 * (1 - kept ** 2)) ** 0.5
        return int(m / 2 * (1 - kept) + sigmas * (sampling ** 2 + landing ** 2) ** 0.5) + 1

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """The least value of each of the hash functions over each set."""
        out = np.empty((len(sets), len(self.factors)), np.uint32)
        for i, s in enumerate(sets):
            low = (s >> np.uint64(32)).astype(np.uint32)
            least = None
            for k in range(0, len(low), 4096):
                part = (self.factors * low[None, k:k + 4096]).min(axis=1)
                least = part if least is None else np.minimum(least, part)
            out[i] = 0 if least is None else least
        return out

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        n = self.bands * self.rows
        one = mix(samples[:, :n].astype(np.uint64) + self.salts[:n])
        keys = one.reshape(len(samples), self.bands, self.rows).sum(axis=2, dtype=np.uint64)
        return mix(keys).view(np.int64)

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Parity bitmaps as 64-bit words. Samples that two sets share cancel out in the
        XOR of their sketches, so its population count tells how many they don't."""
        bit = mix(samples.astype(np.uint64) ^ self.salts) % np.uint64(self.bits)
        flat = bit.astype(np.int64) + np.arange(len(samples))[:, None] * self.bits
        odd = np.bincount(flat.ravel(), minlength=len(samples) * self.bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)
