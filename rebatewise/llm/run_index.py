"""A run-length index of a text block, and matching statistics from it.

In the Burrows-Wheeler transform of repetitive text, equal characters stand in long
runs. Where two neighbours in suffix order follow the same character, the match of the
suffixes one character earlier is one longer, so match lengths need working out only at
the ends of runs; all others follow from these samples while the text is read backwards.
"""

from __future__ import annotations

import numpy as np

#: Texts up to 2 ** PACKED long sort faster: position and key share one number.
PACKED = 21


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in order, and (width, ranks of the strings of that width) of each round.

    Zeros end strings: no two of them are equal, and they sort by their place.
    """
    n = len(text)
    letters, code = np.unique(text, return_inverse=True)
    code = code.astype(np.int64) + (letters[0] != 0)
    bits = int(code.max() + 1).bit_length()
    width = (62 - PACKED) // bits
    padded = np.concatenate([code, np.zeros(width, np.int64)])
    key, single = np.zeros(n, np.int64), np.zeros(n, bool)
    for k in range(width):
        single |= padded[k:k + n] == 0  # what follows the end of a string doesn't count
        key = (key << bits) | np.where(single, 0, padded[k:k + n])
    levels = []
    while True:
        if n < 1 << PACKED:
            packed = np.sort((key << PACKED) | np.arange(n))
            order, ordered = packed & ((1 << PACKED) - 1), packed >> PACKED
        else:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
        new = np.ones(n, bool)
        new[1:] = ordered[1:] != ordered[:-1]
        if not levels:
            new |= single[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(new, dtype=np.int32)
        levels.append((width, rank))
        if new.all():
            return order, levels
        key = rank.astype(np.int64) * (1 << PACKED if n < 1 << PACKED else n + 1)
        key[:n - width] += rank[width:]
        width *= 2


def common(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray,
           text: np.ndarray) -> np.ndarray:
    """Length of the common start of suffixes a[i] and b[i]."""
    n, length = len(text), np.zeros(len(a), np.int64)

    def equal(values: np.ndarray) -> np.ndarray:
        x, y = a + length, b + length
        ok = (x < n) & (y < n)
        ok[ok] = values[x[ok]] == values[y[ok]]
        return ok

    for width, rank in reversed(levels):
        length[equal(rank)] += width
    for _ in range(levels[0][0]):
        ok = equal(text)
        ok[ok] = text[(a + length)[ok]] != 0
        length[ok] += 1
    return length


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """For every position, the length of the longest match that it has elsewhere in the text.

    `text` holds whole numbers; zeros end strings, and no match goes over one.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    if text[-1]:
        return matching_statistics(np.append(text, 0))[:-1]
    n = len(text)
    order, levels = suffix_order(text)
    before = text[order - 1].astype(np.int64)
    before[order == 0] = 0
    # Between rows k and k + 1 a run ends. Strings' ends differ from each other.
    edge = (before[1:] != before[:-1]) | (before[1:] == 0)
    best = np.zeros(n, np.int64)
    for upper in (True, False):
        # Each suffix's partner is the one above it in the order, or the one below.
        rows, others = (order[1:], order[:-1]) if upper else (order[:-1], order[1:])
        alone = order[0] if upper else order[-1]
        partner = np.full(n, -1, np.int64)
        partner[rows] = others
        sample = np.zeros(n + 1, bool)
        sample[np.append(rows[edge], alone)] = True  # one to the right of a sample
        sample = sample[1:]
        sample[-1] = True
        at = np.flatnonzero(sample)
        length = np.zeros(len(at), np.int64)
        real = partner[at] >= 0
        length[real] = common(levels, at[real], partner[at][real], text)
        steps = np.diff(at, prepend=-1)
        best = np.maximum(best, np.repeat(length + at, steps) - np.arange(n))
    return best
