"""Numbers for the words of a task, so that each distinct word is looked at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Vocabulary(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        self.new.append(word)
        return n

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []


class WordValues:
    """Rows of numbers for words, worked out when a word first appears.

    `of(words)` gives one row of values per word. Beyond `most` words the table
    starts anew, which bounds its memory and changes no result.
    """

    def __init__(self, work_out: Callable[[list[str]], np.ndarray], most: int = 400_000) -> None:
        self.work_out, self.most = work_out, most
        self.numbers, self.rows = Vocabulary(), None

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.numbers) > self.most:
            self.numbers, self.rows = Vocabulary(), None
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            fresh, n = self.work_out(self.numbers.new), len(self.numbers)
            if self.rows is None or len(self.rows) < n:
                grown = np.zeros((2 * n, *fresh.shape[1:]), fresh.dtype)
                if self.rows is not None:
                    grown[:len(self.rows)] = self.rows
                self.rows = grown
            self.rows[n - len(fresh):n] = fresh
            self.numbers.new = []
        return self.rows[at] if self.rows is not None else np.zeros((0, 1))


def total_by_text(values: np.ndarray, counts: list[int]) -> np.ndarray:
    """Sums of the rows of `values` that belong to each text, `counts` rows a text."""
    ends = np.cumsum([0, *counts])
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    return total[ends[1:]] - total[ends[:-1]]
