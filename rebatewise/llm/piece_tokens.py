"""SentencePiece encoding and decoding by suffix-array matching.

The new words of a batch are strung together and indexed by a suffix array. A binary
search finds for every piece of the vocabulary the range of suffixes that start with it,
and so all places where it occurs: edges from one character position to another. Sorted
by word, priority and position, the edges are relaxed: an edge that spans two neighbouring
steps of a word's path replaces them, best piece first, leftmost among equals, until no
edge fits. That is the segmentation a BPE vocabulary defines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.run_index import suffix_order

SPACE = "▁"
#: Texts whose new words are indexed together.
TEXTS = 1000


class PieceTokens:
    """Encodes texts with a BPE model that has byte fallback and leaves characters as they are.

    Pieces with a space mark have it in front, so a text's words, each with the space
    before it, are encoded on their own.
    """

    def __init__(self, model_file: str, most: int = 600_000) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in names.values()):
            raise ValueError("a piece of this model spans several words")
        self.codes = {c: k for k, c in enumerate(sorted(set("".join(names.values()))), 1)}
        self.code = np.zeros(0x110000, np.int16 if len(self.codes) < 1 << 15 else np.int32)
        self.code[[ord(c) for c in self.codes]] = list(self.codes.values())
        self.single = np.full(len(self.codes) + 2, -1, np.int64)
        for i, p in names.items():
            if len(p) == 1:
                self.single[self.codes[p]] = i
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.text = {i: p.encode() for i, p in names.items()} | {i: bytes([b]) for b, i in self.byte.items()}
        longer = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: -model.get_score(i))
        self.piece = np.array(longer, np.int64)
        self.length = np.array([len(names[i]) for i in longer], np.int64)
        self.letters = np.zeros((len(longer), int(self.length.max(initial=1))), np.int64)
        for k, i in enumerate(longer):
            self.letters[k, :self.length[k]] = [self.codes[c] for c in names[i]]
        self.most, self.known = most, {}

    def _ranges(self, text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every piece, the range of suffixes in the order that start with it."""
        low, high = np.zeros(len(self.piece), np.int64), np.full(len(self.piece), len(order))
        for k in range(self.letters.shape[1]):
            open_ = np.flatnonzero((self.length > k) & (low < high))
            want = self.letters[open_, k]
            edges = []
            for more in (0, 1):  # first suffix whose character k is not less than `want`, and than the next
                a, b = low[open_].copy(), high[open_].copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    at = np.minimum(order[np.minimum(middle, len(order) - 1)] + k, len(text) - 1)
                    less = (text[at] < want + more) & (a < b)
                    a = np.where(less, middle + 1, a)
                    b = np.where(less, b, np.minimum(b, middle))
                edges.append(a)
            low[open_], high[open_] = edges
        return low, high

    def _learn(self, words: list[str]) -> None:
        """Encodes words, given without the space before them."""
        if not words:
            return
        joined = SPACE + f"\0{SPACE}".join(words) + "\0"
        text = self.code[np.frombuffer(joined.encode("utf-32-le"), np.uint32)].astype(np.int64)
        ends = np.cumsum([len(w) + 2 for w in words]) - 1
        text[text == 0] = len(self.codes) + 1  # a character without a piece
        text[ends] = 0
        order, _ = suffix_order(text)
        low, high = self._ranges(text, order)
        times = high - low
        rank = np.repeat(np.arange(len(times)), times)
        begin = order[np.arange(len(rank)) - np.repeat(np.cumsum(times) - times, times) + low[rank]]
        word = np.cumsum(text == 0)[begin]
        place, order_of = int(len(text)).bit_length(), int(len(self.piece)).bit_length()
        edges = np.sort((word << (place + order_of)) | (rank << place) | begin)
        begin, word = edges & ((1 << place) - 1), edges >> (place + order_of)
        rank = (edges >> place) & ((1 << order_of) - 1)
        end = begin + self.length[rank]
        token, step = self.single[text], np.arange(1, len(text) + 2)
        alive = text != 0
        while len(begin):
            fits = np.flatnonzero(alive[begin] & (step[np.minimum(step[begin], len(text))] == end))
            of = word[fits]
            best = fits[np.concatenate([[True], of[1:] != of[:-1]])] if len(of) else fits
            alive[step[begin[best]]] = False
            step[begin[best]] = end[best]
            token[begin[best]] = self.piece[rank[best]]
            busy = np.zeros(len(words) + 1, bool)
            busy[word[best]] = True
            keep = busy[word] & alive[begin]
            begin, end, word, rank = begin[keep], end[keep], word[keep], rank[keep]
        starts = np.concatenate([[0], ends[:-1] + 1])
        kept = np.cumsum(np.concatenate([[0], alive]))
        raw = token[alive].astype("<i4").tobytes()
        for w, a, b, x in zip(words, kept[starts].tolist(), kept[ends].tolist(), starts.tolist(), strict=True):
            ids = raw[4 * a:4 * b]
            if b"\xff\xff\xff\xff" in ids:  # characters without a piece become bytes
                at = np.flatnonzero(alive[x:x + len(w) + 1])
                spelt = SPACE + w
                ids = np.array([i for p in at for i in ([token[x + p]] if token[x + p] >= 0 else
                                                        [self.byte[c] for c in spelt[p].encode()])],
                               "<i4").tobytes()
            self.known[w] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > self.most:
            self.known = {}
        split = []
        for t in texts:
            if not t:
                split.append([])
            elif "  " in t or SPACE in t or t[0] == " " or t[-1] == " ":
                split.append([w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*",
                                                        SPACE + t.replace(" ", SPACE))])
            else:
                split.append(t.split(" "))
        self._learn(sorted({w for words in split for w in words}.difference(self.known)))
        return [b"".join([self.known[w] for w in words]) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, ids (array of int), n_tokens, and whether decoding
    them gives the text back.

    A NULL text counts as empty and has no ids. The space mark itself decodes to a space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = PieceTokens(model_file)
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                texts = [t or "" for t in batch.column(1)[i:i + TEXTS].to_pylist()]
                found = tokens.encode(texts)
                n = np.array([len(x) // 4 for x in found], np.int64)
                ids = np.frombuffer(b"".join(found), "<i4")
                at = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                same = [tokens.decode(ids[a:b]) == t for a, b, t in zip(at[:-1], at[1:], texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + TEXTS], pa.ListArray.from_arrays(pa.array(at), pa.array(ids)),
                     pa.array(n), pa.array(same)], ["id", "ids", "n_tokens", "round_trip"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, ids array<int>, n_tokens long, round_trip boolean") \
        .withColumnRenamed("id", id_col)
