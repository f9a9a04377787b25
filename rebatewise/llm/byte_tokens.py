"""Token ids of a byte-level BPE vocabulary, with each distinct word encoded once."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

#: How texts are split before merging; the vocabulary was made for this pattern.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

#: Text that stands for the end of a document; its id follows those of the vocabulary.
END = "<|endoftext|>"


class ByteTokens:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Where a text spells out END, that is one token, and the text on either side is encoded
    on its own.

    The pattern always starts a new part at a single space between two characters that
    aren't white space, so a text's ids are those of its space-separated words, strung
    together. Texts with other white space around a space are encoded whole.
    """

    def __init__(self, ranks_file: str, most: int = 600_000) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END: max(ranks.values()) + 1})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[n for b, n in ranks.items() if b[:1] == b" "]] = True
        self.most, self.known = most, {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encodes new words in one go; the first id of each starts with its space."""
        plain = []
        for w in words:
            if w and not w[0].isspace() and not w[-1].isspace():
                plain.append(w)
            else:
                self.known[w] = None
        if plain:
            ids = np.array(self.encoding.encode_ordinary(" " + " ".join(plain)), "<u4")
            first = np.flatnonzero(self.spaced[ids]).tolist()
            raw = ids.tobytes()
            for w, a, b in zip(plain, first, [*first[1:], len(ids)], strict=True):
                self.known[w] = raw[4 * a:4 * b]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known = {}
        parts = [t.split(" ") for t in texts]
        self._learn({w for p in parts for w in p[1:]}.difference(self.known))
        out = []
        for text, (first, *rest) in zip(texts, parts, strict=True):
            tail = [self.known[w] for w in rest]
            if None in tail or first and first[-1].isspace() or END in text:
                out.append(self.whole(text))
            else:
                out.append(self.whole(first) + b"".join(tail))
        return out
