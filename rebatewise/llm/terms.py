"""Words and terms of UTF-8 texts, split at the speed of bytes."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

#: Long texts are split in pieces of about so many bytes, which bounds the memory of a split.
PIECE = 1 << 22
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def keeping(characters: str) -> bytes:
    """A translation to split terms by: A-Z in lower case, and spaces for all ASCII characters
    but `characters`. What lies beyond ASCII always belongs to a term."""
    kept = characters.encode()
    return bytes(c if c >= 0x80 or c in kept else 0x20 for c in
                 bytes(range(256)).lower())


#: Terms of letters, and terms of letters and digits.
LETTERS = keeping(string.ascii_lowercase)
LETTERS_AND_DIGITS = keeping(string.ascii_lowercase + string.digits)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text cut at white space, so that no word is cut."""
    start = 0
    while len(text) - start > PIECE:
        space = _SPACE.search(text, start + PIECE)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:] if start else text


def words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def terms(text: bytes, table: bytes) -> list[bytes]:
    """The terms that `table`, made by `keeping`, leaves."""
    return text.translate(table).split()
