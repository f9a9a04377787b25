"""Text cleaning expressions for delivered feed values.

Every feed column arrives as text exactly as the sender wrote it. These helpers
return Spark Column expressions (JVM-side, inside whole-stage codegen); none of
them evaluates Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge whitespace in the Unicode sense (the White_Space property): tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space. Plain `trim` removes ASCII spaces only.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Strip leading and trailing whitespace, keeping case and inner spaces.

    Most delivered values have no edge whitespace, so the set trim (whose
    cost grows with the size of the character set) only runs when the first
    or last character is a control character, a space or non-ASCII. Strings
    compare as UTF-8 bytes, so every non-ASCII character sorts at or above
    DEL (0x7F).
    """
    c = _col(c)
    first, last = F.substring(c, 1, 1), F.substring(c, -1, 1)
    edge = (first <= " ") | (last <= " ") | (first >= "\x7f") | (last >= "\x7f")
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with blank turned into NULL."""
    return blank_to_null(trim_edges(c))


def strip_float_suffix(c: Column | str) -> Column:
    """Drop a trailing `.0` that a float-typed export adds to integer ids."""
    c = _col(c)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def clean_id(c: Column | str) -> Column:
    """Trimmed id text without a `.0` suffix; blank becomes NULL."""
    return blank_to_null(strip_float_suffix(trim_edges(c)))


def upper_trim(c: Column | str) -> Column:
    """Trimmed, upper-cased text for dimension attributes; NULL stays NULL."""
    return F.upper(trim_edges(c))


def _opens_word(text: str, at: int) -> bool:
    """Whether the capital at this place begins a word inside a run of letters."""
    before, after = text[at - 1:at], text[at + 1:at + 2]
    if not before.isascii() or not before.isalnum():
        return False
    return not before.isupper() or (after.isascii() and after.islower())


def snake_case(name: str) -> str:
    """The snake_case form of a column label: `Net Amount` -> `net_amount`.

    Words end at white space, at hyphens, where a capital follows a small letter or a
    digit, and before the last capital of a run that a small letter follows, as in
    `HTTPCode` -> `http_code`. White space around the label is dropped.
    """
    label, out, gap = str(name).strip(), [], False
    for at, c in enumerate(label):
        if c == "-" or c.isspace():
            gap = True
            continue
        if gap or ("A" <= c <= "Z" and _opens_word(label, at)):
            out.append("_")
        out.append(c.lower())
        gap = False
    return "".join(out) + "_" * gap
