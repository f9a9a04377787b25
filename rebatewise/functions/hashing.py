"""Deterministic row identities.

Ledger records and reruns must agree on a row's id, so ids are hashes of the
row's own text, never random values or positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rebatewise.functions.text import _col, trim_edges

FINGERPRINT_HEX_DIGITS = 16


def _nonblank(c: Column | str, trimmed: bool) -> Column:
    t = _col(c) if trimmed else trim_edges(c)
    return F.nullif(t, F.lit(""))


def joined_nonblank(cols: Sequence[Column | str], trimmed: bool = False) -> Column:
    """`|`-joined trimmed non-blank values; NULL when every value is blank.

    With `trimmed=True` the columns are taken as already trimmed, so a caller
    that trims once in an earlier projection does not trim again here.
    """
    joined = F.concat_ws("|", *[_nonblank(c, trimmed) for c in cols])
    return F.nullif(joined, F.lit(""))


def digest(text: Column) -> Column:
    """First 16 lowercase hex digits of SHA-256 over the UTF-8 text."""
    return F.substring(F.sha2(text, 256), 1, FINGERPRINT_HEX_DIGITS)


def fingerprint(source: str, primary: Sequence[Column | str],
                fallback: Sequence[Column | str], trimmed: bool = False) -> Column:
    """`<source>_<16 hex>` over the primary values, else over the fallback values.

    Both lists are joined with `|` after trimming, skipping blank values.
    """
    text = F.coalesce(joined_nonblank(primary, trimmed), joined_nonblank(fallback, trimmed),
                      F.lit(""))
    return F.concat(F.lit(f"{source}_"), digest(text))


def keyed_fingerprint(source: str, parts: Sequence[Column | str]) -> Column:
    """`<source>_<16 hex>` over the given parts joined by `|`, NULL parts skipped."""
    return F.concat(F.lit(f"{source}_"),
                    digest(F.concat_ws("|", *[_col(p).cast("string") for p in parts])))


def surrogate_key(cols: Sequence[Column | str]) -> Column:
    """Lowercase hex MD5 of the values joined by `-`, NULL counted as empty text.

    `concat_ws` alone would drop NULL slots and shift the remaining values.
    """
    return F.md5(F.concat_ws("-", *[F.coalesce(_col(c), F.lit("")) for c in cols]))


def line_identity(cols: Sequence[Column | str]) -> Column:
    """SHA-256 of a struct's JSON; equal exactly when all values are equal.

    Used to compare whole lines across files without carrying every column
    through a join. Field names keep NULL and empty values apart.
    """
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)
