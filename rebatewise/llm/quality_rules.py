"""Quality rules: repetition within a text, and lines that a host repeats across documents.

Lines on too many distinct documents of a host are taken out; a document that keeps
little of its text then is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.grouping import join_groups
from rebatewise.llm.line_dedup import line_key, line_pages
from rebatewise.llm.textbytes import SPACES, WordHasher, byte_view, mix, slices
from rebatewise.session import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of values[at[i]:at[i + 1]]."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of WINDOW words which the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    order = np.argsort(runs := mix(runs))
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += again
    edge[WINDOW:] -= again
    return int((np.cumsum(edge) > 0).sum())


def text_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, page) to (id, the columns of STATS, page)."""
    hasher = WordHasher(lower=False)
    letter = np.ones(256, bool)
    letter[0x80:0xC0] = False  # later bytes of a character
    letter[list(SPACES)] = False
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in batches:
        data, at = byte_view(batch.column(1))
        for i, j in slices(at):
            part, own = data[at[i]:at[j]], at[i:j + 1] - at[i]
            words, first = hasher.words(part, own)
            raw = part.tobytes()
            lines = [[x for x in raw[a:b].split(b"\n") if x.strip(SPACES)]
                     for a, b in zip(own[:-1], own[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[i:j], pa.array(np.diff(first)), pa.array(sums(letter[part], own)),
                 pa.array(sums(symbol[part], own)),
                 pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                 pa.array([repeated_words(words[a:b]) for a, b in
                           zip(first[:-1], first[1:], strict=True)], pa.int64()),
                 batch.column(2)[i:j]],
                ["id", *(c.split()[0] for c in STATS.split(", ")), "page"])


def frequent_words(docs: DataFrame, lines: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """(page, n_frequent): how many words a text has in the lines that `lines` (host, line) names
    for its host. `page` is `page_of` host and text; texts without such a line are left out."""
    host, text = F.col(host_col), F.col(text_col)
    every = docs.select(page_of(host, text).alias("page"), host.alias("host"),
                        F.posexplode(F.split(text, "\n")).alias("place", "text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    # Copies of a page have the same rows. One key for host and line lets hosts be NULL.
    held = every.select("page", "place", F.xxhash64("host", line_key(F.col("text"))).alias("key"),
                        words.alias("n")).filter("n > 0").distinct()
    wanted = lines.select(F.xxhash64("host", "line").alias("key"), F.lit(True).alias("frequent"))
    return join_groups(materialize(held, "page_lines"), wanted, ["key"], by="page") \
        .filter("frequent").groupBy("page").agg(F.sum("n").alias("n_frequent"))


def page_of(host: Column, text: Column) -> Column:
    """A key for a text on a host."""
    return F.xxhash64(host, text)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source", max_pages: int = 50, min_left: int = 10) -> DataFrame:
    """One row per row of `docs`: its text's counts, base_failed and kept.

    base_failed: fewer than 10 words, or over 20 % of the words in repeated windows.
    A line on more than `max_pages` distinct documents of a host is taken out of all
    of them (see `line_pages`: copies of a document count once). A document with under
    `min_left` percent of its words left is depleted and not kept. A NULL text has no
    words; documents without a host share one; repeated rows each get their own row.
    """
    lines = line_pages(docs, host_col, text_col, max_pages + 1).select("host", "line")
    frequent = frequent_words(docs, lines, host_col, text_col)
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                          page_of(F.col(host_col), F.col(text_col)).alias("page")) \
        .mapInArrow(text_stats, f"id {dict(docs.dtypes)[id_col]}, {STATS}, page long")
    left = F.col("n_words") - F.coalesce("n_frequent", F.lit(0))
    counted = join_groups(materialize(counted, "text_counts"), frequent, ["page"], by="id") \
        .select("id", *(c.split()[0] for c in STATS.split(", ")), left.alias("n_words_left"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = 100 * F.col("n_words_left") < min_left * F.col("n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted) \
        .withColumnRenamed("id", id_col)
