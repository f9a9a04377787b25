"""Scores of texts by a language model of bytes: prediction by partial matching.

1. Every task numbers the distinct words of a chunk of text, and keeps its texts as word numbers.
   It counts the words of texts to learn from, and in them each byte after the ORDER bytes before it.
2. The counts of all chunks are added up. Sorted by context, the nearest byte first, they are a
   trie: the contexts that share their last bytes stand together. A byte that was never seen in
   its context escapes to the next shorter one. The chance of an escape is estimated from how
   many different bytes a context has had, and these bytes are left out further down.
3. Chunks get back the values of just the words and contexts that they hold, and add them up
   by text. Neither texts nor the trie are ever gathered in one place.

Words are joined by single spaces, and contexts reach back across them into the words before. Only
the first ORDER - 1 bytes of a word see that far. They are looked up for each distinct pair of what
stands before a word and how it begins, and the other bytes once for each distinct word. A text
begins after spaces and ends with an empty word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.grouped import whole_groups
from rebatewise.llm.terms import pieces, words
from rebatewise.llm.textbytes import byte_view
from rebatewise.llm.vocabulary import Vocabulary
from rebatewise.llm.workers import frugal
from rebatewise.session import materialize, small_batches

#: Bytes of context. A byte and its context make up one number of 8 * (ORDER + 1) bits.
ORDER = 4
#: Bytes of text in a chunk.
CHUNK = 1 << 23


def contexts(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(keys, word): a key for each byte of the words whose context lies within its word and the
    space before it, and the number of that word. The space after a word is its last byte.

    A key holds the ORDER bytes before, the nearest one in the highest place, and the byte itself.
    """
    data = np.frombuffer(b" " + b" ".join([*found, b""]), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    inner = np.maximum(lengths - (ORDER - 1), 0)
    word = np.repeat(np.arange(len(found)), inner)
    skipped = np.cumsum(lengths) - np.cumsum(inner)
    at = np.arange(len(word)) + 1 + skipped[word]
    keys = data[at]
    for k in range(1, ORDER + 1):
        keys |= data[at - k] << 8 * (ORDER + 1 - k)
    return keys, word


def beginnings(found: list[bytes], tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each token the ORDER - 1 bytes before its space and the first ORDER - 1 of its own.

    `tokens` are numbers of words, and lengths counts those of each text.
    """
    n = ORDER - 1
    places, spaces = 1 << 8 * np.arange(n - 1, -1, -1), int.from_bytes(b" " * n)
    first, last = (np.frombuffer(b"".join(ends), np.uint8).reshape(-1, n) @ places for ends in (
        [w[:n].ljust(n) for w in found], [w[-n:].rjust(n) for w in found]))
    size = np.fromiter((min(len(w), n) for w in found), np.uint8, len(found))
    start = np.append(0, np.cumsum(lengths)[:-1])[:len(tokens)]
    text = last[tokens]
    # Short words show what stands before them. Each step gets at least two more bytes right.
    short = np.flatnonzero((size < n)[tokens])
    width = 8 * size[tokens[short]].astype(np.int64)
    own, begins = text[short] & (1 << width) - 1, np.isin(short, start)
    for _ in range((n + 1) // 2):
        before = np.where(begins, spaces, text[short - 1])
        text[short] = ((before << 8 | 32) << width | own) & (1 << 8 * n) - 1
    text[1:] = text[:-1]
    text[start] = spaces
    text <<= 8 * n
    text |= first[tokens]
    return text


def beginning_contexts(begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, row): a key for each byte of a word's beginning, and the number of that beginning."""
    n = ORDER - 1
    data = np.empty((len(begin), 2 * n + 1), np.int64)
    for k in range(n):
        data[:, k] = begin >> 8 * (2 * n - 1 - k) & 255
        data[:, n + 1 + k] = begin >> 8 * (n - 1 - k) & 255
    data[:, n] = 32
    # A word's bytes end with the first space.
    inside = np.ones((len(begin), n), bool)
    for k in range(1, n):
        inside[:, k] = inside[:, k - 1] & (data[:, n + k] != 32)
    keys = data[:, n + 1:].copy()
    for k in range(1, ORDER + 1):
        keys |= data[:, n + 1 - k:2 * n + 1 - k] << 8 * (ORDER + 1 - k)
    return keys[inside], np.nonzero(inside)[0]


def log_chances(keys: np.ndarray, count: np.ndarray, near: np.ndarray) -> np.ndarray:
    """log10 of the chance of each key's byte in its context.

    `count` says how often each key was seen. Keys that begin with the same two bytes of context
    must come together. near[b, c] tells how often byte c came after byte b in all texts.
    """
    byte = keys & 255
    chance, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    longer = None
    for order in range(ORDER, -1, -1):
        # Each context and byte is an entry. Rows are the keys.
        if order > 1:
            entries, row, entry = np.unique(keys >> 8 * (ORDER + 1 - order) << 8 | byte,
                                            return_index=True, return_inverse=True)
            n, context = np.bincount(entry, count), np.unique(entries >> 8, return_inverse=True)[1]
        elif order:
            row, entry = None, (keys >> 8 * ORDER) * 256 + byte
            n, context = near.ravel(), np.repeat(np.arange(256), 256)
        else:
            entry, n, context = byte, near.sum(axis=0), np.zeros(256, np.int64)
        new, rest = np.bincount(context, n > 0)[context[entry]], np.bincount(context, n)[context[entry]]
        if longer is not None:
            # Bytes that the longer context has had are left out of this one.
            above, above_row, above_context, above_entry = longer
            same = n[entry[above_row] if above_row is not None else np.tile(np.arange(256), 256)]
            at = above_context[above_entry]
            new = new - np.bincount(above_context, above > 0)[at]
            rest = rest - np.bincount(above_context, same * (above > 0))[at]
        usable = open_ & (new > 0)
        hit = usable & (n[entry] > 0)
        missed = usable & ~hit
        chance[hit] += np.log10(n[entry][hit] / (rest + new)[hit])
        chance[missed] += np.log10(new[missed] / (rest + new)[missed])
        open_ &= ~hit
        if order:
            longer = n, row, context, entry
    chance[open_] -= np.log10(256 - (n > 0).sum())
    return chance


def chunked(docs: DataFrame, kind: str) -> DataFrame:
    """(chunk, ids, lengths, low, high, words, counts, keys, key_counts) of (id, text, learn) rows.

    Texts are strung together as word numbers, of which `low` and `high` hold two bytes each;
    lengths counts the words of each. The counts are those of texts to learn from.
    """
    names = ["ids", "lengths", "low", "high", "words", "counts", "keys", "key_counts"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids, lengths, learned, tokens = Vocabulary(), [], [], [], []

        def chunk() -> pa.RecordBatch:
            found, learn = np.concatenate(tokens), np.repeat(learned, lengths)
            # Frequent words get small numbers, which pack well.
            order = np.argsort(-np.bincount(found), kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            found, known = rank[found], [vocabulary.new[k] for k in order]
            counts = np.bincount(found[learn], minlength=len(known))
            begin, place = np.unique(beginnings(known, found, np.array(lengths)), return_inverse=True)
            begun = np.bincount(place[learn], minlength=len(begin))
            (inner, word), (outer, row) = contexts(known), beginning_contexts(begin)
            keys, place = np.unique(np.append(inner, outer), return_inverse=True)
            key_counts = np.bincount(place, np.append(counts[word], begun[row])).astype(np.int64)
            lists = [pa.concat_arrays(ids), pa.array(lengths, pa.int64()), pa.array(known, pa.binary()),
                     *map(pa.array, (counts, keys, key_counts))]
            rows = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            rows[2:2] = [pa.array([(found >> shift & 0xFFFF).astype("<u2").tobytes()], pa.binary())
                         for shift in (0, 16)]
            return pa.RecordBatch.from_arrays(rows, names)

        size = 0
        for batch in batches:
            data, at = byte_view(batch.column(1))
            for i, learn in enumerate(batch.column(2).to_pylist()):
                length = 1
                for piece in pieces(data[at[i]:at[i + 1]].tobytes()):
                    own = words(piece)
                    tokens.append(np.fromiter(map(vocabulary.__getitem__, own), np.int64, len(own)))
                    length += len(own)
                tokens.append(np.array([vocabulary[b""]]))
                ids.append(batch.column(0)[i:i + 1])
                lengths.append(length)
                learned.append(learn)
                size += int(at[i + 1] - at[i])
                if size >= CHUNK:
                    yield chunk()
                    vocabulary, size = Vocabulary(), 0
                    for rows in (ids, lengths, learned, tokens):
                        rows.clear()
        if ids:
            yield chunk()

    return docs.mapInArrow(frugal(number), f"ids array<{kind}>, lengths array<long>, low binary, high binary, "
                                   "words array<binary>, counts array<long>, keys array<long>, "
                                   "key_counts array<long>") \
        .withColumn("chunk", F.monotonically_increasing_id())


def _by_chunk(rows: DataFrame, value: str, *more: Column) -> DataFrame:
    """The values of (chunk, place, value) rows as one array a chunk, in order."""
    return rows.groupBy("chunk").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", value))), lambda x: x[value]).alias(value), *more)


def key_chances(keys: DataFrame) -> DataFrame:
    """(key, chance) from (key, n), where n says how often a key was seen."""
    # At most 256 * 256 rows.
    near = np.zeros((256, 256))
    for r in keys.groupBy(F.shiftright("key", 8 * ORDER).alias("b"), F.col("key").bitwiseAND(255).alias("c")) \
            .agg(F.sum("n").alias("n")).collect():
        near[r["b"], r["c"]] = r["n"]

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches, ["context"]):
            key, n = rows.column("key").to_numpy(), rows.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(log_chances(key, n, near))],
                                             ["key", "chance"])

    return keys.withColumn("context", F.shiftright("key", 8 * (ORDER - 1))).repartition("context") \
        .sortWithinPartitions("context").mapInArrow(frugal(work_out), "key long, chance double")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_tokens, n_known, train_tokens, base_score, score.

    `learn` tells which rows to learn from. Words are runs of characters other than ASCII white
    space, with A-Z in lower case; each text has an end, which counts as a word. score is log10
    of the chance that the model gives to the text's words. base_score is the same by word
    counts alone, with one added to each count and room for one unknown word. n_known words
    occur in the train_tokens words learned from.

    NULL counts as an empty text, which has its end only. Repeated rows are learned from and
    scored each time, other columns are ignored, and without rows to learn from all bytes are
    equally likely.
    """
    # A chunk is a row of many megabytes. Larger batches would hold several of them at once.
    small_batches(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    chunks = materialize(chunked(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn")), kind), "word_chunks")

    held = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")) \
        .select("chunk", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    of_word = W.partitionBy("word")
    held = held.select("chunk", "place", F.sum("n").over(of_word).alias("count"),
                       F.row_number().over(of_word.orderBy("chunk")).alias("row"))
    # Each known word is new in one chunk.
    counts = materialize(_by_chunk(held, "count", F.count_if(F.expr("row = 1 AND count > 0")).alias("new")),
                         "word_counts")

    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("keys", "key_counts")).alias("place", "k")) \
        .select("chunk", "place", F.col("k.keys").alias("key"), F.col("k.key_counts").alias("n"))
    chances = key_chances(materialize(asked.groupBy("key").agg(F.sum("n").alias("n")), "contexts"))
    chances = _by_chunk(asked.select("chunk", "place", "key").join(chances, "key"), "chance")

    known_words = counts.agg(F.sum("new")).first()[0] or 0
    total = chunks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids, lengths, known, count, chance = (batch.column(c)[k].values for c in
                                                      ("ids", "lengths", "words", "count", "chance"))
                low, high = (np.frombuffer(batch.column(c)[k].as_buffer(), "<u2") for c in ("low", "high"))
                tokens = low + (high.astype(np.int64) << 16)
                n, lengths, known = count.to_numpy(), lengths.to_numpy(), known.to_pylist()
                begin, place = np.unique(beginnings(known, tokens, lengths), return_inverse=True)
                (inner, word), (outer, row) = contexts(known), beginning_contexts(begin)
                own = chance.to_numpy()[np.unique(np.append(inner, outer), return_inverse=True)[1]]
                values = ((np.bincount(word, own[:len(word)], len(known)), tokens, float),
                          (np.bincount(row, own[len(word):], len(begin)), place, float),
                          (np.log10((n + 1) / (total + known_words + 1)), tokens, float),
                          (n > 0, tokens, np.int64))
                start = np.append(0, np.cumsum(lengths)[:-1])
                inside, begun, base, is_known = (np.add.reduceat(v[at], start, dtype=t) for v, at, t in values)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths), pa.array(is_known), pa.array(np.full(len(ids), total)),
                     pa.array(base), pa.array(inside + begun)],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return chunks.select("chunk", "ids", "lengths", "low", "high", "words") \
        .join(counts.select("chunk", "count"), "chunk").join(chances, "chunk").drop("chunk") \
        .mapInArrow(frugal(add_up), f"id {kind}, n_tokens long, n_known long, train_tokens long, "
                            "base_score double, score double").withColumnRenamed("id", id_col)
