"""Removal of long byte strings that occur more than once in a corpus.

1. Every string of `length` bytes holds an anchor: the `ANCHOR` bytes in it whose hash is
   least. Equal strings have equal anchors at equal places, so only text around anchors
   that occur twice needs a closer look. The strings with one anchor form a segment;
   equal segments are known by their hash, and all their strings are repeated.
2. What is left are segments that share an anchor but differ somewhere. They meet by
   anchor, each different segment once, in a run-length index (see `run_index`), whose
   matching statistics tell for every place how long a match it has elsewhere.
3. Strings marked as repeated are joined to spans and cut from their documents.

Runs of words are found in the same way, in texts whose words are replaced by hashes.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.grouped import whole_groups
from rebatewise.llm.grouping import join_groups
from rebatewise.llm.run_index import matching_statistics
from rebatewise.llm.textbytes import SPACES, WordHasher, byte_view, mix, slices
from rebatewise.llm.workers import frugal
from rebatewise.session import materialize

ANCHOR = 128
#: Bytes that go into one index, and strings of a document looked at in one step.
BLOCK = 1 << 20
#: Different segments with one anchor beyond which their strings are counted one by one.
CROWD = 2500

_ODD = 0x9E3779B97F4A7C15


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every string of `width` bytes."""
    value, total, done, size = data.astype(np.uint64) + np.uint64(0x1F3), None, 0, 1
    value = mix(value)
    while True:  # joins the strings of 1, 2, 4, ... bytes that `width` consists of
        if width & size:
            if total is None:
                total = value
            else:
                n = len(data) - done - size + 1
                total = total[:n] * np.uint64(pow(_ODD, size, 1 << 64)) + value[done:done + n]
            done += size
        if done == width:
            return mix(total[:len(data) - width + 1])
        value = value[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + value[size:]
        size *= 2


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first string, count): neighbouring strings of `length` bytes with one anchor."""
    keys = rolling(data, ANCHOR)
    place = np.uint64((1 << 21) - 1)
    least = (keys & ~place) | np.arange(len(keys), dtype=np.uint64)  # of equal ones the first
    size, wide = length - ANCHOR + 1, 1
    while 2 * wide <= size:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < size:
        least = np.minimum(least[:wide - size], least[size - wide:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return keys[(least[first] & place).astype(np.int64)], first, np.diff(first, append=len(least))


def segment_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of data[first[i]:last[i]]."""
    value = mix(np.arange(1, 257, dtype=np.uint64))[data]
    steps = np.full(len(data) + 1, _ODD, np.uint64)
    steps[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum(value * np.multiply.accumulate(steps)[:-1], dtype=np.uint64)])
    steps[1:] = pow(_ODD, -1, 1 << 64)
    down = np.multiply.accumulate(steps)
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))


def inside(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the places 0 to n - 1 lie in a range from first[i] up to last[i]."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    return np.cumsum(edge)[:-1] > 0


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds all strings of `length` bytes that start at two places or more."""

    length: int = 400

    def searched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches with the bytes in which to look for repeated strings as their `text`."""
        return batches

    @property
    def least_bytes(self) -> int:
        """Bytes of the shortest text that can hold a string."""
        return self.length

    def covered(self, raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which bytes of a text lie in the strings from first[i] up to last[i], without that one."""
        return inside(len(raw), first, last + self.length - 1)

    def anchored(self, docs: DataFrame) -> DataFrame:
        """(doc, anchor, segment, start, n) of all documents long enough to hold a string.

        Two copies of a text show that all of it is repeated; a task passes over further ones.
        """
        length = self.length

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            copies: Counter[int] = Counter()
            for batch in self.searched(batches):
                data, at = byte_view(batch.column(1))
                docs_of = batch.column(0).to_pylist()
                rows: list[list[np.ndarray]] = []
                for i in np.flatnonzero(np.diff(at) >= length):
                    copies[docs_of[i]] += 1
                    if copies[docs_of[i]] > 2:
                        continue
                    for a in range(at[i], at[i + 1] - length + 1, BLOCK):
                        part = data[a:min(a + BLOCK + length - 1, at[i + 1])]
                        anchor, first, n = segments(part, length)
                        whole = segment_hashes(part, first, first + n + length - 1)
                        rows.append([np.full(len(n), i), anchor.view(np.int64), whole.view(np.int64),
                                     first + a - at[i], n])
                if rows:
                    doc, *columns = map(np.concatenate, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), *map(pa.array, columns)],
                        ["doc", "anchor", "segment", "start", "n"])

        return docs.filter(F.octet_length("text") >= self.least_bytes) \
            .mapInArrow(frugal(scan), "doc long, anchor long, segment long, start long, n long")

    def texts_of(self, docs: DataFrame, wanted: DataFrame) -> DataFrame:
        """`wanted` (doc, anchor, segment, start, n) with the text of each segment."""
        length = self.length

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in self.searched(batches):
                data, at = byte_view(batch.column("text"))
                parts = batch.column("parts")
                own = parts.flatten()
                of = np.repeat(np.arange(len(batch)), parts.value_lengths().to_numpy())
                start, n = (own.field(k).to_numpy() for k in ("start", "n"))
                a = at[:-1][of] + start
                for i in range(0, len(of), 2000):
                    texts = [data[x:y].tobytes() for x, y in
                             zip(a[i:i + 2000], (a + n + length - 1)[i:i + 2000], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc").take(pa.array(of[i:i + 2000])),
                         *(own.field(k)[i:i + 2000] for k in ("anchor", "segment", "start", "n", "crowd")),
                         pa.array(texts, pa.binary())],
                        ["doc", "anchor", "segment", "start", "n", "crowd", "text"])

        parts = wanted.groupBy("doc").agg(F.collect_list(
            F.struct("anchor", "segment", "start", "n", "crowd")).alias("parts"))
        # Copies of a document have one `doc`; one of them will do.
        return docs.join(parts, "doc").mapInArrow(
            frugal(cut), "doc long, anchor long, segment long, start long, n long, crowd boolean, text binary") \
            .dropDuplicates(["anchor", "segment"])

    def indexed(self, texts: DataFrame) -> DataFrame:
        """(doc, first, last) of the repeated strings among different segments with one anchor."""
        length = self.length

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, bounds in whole_groups(batches, ["anchor"]):
                text = rows.column("text").combine_chunks().cast(pa.large_binary())
                at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
                data = np.frombuffer(text.buffers()[2], np.uint8)
                a = 0
                while a < len(rows):
                    # Whole groups of about BLOCK bytes.
                    b = int(np.searchsorted(at[bounds], at[a] + BLOCK, "right")) - 1
                    b = max(int(bounds[b]), int(bounds[np.searchsorted(bounds, a, "right")]))
                    own = at[a:b + 1] - at[a]
                    block = np.insert(data[at[a]:at[b]].astype(np.int16) + 1, own[1:], 0)
                    starts = own[:-1] + np.arange(b - a)
                    long = np.append(matching_statistics(block) >= length, False)
                    edge = np.flatnonzero(np.diff(long.astype(np.int8), prepend=0))
                    first, last = edge[::2], edge[1::2]
                    of = np.searchsorted(starts, first, "right") - 1
                    shift = rows.column("start").to_numpy()[a:b][of] - starts[of]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows.column("doc").to_numpy()[a:b][of]), pa.array(first + shift),
                         pa.array(last + shift)], ["doc", "first", "last"])
                    a = b

        return texts.select("doc", "anchor", "start", "text").repartition("anchor") \
            .sortWithinPartitions("anchor").mapInArrow(frugal(match), "doc long, first long, last long")

    def counted(self, texts: DataFrame) -> DataFrame:
        """The same for anchors with very many different segments, by counting their strings."""
        length = self.length

        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, start, text in zip(*(batch.column(c).to_pylist() for c in
                                              ("doc", "start", "text")), strict=True):
                    keys = rolling(np.frombuffer(text, np.uint8), length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), doc)), pa.array(np.arange(len(keys)) + start),
                         pa.array(keys.view(np.int64))], ["doc", "first", "string"])

        rows = texts.select("doc", "start", "text").mapInArrow(frugal(strings), "doc long, first long, string long")
        again = rows.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
        return join_groups(rows, again.withColumn("found", F.lit(True)), ["string"], by="first") \
            .filter("found").select("doc", "first", (F.col("first") + 1).alias("last"))

    def spans(self, docs: DataFrame) -> DataFrame:
        """(doc, spans): the repeated byte ranges of each document that has some, in order."""
        found = materialize(self.anchored(docs), "anchors")
        kinds = found.groupBy("anchor", "segment").agg(
            F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("doc", "start", "n")])
        kinds = materialize(kinds, "segments")
        anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"),
                                              F.min("copies").alias("least")) \
            .filter("kinds > 1 AND least = 1") \
            .select("anchor", (F.col("kinds") > CROWD).alias("crowd"))
        wanted = materialize(join_groups(kinds, anchors, ["anchor"], by="segment")
                             .filter("crowd IS NOT NULL"), "open_segments")
        texts = materialize(self.texts_of(docs, wanted), "segment_texts")
        single = self.indexed(texts.filter("NOT crowd")).union(self.counted(texts.filter("crowd")))
        twice = kinds.filter("copies > 1").select("anchor", "segment", "copies")
        copied = join_groups(found, twice, ["anchor", "segment"], by="doc").filter("copies IS NOT NULL") \
            .select("doc", F.col("start").alias("first"), (F.col("start") + F.col("n")).alias("last"))
        return materialize(single.union(copied).groupBy("doc").agg(
            F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")), "spans")

    def remove(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """`docs` with what is left of each text, and what went.

        Adds n_bytes, n_removed, n_spans (removed runs) and kept_sha256 (of the bytes left),
        which replace columns of that name, and replaces the text by what is left of it; a character that is cut in
        half goes from the text, though not from the digest. A NULL text stays NULL and counts
        as empty. A text is judged on the input: all copies of a passage go. Repeated rows
        are copies of each other.
        """
        docs = docs.drop(*ADDED)
        columns = docs.columns
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        plain = docs.select(F.xxhash64(text, F.octet_length(text)).alias("doc"), text.alias("text"))
        spans = self.spans(plain)
        # Copies of a text share their spans; their other columns deal them out to several tasks.
        others = [F.col(c) for c in columns if c != text_col and not dict(docs.dtypes)[c].startswith("map")]
        joined = join_groups(
            docs.withColumns({"_doc": F.xxhash64(text, F.octet_length(text)), "_row": F.xxhash64(F.lit(0), *others)}),
            spans.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")), ["_doc"], by="_row") \
            .select(*columns, "_spans")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, at = byte_view(batch.column(text_col))
                rows, texts = [], []
                for i, spans in enumerate(batch.column("_spans")):
                    raw, whole = data[at[i]:at[i + 1]], batch.column(text_col)[i]
                    n = 0
                    if spans.is_valid:
                        first, last = (spans.values.field(k).to_numpy() for k in ("first", "last"))
                        gone = self.covered(raw, first, last)
                        n = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        raw = raw[~gone]
                        whole = pa.scalar(raw.tobytes().decode("utf-8", "ignore"))
                    rows.append((int(at[i + 1] - at[i]), int(at[i + 1] - at[i]) - len(raw), n,
                                 hashlib.sha256(raw).hexdigest()))
                    texts.append(whole.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in columns]
                    + [pa.array([r[k] for r in rows], pa.string() if k == 3 else pa.int64())
                       for k in range(4)], [*columns, *ADDED])

        kinds = [f"`{c}` {'string' if c == text_col else t}" for c, t in docs.dtypes]
        return joined.mapInArrow(frugal(cut), ", ".join([*kinds, "n_bytes long", "n_removed long",
                                                 "n_spans long", "kept_sha256 string"]))


#: Bytes of a word's hash.
WORD = 8


@dataclass(frozen=True)
class RepeatedWords(RepeatedPassages):
    """Finds all runs of `length` / WORD words that start at two places or more.

    Words count, however short or long; the space between them does not, and that around a
    removed run stays.
    """

    length: int = 51 * WORD

    def searched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashed where they are searched: a Python step of its own would take as many workers again.
        hasher = WordHasher(lower=False)
        for batch in batches:
            place = batch.schema.get_field_index("text")
            data, at = byte_view(batch.column(place))
            for i, j in slices(at):
                words, first = hasher.words(data[at[i]:at[j]], at[i:j + 1] - at[i])
                texts = [words[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield batch.slice(i, j - i).set_column(place, "text", pa.array(texts, pa.binary()))

    @property
    def least_bytes(self) -> int:
        # Words of one byte with a space between them.
        return 2 * (self.length // WORD) - 1

    def covered(self, raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        word = np.concatenate([[False], ~np.isin(raw, list(SPACES)), [False]])
        starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
        return inside(len(raw), starts[-(-first // WORD)], ends[(last + self.length - 1) // WORD - 1])


#: Columns that `remove` adds; ones of that name in its input are replaced.
ADDED = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
