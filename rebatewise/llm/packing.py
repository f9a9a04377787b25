"""Packing of token sequences by length patterns.

How many pieces there are of each length says all that a packing needs to know. Patterns
of a few lengths that fill a sequence exactly are listed; non-negative least squares fits
how often to use each so that together they come close to the histogram. The counts are
rounded down, and what they leave goes best-fit, longest first, by length classes. The
plan is small whatever the number of documents; pieces then find their place by their
rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.byte_tokens import ByteTokens
from rebatewise.llm.grouping import spread
from rebatewise.llm.workers import frugal
from rebatewise.session import materialize

#: Parts into which the pieces of one length are ranked separately.
PARTS = 512
TEXTS = 128


def token_pieces(docs: DataFrame, size: int, ranks_file: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32, and ids on request) of each document.

    A document is its text's ids and `end_id`; a NULL text is empty. One longer than
    `size` is cut into pieces of `size` ids, of which the first may be shorter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = ByteTokens(ranks_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                rows, of = [], []
                texts = [t or "" for t in batch.column(1)[i:i + TEXTS].to_pylist()]
                for k, ids in enumerate(tokens.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % size + 1, n + 1, size)]
                    for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        part = ids[4 * a:4 * b]
                        rows.append((piece, a, b - a, zlib.crc32(part), part))
                        of.append(k)
                columns = list(zip(*rows, strict=True))
                arrays = [pa.array(c, pa.int64()) for c in columns[:4]]
                if with_ids:
                    arrays.append(pa.array(columns[4], pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + TEXTS].take(pa.array(of)), *arrays],
                    ["id", "piece", "start", "length", "ids_crc32", "ids"][:len(arrays) + 1])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(frugal(cut), f"id {kind}, piece long, start long, length long, ids_crc32 long"
                         + ", ids binary" * with_ids)


def patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to four lengths (0: none) that exist and fill a sequence exactly."""
    size = len(counts) - 1
    found = [(size, 0, 0, 0)]
    for a in range(1, size):
        rest = size - a
        found.append((a, rest, 0, 0))
        for b in {rest // 2, rest // 3, rest // 4, rest // 5}:
            found.append((a, b, rest - b, 0))
            found.append((a, b, (rest - b) // 2, rest - b - (rest - b) // 2))
    rows = np.unique(np.sort(np.array(found), axis=1), axis=0)
    return rows[((counts[rows] > 0) | (rows == 0)).all(axis=1)]


def fit(rows: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each pattern: least squares against the histogram, none below 0."""
    real = rows > 0
    x, ahead, speed = np.zeros(len(rows)), np.zeros(len(rows)), 1.0
    # No length is in more patterns than this, which bounds the curvature.
    most = np.bincount(rows[real]).max() * rows.shape[1] if len(rows) else 1
    for _ in range(steps):
        used = np.bincount(rows.ravel(), np.repeat(ahead, rows.shape[1]), len(counts))
        short = counts - used
        short[0] = 0
        new = np.maximum(0, ahead + short[rows].sum(axis=1) / most)
        faster = (1 + (1 + 4 * speed ** 2) ** 0.5) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def plan(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from counts[length]: (length, first rank, how many, first sequence, offset).

    Pieces of that length whose ranks start at `first rank` go one each to the sequences from
    `first sequence` on, at that offset.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    packs: list[tuple[list[int], int]] = []
    rows = patterns(left)
    wanted = np.floor(fit(rows, left.astype(float))).astype(np.int64)
    for k in np.argsort(-wanted, kind="stable"):
        lengths = [int(n) for n in rows[k] if n]
        need = np.bincount(lengths, minlength=size + 1)
        times = int(min(wanted[k], (left[lengths] // need[lengths]).min()))
        if times > 0:
            left -= times * need
            packs.append((lengths, times))
    # The rest: a class of sequences with equal contents is split when only some are filled.
    free: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    has = np.zeros(size + 1, bool)
    for length in range(size, 0, -1):
        while left[length]:
            room = length + int(has[length:].argmax())
            if has[room]:
                held, times = free[room].pop()
                fits = 1
            else:
                room, held, fits = size, [], size // length
                times = max(1, int(left[length]) // fits)
                fits = min(fits, int(left[length]))
            now = min(times, int(left[length]) // fits)
            if now < times and held:
                free[room].append((held, times - now))
            left[length] -= now * fits
            rest = room - fits * length
            free[rest].append((held + [length] * fits, now))
            has[rest] = True
            has[room] = bool(free[room])
    packs += [p for group in free for p in group]
    slots, rank, sequence = [], np.zeros(size + 1, np.int64), 0
    for lengths, times in packs:
        offset = 0
        for length in lengths:
            slots.append((length, int(rank[length]), times, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return slots


def pack(pieces: DataFrame, size: int, length_col: str = "length") -> DataFrame:
    """`pieces` with sequence_id and offset: as few sequences of at most `size` as the plan finds.

    Lengths lie between 1 and `size`. Sequences have no gaps from offset 0 on. `pieces` is read
    twice and should be a stored table.
    """
    columns = pieces.columns
    order = [c for c in columns if c != length_col]
    dealt = pieces.withColumn("_part", spread(*order, parts=PARTS))
    groups = materialize(dealt.groupBy(length_col, "_part").agg(F.count("*").alias("_n")), "length_counts")
    counts = np.zeros(size + 1, np.int64)
    for r in groups.groupBy(length_col).agg(F.sum("_n").alias("n")).collect():
        counts[r[0]] = r["n"]
    slots = np.array(sorted(plan(counts)), np.int64).reshape(-1, 5)
    sent = pieces.sparkSession.sparkContext.broadcast(slots)
    before = F.sum("_n").over(W.partitionBy(length_col).orderBy("_part")) - F.col("_n")
    # At most `size` * PARTS rows of three numbers.
    firsts = F.broadcast(groups.select(length_col, "_part", before.alias("_before")))
    ranked = dealt.withColumn("_rank", F.row_number().over(
        W.partitionBy(length_col, "_part").orderBy(*order)) - 1) \
        .join(firsts, [length_col, "_part"]) \
        .select(*columns, (F.col("_before") + F.col("_rank")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, far = sent.value, np.int64(1 << 48)
        starts = table[:, 0] * far + table[:, 1]
        for batch in batches:
            length, rank = batch.column(length_col).to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(starts, length * far + rank, "right") - 1
            sequence = table[at, 3] + rank - table[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(table[at, 4])],
                [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(frugal(place), f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, size: int = 2048, ranks_file: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of all documents (see `token_pieces`) with their places in packed sequences.

    Every row of `docs` is packed, repeated ones too; other columns are ignored. `ranks_file`
    defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names; executors
    open it by that path.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = materialize(token_pieces(docs, size, ranks_file, id_col, text_col, with_ids=with_ids), "pieces")
    return pack(pieces, size).withColumnRenamed("id", id_col)
