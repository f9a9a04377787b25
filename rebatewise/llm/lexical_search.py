"""Ranked search for many queries in a large collection.

1. Every task turns its documents into segments of an inverted index that holds the terms of
   the queries, and adds up how many documents have them.
2. A segment is searched query by query, term at a time, rarest first. Each document met gets
   an accumulator for its score. Once all terms to come can't lift a new document to the
   `top` best partial scores, no more accumulators are made; those that exist are still
   brought up to their exact scores. The best scores of a task's earlier segments raise that bar.
3. The best documents of all tasks are ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.terms import LETTERS_AND_DIGITS, pieces, terms
from rebatewise.llm.textbytes import byte_view
from rebatewise.session import materialize

#: Bytes of text that one segment of the index covers.
SEGMENT = 1 << 26
#: Queries that are searched for in one pass over the documents.
QUERIES = 20_000
#: Stands for a missing document id, which ranks last.
NO_ID = (1 << 63) - 1


class Wanted(dict):
    """Numbers of the terms searched for, and -1 for all others."""

    def __missing__(self, term: bytes) -> int:
        return -1


@dataclass
class Segment:
    """Part of the index: document ids, and by term the documents and the score it adds there."""

    ids: np.ndarray
    edges: np.ndarray
    docs: np.ndarray
    gains: np.ndarray

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.edges[term], self.edges[term + 1])
        return self.docs[own], self.gains[own]

    def search(self, query: list[tuple[int, int]], top: int, bar: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of at least the `top` best for (term, times) pairs, rarest first.

        Documents that score less than `bar` may be missing.
        """
        found = [(*self.postings(t), times) for t, times in query]
        most = [int(gains.max(initial=0)) * times for _, gains, times in found]
        ahead = np.cumsum(most[::-1])[::-1]
        score = np.zeros(len(self.ids), np.int64)
        live = None
        for (docs, gains, times), left in zip(found, ahead, strict=True):
            if live is None:
                partial = score[np.argpartition(score, -top)[-top:]].min() if len(score) > top else 0
                if left < max(partial, bar):
                    live = np.flatnonzero(score)
            if live is None:
                score[docs] += gains * times
            elif len(docs) and len(live):
                at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
                hit = docs[at] == live
                score[live[hit]] += gains[at[hit]] * times
        live = np.flatnonzero(score) if live is None else live
        return live, score[live]


def best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The `top` highest scores, equal ones by id."""
    if len(scores) > top:
        high = scores >= np.partition(scores, -top)[-top]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def index(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """Segments (ids, lengths, held, docs, times) of `docs` (id, text).

    lengths counts a document's terms and held the documents of each wanted term; docs
    and times list its documents and how often each has it, one term after the other.
    """
    names = ["ids", "lengths", "held", "docs", "times"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = Wanted(wanted)
        ids: list[int] = []
        lengths: list[int] = []
        keys: list[np.ndarray] = []
        times: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            key, n = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*times, np.zeros(0, np.int64)])
            doc, term = key // len(number), key % len(number)
            order = np.argsort(term, kind="stable")
            rows = [np.array(ids, np.int64), np.array(lengths, np.int64),
                    np.bincount(term, minlength=len(number)), doc[order].astype(np.int32), n[order].astype(np.int32)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(r)], pa.int32()), pa.array(r)) for r in rows], names)

        size = 0
        for batch in batches:
            data, at = byte_view(batch.column(1))
            for i, doc in enumerate(batch.column(0).to_pylist()):
                length, own = 0, [np.zeros(0, np.int64)]
                for piece in pieces(data[at[i]:at[i + 1]].tobytes()):
                    split = terms(piece, LETTERS_AND_DIGITS)
                    length += len(split)
                    own.append(np.fromiter(map(number.__getitem__, split), np.int64, len(split)))
                own = np.concatenate(own)
                known, n = np.unique(own[own >= 0], return_counts=True)
                keys.append(len(ids) * len(number) + known)
                times.append(n)
                ids.append(doc)
                lengths.append(length)
                size += int(at[i + 1] - at[i])
                if size >= SEGMENT:
                    yield segment()
                    for rows in (ids, lengths, keys, times):
                        rows.clear()
                    size = 0
        if ids:
            yield segment()

    return docs.mapInArrow(build, "ids array<long>, lengths array<long>, held array<long>, "
                                  "docs array<int>, times array<int>")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id",
                   query_text_col: str = "text") -> DataFrame:
    """(query id, rank, document id, score): the `top` best documents of each query, best first.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case. With N documents
    that have terms, L terms in all, n terms in a document and df documents with a term, the
    term weighs w = floor(1000 * ln((2N + 2) / (2df + 1))). A document with tf of it gets
    w * (10^9 * tf div (1000 * tf + 12m)), where m = 75 + 25 * n * N div L, each time the query has
    the term. Only scores above 0 rank, equal ones by ascending id; a missing id ranks last.

    A query's repeated rows count once, and different texts under one query id make one
    query. NULL texts have no terms. Each row of `docs` is a document of its own, repeated ones
    too; other columns are ignored. Queries are read in blocks of about QUERIES, with one pass
    over the documents for each.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    queries = queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).cast("string").alias("text")) \
        .groupBy("query").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    blocks = -(-queries.count() // QUERIES)
    block = F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1)))
    kind = dict(queries.dtypes)["query"]
    empty = docs.sparkSession.createDataFrame([], f"query {kind}, id long, score long")
    found = reduce(DataFrame.union, [_search(docs, queries.filter(block == b), kind, top)
                                     for b in range(blocks)], empty)
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        F.col("query").alias(query_id_col), "rank",
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "score")


def _search(docs: DataFrame, queries: DataFrame, kind: str, top: int) -> DataFrame:
    """(query, id, score) of each task's best documents for one block of queries."""
    asked = {r["query"]: Counter(t for text in r["texts"] for t in terms(text.encode(), LETTERS_AND_DIGITS))
             for r in queries.collect()}
    wanted = {t: k for k, t in enumerate(sorted({t for q in asked.values() for t in q}))}
    segments = materialize(index(docs, wanted or {b"": 0}), "search_index")
    # No more rows than terms searched for.
    held = np.zeros(len(wanted) or 1, np.int64)
    for r in segments.select(F.posexplode("held").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        held[r[0]] = r[1]
    sums = segments.select(F.size(F.filter("lengths", lambda n: n > 0)).alias("n"),
                           F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("l")) \
        .agg(F.sum("n"), F.sum("l")).first()
    with_terms, all_terms = sums[0] or 0, sums[1] or 0
    weight = np.floor(1000 * np.log((2 * with_terms + 2) / (2 * held + 1))).astype(np.int64)
    order = {q: sorted(((wanted[t], n) for t, n in own.items()), key=lambda x: (held[x[0]], x[0]))
             for q, own in asked.items()}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bests = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in order}
        for batch in batches:
            for k in range(len(batch)):
                ids, lengths, own, rows, times = (batch.column(c)[k].values.to_numpy() for c in range(5))
                own = np.append(0, np.cumsum(own))
                m = 75 + 25 * lengths * with_terms // max(all_terms, 1)
                times = times.astype(np.int64)
                gains = np.repeat(weight, np.diff(own)) * (10 ** 9 * times // (1000 * times + 12 * m[rows]))
                segment = Segment(ids, own, rows, gains)
                for q, query in order.items():
                    known, scores = bests[q]
                    bar = int(scores[-1]) if len(scores) == top else 0
                    at, new = segment.search(query, top, bar)
                    bests[q] = best(np.append(known, ids[at]), np.append(scores, new), top)
        rows = [(q, i, s) for q, (ids, scores) in bests.items()
                for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        if rows:
            yield pa.RecordBatch.from_pylist([{"query": q, "id": i, "score": s} for q, i, s in rows])

    return segments.mapInArrow(look, f"query {kind}, id long, score long")
