"""The run-length index and the removal of repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from corpus import edited, sentence, table

from rebatewise.llm import repeated_passages
from rebatewise.llm.repeated_passages import RepeatedPassages, RepeatedWords
from rebatewise.llm.run_index import matching_statistics


def longest_elsewhere(text: np.ndarray) -> np.ndarray:
    n = len(text)
    match = np.zeros((n + 1, n + 1), int)
    for i in range(n - 1, -1, -1):
        match[i, :n] = np.where((text[i] == text) & (text != 0), match[i + 1, 1:] + 1, 0)
    match = match[:n, :n]
    np.fill_diagonal(match, 0)
    return match.max(axis=1)


def test_matching_statistics_match_all_pairs():
    rng = random.Random(3)
    for _ in range(600):
        letters = rng.choice([1, 2, 3, 26])
        text = np.array([rng.randrange(rng.choice([0, 1]), letters + 1)
                         for _ in range(rng.randrange(1, 120))], np.int16)
        if rng.random() < 0.5:
            text = np.concatenate([text, text[len(text) // 3:], [0], text]).astype(np.int16)
        assert (matching_statistics(text) == longest_elsewhere(text)).all()


def expected(rows: list[str | None], length: int) -> dict[int, tuple]:
    raw = [(t or "").encode() for t in rows]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = {}
    for k, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        rest = bytes(c for c, g in zip(r, gone, strict=True) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        out[k * 3 + 1] = (len(r), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return out


def corpus() -> list[str | None]:
    rng = random.Random(9)
    rows: list[str | None] = [None, "", "short", "é" * 900, "ab " * 500, "z" * 399, "q" * 400, "q" * 401]
    shared = sentence(rng, 90, 5000)
    for n in (0, 50, 66, 80):
        rows += [sentence(rng, 30, 5000) + " " + shared[n:] + " ü " + sentence(rng, 30, 5000)
                 for _ in range(4)]
    base = sentence(rng, 400, 5000)
    rows += [base, base] + [edited(rng, base, 3) for _ in range(6)]
    return rows + [sentence(rng, 60, 5000) + "\0" + shared[:420] + "\0" + shared[100:]]


def test_removed_bytes_match_a_count_of_all_strings(spark, monkeypatch):
    rows = corpus()
    want = expected(rows, 400)
    for crowd, block in ((repeated_passages.CROWD, repeated_passages.BLOCK), (3, 1 << 20)):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        monkeypatch.setattr(repeated_passages, "BLOCK", block)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
               for r in RepeatedPassages().remove(table(spark, rows)).collect()}
        assert got == want


def test_empty_table_and_text_columns_stay(spark):
    docs = table(spark, ["a", None])
    assert RepeatedPassages().remove(docs.limit(0)).count() == 0
    assert {r.text for r in RepeatedPassages().remove(docs).collect()} == {"a", None}


def test_removed_words_match_a_count_of_all_runs(spark):
    rows = corpus()
    words = [re.findall(r"[^\x20\x09-\x0D]+", r or "") for r in rows]
    seen = Counter(tuple(w[i:i + 51]) for w in words for i in range(len(w) - 50))
    want = {}
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 50) if seen[tuple(w[i:i + 51])] > 1 for j in range(51)}
        want[k * 3 + 1] = [x for i, x in enumerate(w) if i not in gone]
    got = {r.doc_id: (r.text or "").split() for r in RepeatedWords().remove(table(spark, rows)).collect()}
    assert got == want and sum(map(len, want.values())) < sum(map(len, words))


def test_words_are_hashed_where_they_are_searched(spark):
    docs = table(spark, ["a"]).selectExpr("doc_id AS doc", "text")
    plan = RepeatedWords().anchored(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
