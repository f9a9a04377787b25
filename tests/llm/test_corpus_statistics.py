"""Text scores, source gaps and ranked search against plain versions of themselves."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import table, texts
from pyspark.sql import functions as F

from rebatewise.llm import language_model, lexical_search, source_divergence
from rebatewise.llm.language_model import ORDER, score_texts
from rebatewise.llm.lexical_search import rank_documents
from rebatewise.llm.source_divergence import divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# -- text scores ------------------------------------------------------------
def chance(seen: dict[bytes, Counter], before: bytes, byte: int) -> float:
    """Prediction by partial matching, one byte at a time."""
    p, out = 1.0, set()
    for n in range(ORDER, -1, -1):
        here = {c: k for c, k in seen[before[len(before) - n:]].items() if c not in out}
        if here:
            total = sum(here.values()) + len(here)
            if byte in here:
                return p * here[byte] / total
            p *= len(here) / total
            out |= set(here)
    return p / (256 - len(out))


def plain_scores(rows: list[str | None], learned: list[bool]) -> list[tuple]:
    split = [[*(w.encode() for w in WORD.findall(lower(t))), b""] for t in rows]
    counts = Counter(w for s, ok in zip(split, learned, strict=True) if ok for w in s)
    seen: dict[bytes, Counter] = defaultdict(Counter)
    whole = [b" " * ORDER + b"".join(w + b" " for w in s) for s in split]
    for data, ok in zip(whole, learned, strict=True):
        for i in range(ORDER, len(data) if ok else 0):
            for n in range(ORDER + 1):
                seen[data[i - n:i]][data[i]] += 1
    total = sum(counts.values())
    out = []
    for s, data in zip(split, whole, strict=True):
        score = sum(math.log10(chance(seen, data[i - ORDER:i], data[i])) for i in range(ORDER, len(data)))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in s)
        out.append((len(s), sum(counts[w] > 0 for w in s), total, base, score))
    return out


@pytest.mark.parametrize("chunk", [1 << 24, 3000])
def test_scores_match_a_plain_model(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_model, "CHUNK", chunk)
    rows = [(t or "")[:5000] or t for t in texts()]
    learned = [i % 3 != 1 for i in range(len(rows))]
    got = {r.doc_id: r[1:] for r in score_texts(table(spark, rows), (F.col("doc_id") - 1) / 3 % 3 != 1).collect()}
    want = plain_scores(rows, learned)
    assert len(got) == len(rows)
    for i, w in enumerate(want):
        assert got[i * 3 + 1] == pytest.approx(w, rel=1e-9), rows[i]


def test_chances_of_all_bytes_sum_to_one_or_less():
    known = [b"one", b"once", b"on", b"two", b""]
    begin = language_model.beginnings(known, np.arange(len(known)), np.array([len(known)]))
    keys = np.append(language_model.contexts(known)[0], language_model.beginning_contexts(begin)[0])
    context = np.unique(keys >> 8)
    keys = np.concatenate([keys, (context[:, None] * 256 + np.arange(256)).ravel()])
    keys, place = np.unique(keys, return_inverse=True)
    count = np.bincount(place[:len(place) - 256 * len(context)], minlength=len(keys))
    near = np.zeros((256, 256))
    np.add.at(near, (keys >> 8 * ORDER, keys & 255), count)
    total = np.bincount(np.unique(keys >> 8, return_inverse=True)[1],
                        10 ** language_model.log_chances(keys, count, near))
    assert (total < 1 + 1e-9).all() and (total > 0.99).all()


def test_a_word_is_likelier_after_the_words_it_followed(spark):
    docs = table(spark, ["red fox a b"] * 5 + ["sad cow a c"] * 5 + ["red fox", "red cow", "a b", "a c"])
    rows = {(r.doc_id - 1) // 3: r.score for r in score_texts(docs, F.col("doc_id") <= 30).collect()}
    assert rows[10] > rows[11] + 0.5


def test_chunks_reach_python_one_by_one(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    score_texts(table(spark, texts()), F.lit(True))
    assert spark.conf.get(setting) == f"{language_model.CHUNK >> 20}m"


def test_scores_without_texts_to_learn_from(spark):
    docs = table(spark, ["ab", None])
    rows = {r.doc_id: r for r in score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert rows[1].score == pytest.approx(4 * math.log10(1 / 256)) and rows[1].base_score == 0
    assert rows[4].n_tokens == 1 and rows[4].n_known == rows[4].train_tokens == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


# -- source gaps --------------------------------------------------------------
def plain_gaps(rows: list[tuple], min_docs: int) -> set[tuple]:
    held, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        held[lang or ""].update(set(own))
        groups[lang or "", source or ""].update(own)
    out = set()
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= min_docs]
        own = {s: {t: c[t] for t in kept} for (lg, s), c in groups.items() if lg == lang}
        every = {t: sum(c[t] for c in own.values()) for t in kept}

        def shares(counts: dict[str, int]) -> dict[str, int]:
            total = sum(counts.values()) + 2 * len(counts)
            return {t: 1 + 10 ** 9 * (n + 2) // total for t, n in counts.items()}

        def gap(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        share, whole = {s: shares(c) for s, c in own.items()}, shares(every)
        for s, p in share.items():
            far = [(sum(gap(p[t], q[t]) for t in kept), o) for o, q in share.items() if o != s]
            used = [(gap(p[t], whole[t]), t) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, found in (("pair", far), ("term", used)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in
                        enumerate(found if part == "pair" else found[:10])}
    return out


@pytest.mark.parametrize("cell", [source_divergence.CELL, 20])
def test_gaps_match_a_plain_count(spark, monkeypatch, cell):
    monkeypatch.setattr(source_divergence, "CELL", cell)
    monkeypatch.setattr(source_divergence, "COUNTED", cell * 10)
    words = [t and re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], t) for t in texts()]
    rows = [(None if i % 17 == 0 else f"l{i % 2}", None if i % 11 == 0 else f"s{i * i % 5}", t)
            for i, t in enumerate(words)]
    rows += [("no terms", "a", "1 2"), ("no terms", "b", None), ("alone", "a", "x"), *rows[20:40]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4) \
        .withColumn("n", F.lit(1)).withColumn("term", F.lit("t"))
    got = divergence(docs, min_docs=3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_gaps(rows, 3)
    assert divergence(docs.limit(0)).count() == 0


# -- ranked search ------------------------------------------------------------
def plain_ranking(rows: list[tuple], queries: dict[int, str], top: int) -> set[tuple]:
    def split(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))

    docs = [(i, Counter(split(t))) for i, t in rows]
    n, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = set()
    for item, text in queries.items():
        found = []
        for i, c in docs:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text))
            if score:
                found.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])}
    return out


@pytest.mark.parametrize("segment", [lexical_search.SEGMENT, 4000])
def test_ranking_matches_a_full_scan(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts())]
    queries = {1: "w1x w2x w3x W1x nothing", 2: rows[30][1], 3: "", 4: "ÄB äb one-two", 5: "zzz",
               6: " ".join(f"w{i}x" for i in range(60)), 7: rows[60][1]}
    asked = spark.createDataFrame([*queries.items(), (5, None), (5, "zzz")], "item_id long, text string")
    docs = table(spark, [t for _, t in rows])
    for top in (3, 20):
        got = rank_documents(docs, asked, top)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in got.collect()} == plain_ranking(rows, queries, top)
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    assert {tuple(r) for r in rank_documents(docs, asked, 5).collect()} == plain_ranking(rows, queries, 5)


def test_ranking_of_empty_tables_and_missing_ids(spark):
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "one"), (5, "one"), (5, "one"), (6, "two"), (7, "three")], "doc_id long, text string")
    assert [r.doc_id for r in rank_documents(docs, asked).orderBy("rank").collect()] == [5, 5, None]
    assert rank_documents(docs, asked.limit(0)).count() == rank_documents(docs.limit(0), asked).count() == 0
