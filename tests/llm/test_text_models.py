"""Quality rules against a plain count; language and quality models on held-out texts.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus import sentence, table, texts
from pyspark.sql import functions as F

from rebatewise.llm import language_id, quality_classifier, quality_rules
from rebatewise.llm.line_dedup import line_key

WORD = r"[^\x20\x09-\x0D]+"


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_rules_match_plain_counts(spark):
    rows = [*texts(), "a b c d e f " * 9, "x\nx\n\n \nx\ny", "# * $ % & | < > é", "a b c d e a b c d e"]
    got = {r.doc_id: r for r in quality_rules.judge(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        r, want = got[i * 3 + 1], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert quality_rules.judge(table(spark, rows).limit(0)).count() == 0


def test_documents_made_of_frequent_lines_are_rejected(spark):
    rng = random.Random(3)
    common = sentence(rng, 30)
    rows = [common + "\n" + sentence(rng, 40, 9000) for _ in range(60)] + [common + "\nshort end"]
    docs = table(spark, rows).selectExpr("doc_id", "text", "'one' AS source")
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs, max_pages=20).collect()}
    assert [i for i, kept in got.items() if not kept] == [60 * 3 + 1]


def test_words_in_frequent_lines_are_counted_per_text(spark):
    rows = [(1, "Top  line\nown\n top line \nÉ b\tc", None), (2, "top line\nown", "x"), (3, "own", None),
            (4, None, None), (5, "É b\tc\n\n", "x")]
    docs = spark.createDataFrame([*rows, *rows], "doc_id long, text string, source string")
    lines = spark.createDataFrame([(None, "top line"), (None, "top  line"), ("x", "é b\tc")], "host string, line string") \
        .select("host", line_key(F.col("line")).alias("line"))
    found = quality_rules.frequent_words(docs, lines, "source", "text")
    pages = docs.distinct().select("doc_id", quality_rules.page_of(F.col("source"), F.col("text")).alias("page"))
    assert sorted((r.doc_id, r.n_frequent) for r in found.join(pages, "page").collect()) == [(1, 4), (5, 3)]


def test_language_of_new_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ber"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(20))

    known = spark.createDataFrame([(text(x), x) for x in syllables for _ in range(40)] + [(None, "aa"), ("?", None)],
                                  "text string, lang string")
    model = language_id.train(known)
    new = [(text(x), x) for x in syllables for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    docs = spark.createDataFrame(new, "text string, score string")
    got = language_id.identify(docs.withColumnRenamed("score", "want"), model).collect()
    assert len(got) == len(new) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_languages_with_many_copies_are_learned(spark):
    distinct = spark.range(20).selectExpr("concat('text ', id) AS text", "'aa' AS lang")
    copies = distinct.crossJoin(spark.range(20_000)).select("text", "lang")
    model = language_id.train(copies)
    assert (model["aa"].phrases([" text ", *(f" {i} " for i in range(20))]) == 1).all()


def test_phrases_match_a_search_for_longest_matches(monkeypatch):
    def plain(known: str, text: str) -> int:
        n = 0
        while text:
            size = max((k for k in range(1, len(text) + 1) if text[:k] in known), default=1)
            text, n = text[size:], n + 1
        return n

    rng = random.Random(2)
    assert language_id.Language.of("ab").phrases(["a?b", "", "??", "abab"]).tolist() == [3, 0, 2, 2]
    for _ in range(100):
        known = "".join(rng.choices("abc ", k=rng.randrange(1, 60)))
        texts = ["".join(rng.choices("abcdé\U0001F600 ", k=rng.randrange(40))) for _ in range(20)]
        assert language_id.Language.of(known).phrases(texts).tolist() == [plain(known, t) for t in texts]
    monkeypatch.setattr(language_id, "PART", 4)
    assert language_id.Language.of("abcdefgh").phrases(["abcdefghab"]).tolist() == [3]


def test_quality_of_new_texts(spark):
    rng = random.Random(6)

    def text(good: int) -> str:
        plain = sentence(rng, 60, 5000)
        return plain if good else plain.upper().replace(" ", "!! ")

    known = spark.createDataFrame([(text(i % 2), i % 2) for i in range(300)] + [(None, 1), ("x", None)],
                                  "text string, label int")
    model = quality_classifier.train(known, "label")
    new = [(i, text(i % 2)) for i in range(100)] + [(100, None), (101, "")]
    got = {r.doc_id: r.score for r in quality_classifier.score(
        spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert len(got) == len(new) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(100)) and got[100] == got[101]


def test_copies_of_a_text_crowd_out_no_other(spark):
    known = spark.createDataFrame([(" ".join(f"good{k}" for k in range(i % 7, 30)), 1) for i in range(50)]
                                  + [(" ".join(f"bad{k}" for k in range(i % 7, 30)), 0) for i in range(50)],
                                  "text string, label int")
    copies = spark.range(20_000).selectExpr("'good1 good2' AS text", "1 AS label")
    model = quality_classifier.train(known.union(copies), "label", rows=1000)
    new = spark.createDataFrame([(0, "bad3 bad4 bad5 bad6"), (1, "good3 good4 good5")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in quality_classifier.score(new, model).collect()}
    assert got[0] < got[1]


def test_late_parts_of_texts_are_learned(spark):
    rng = random.Random(8)
    late = {0: ["ka", "lo", "mi", "tu"], 1: ["sch", "ein", "ung", "ber"]}

    def text(kind: int, before: int) -> str:
        return "7 " * before + " ".join("".join(rng.choices(late[kind], k=3)) for _ in range(300))

    known = spark.createDataFrame([(text(i % 2, 1500), i % 2) for i in range(200)], "text string, label int")
    new = spark.createDataFrame([(i, text(i % 2, 0)) for i in range(40)], "doc_id long, text string")
    scores = quality_classifier.score(new, quality_classifier.train(known, "label")).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scores)
    found = language_id.identify(new, language_id.train(known, lang_col="label")).collect()
    assert all(r.lang_pred == str(r.doc_id % 2) for r in found)


def test_quality_model_is_the_same_from_hashes_taken_before_a_join(spark):
    # Texts made up for the test.
    rows = [(f"{'good clear prose' if i % 2 else 'buy cheap pills'} number {i}", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "text string, quality int")
    plain = quality_classifier.train(docs, "quality", epochs=1)
    hashed = quality_classifier.train(docs.withColumn("h", F.xxhash64("text")), "quality", epochs=1, hash_col="h")
    assert (plain.weights == hashed.weights).all() and plain.bias == hashed.bias
