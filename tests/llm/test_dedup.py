"""Exact, near and line duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

from corpus import SCHEMA, table, texts

from rebatewise.llm.components import components
from rebatewise.llm.exact_dedup import exact_duplicates
from rebatewise.llm.line_dedup import drop_boilerplate, line_pages
from rebatewise.llm.near_dedup import NearDuplicates


def test_exact_duplicates_match_grouping_by_text(spark):
    rows = texts()
    docs = table(spark, rows)
    groups = defaultdict(list)
    for i, t in enumerate(rows):
        groups[t or ""].append(i * 3 + 1)
    got = exact_duplicates(docs, fan_in=3).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[(r.doc_id - 1) // 3] or ""
        ids = groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(7, "a", "run"), (7, "a", "run"), (3, "a", None), (None, "b", "x"), (None, "a", "x")],
        "doc_id long, text string, run string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == {(7, 7, 4, True): 1, (7, 7, 4, False): 1, (3, 7, 4, False): 1,
                   (None, 7, 4, False): 1, (None, None, 1, True): 1}
    assert exact_duplicates(docs.limit(0)).count() == 0


def shingles(text: str | None, width: int) -> frozenset:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def least_reachable(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    for width, seed in ((4, 1), (5, 2)):
        rows = texts(seed)
        sets = {i * 3 + 1: shingles(t, width) for i, t in enumerate(rows)}
        want = least_reachable(sets, 80)
        got = NearDuplicates(width=width).find(table(spark, rows)).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(4, "a b c d e f", "i"), (4, "a b c d e f", "i"), (9, "A b c d e f", "i"),
         (None, "a b c d e f", "i"), (4, "k l m n o", "i"), (2, "k l m n o", "i")],
        "doc_id long, text string, id string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in NearDuplicates().find(docs).collect())
    assert got == {(4, 2, False): 3, (9, 2, False): 1, (None, None, True): 1, (2, 2, True): 1}
    assert NearDuplicates().find(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"))
           .collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 160), 100)}


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    pages = [(i, f"Menu\nbody {i} a\nbody {i} b\n\n menu ", "en", "site", 1) for i in range(20)]
    copies = [(100 + i, "copied one\ncopied two\ncopied three", "en", "site", 1) for i in range(30)]
    odd = [(200, None, "en", "site", 1), (201, "", "en", None, 1), (202, "Menu", "en", "other", 1),
           (203, "MENU", "en", "site", 1)]
    docs = spark.createDataFrame([*pages, *copies, *odd], SCHEMA).withColumn("n_dropped_lines", docs_flag())
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_boilerplate(docs, ratio=0.2).collect()}
    assert got[3] == ("body 3 a\nbody 3 b\n", 2)
    assert got[100] == ("copied one\ncopied two\ncopied three", 0)
    assert (got[200], got[201], got[202], got[203]) == ((None, 0), ("", 0), ("Menu", 0), ("", 1))
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_lines_in_blocks_count_every_different_page(spark):
    menu = [f"menu {k}" for k in range(8)]
    blocks = [(i, "\n".join([*menu, f"body {i}"]), "en", "site", 1) for i in range(20)]
    mixed = [(100 + i, "\n".join(x for k, x in enumerate(menu) if i >> k & 1), "en", "mixed", 1)
             for i in range(1, 256)]
    copies = [(1000 + i, "one\ntwo", "en", "site", 1) for i in range(300)]
    docs = spark.createDataFrame([*blocks, *mixed, *copies], SCHEMA)
    counted = {(r.host, r.n_pages) for r in line_pages(docs, "source", "text", 2).collect()}
    assert counted == {("site", 20), ("mixed", 128)}
    # Copies count once among all pages too: 20 of 21, not of 320.
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, ratio=0.4).collect()}
    assert [got[i] for i in range(20)] == [f"body {i}" for i in range(20)]
    assert {got[100 + i] for i in range(1, 256)} == {""} and got[1000] == "one\ntwo"


def docs_flag():
    from pyspark.sql import functions as F
    return F.lit("a column of the same name")
