"""The whole pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import zlib

import pytest
from corpus import table, texts
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_one_document_of_each_group(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark, texts())
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.dtypes == docs.dtypes
        kept = spark.createDataFrame(kept.collect(), docs.schema)
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) < docs.filter("text RLIKE '[a-z]'").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert {r.doc_id for r in packed.collect()} == set(ids)


def test_unlabelled_documents_with_a_letter_stay(spark):
    rows = ["plain words", "é", "日本語", "12 !", "", " \n", None]
    docs = table(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.language(spark, docs, "")
    assert {r.text for r in kept.collect()} == {"plain words", "é", "日本語"} and kept.dtypes == docs.dtypes


def test_missing_languages_are_filled_in(spark):
    rows = ["kalo milo tuka"] * 3 + ["schein berung"] * 3
    docs = table(spark, rows).withColumn("lang", F.when(F.col("doc_id").isin(1, 4), "aa")
                                         .when(F.col("doc_id").isin(10, 13), "bb"))
    kept = corpus_pipeline.language(spark, docs, "")
    assert {(r.text[:4], r.lang) for r in kept.collect()} == {("kalo", "aa"), ("sche", "bb")} and kept.count() == 6


def test_run_writes_every_stage(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = table(spark, texts())
    # One id with two different texts, of which neither may go.
    docs = docs.union(spark.createDataFrame([(9_000_001, t, "en", "s", 1) for t in ("first of two", "another text")],
                                            docs.schema))
    docs.write.parquet(f"{scratch_dir}/full/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch_dir}/full").collect()
    assert sum(r.doc_id == 9_000_001 for r in packed) == 2
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0


def test_packed_sequences_hold_their_tokens(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    packed = corpus_pipeline.packing(spark, table(spark, texts()), "").collect()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_repeated_passages_of_over_50_words_go(spark):
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50)))
    rows = [f"one {long} two {short} three", f"four\n{short} five {long.replace(' ', '  ')}", "plain"]
    kept = corpus_pipeline.passages(spark, table(spark, rows), "")
    assert {" ".join(r.text.split()) for r in kept.collect()} == {
        f"one two {short} three", f"four {short} five", "plain"}
