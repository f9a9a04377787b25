"""The operators of this package over the tables of a folder, with production settings.

Each function takes a SparkSession and the folder of the tables `documents`,
`labels` and the like, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm import (exact_dedup, language_id, line_dedup, quality_classifier,
                            quality_rules)
from rebatewise.llm.language_model import score_texts
from rebatewise.llm.lexical_search import rank_documents
from rebatewise.llm.near_dedup import NearDuplicates
from rebatewise.llm.packing import packed_documents
from rebatewise.llm.piece_tokens import encode_documents
from rebatewise.llm.repeated_passages import RepeatedPassages
from rebatewise.llm.source_divergence import divergence


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return NearDuplicates(width=4).find(documents(spark, data_dir))


def line_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that stand on a hundredth of their source's pages."""
    return line_dedup.drop_boilerplate(documents(spark, data_dir))


def _left_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def quality_rules_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the rules."""
    return quality_rules.judge(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from a labelled part."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    labelled = docs.withColumn("text_hash", F.xxhash64("text")).join(labels, "doc_id").filter(~_left_out(5, 0))
    model = quality_classifier.train(labelled, "quality", hash_col="text_hash")
    return quality_classifier.score(docs, model).select(
        "doc_id", _left_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    model = language_id.train(docs.filter(~_left_out(4, 2)))
    return language_id.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", _left_out(4, 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048."""
    return packed_documents(documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without what stands elsewhere too, in strings of 400 bytes or more."""
    return RepeatedPassages().remove(documents(spark, data_dir).select("doc_id", "text")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ids of a SentencePiece vocabulary, decoded again to check them.

    The environment variable TOKENIZER_DIR names the folder of the model.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(documents(spark, data_dir), model)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is to a model of bytes, learned from six sevenths of the documents."""
    held_out = _left_out(7, 2)
    scores = score_texts(documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's use of words is from that of others in its language, and why."""
    return divergence(documents(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
