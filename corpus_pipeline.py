"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before kept and hands on the columns of `documents`; the
last returns all token pieces, each with its ids and its place in a sequence. `run` writes
every stage's result as Parquet to the shared folder and reads it again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.language_id import UNKNOWN, identify, train
from rebatewise.llm.line_dedup import drop_boilerplate
from rebatewise.llm.near_dedup import NearDuplicates
from rebatewise.llm.packing import packed_documents
from rebatewise.llm.repeated_passages import RepeatedWords
from rebatewise.session import materialize, small_batches


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs` from a table with new texts, n_chars included."""
    return changed.select(*[F.length("text").cast(dict(docs.dtypes)[c]).alias(c) if c == "n_chars"
                            else F.col(c) for c in docs.columns])


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language, without text or without a letter, and fills in missing languages."""
    small_batches(spark)
    # Without labels to learn from, every text is of an unknown language.
    spoken = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")
    lang = F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN))).alias("lang")
    return identify(docs, train(docs)).filter(spoken).select(*[lang if c == "lang" else c for c in docs.columns])


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the lines that a source repeats on many of its documents."""
    return _like(docs, drop_boilerplate(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and all without an id.

    Different texts under one id stay together."""
    small_batches(spark)
    kept = NearDuplicates().find(docs).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one.union(docs.filter("doc_id IS NULL")).select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that stand in several places."""
    small_batches(spark)
    return _like(docs, RepeatedWords().remove(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    small_batches(spark)
    return packed_documents(docs, with_ids=True)


STAGES = [("language", language), ("lines", lines), ("near duplicates", near_duplicates),
          ("passages", passages), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
