"""Exact duplicates by merging runs of text digests in a tree.

Every document becomes a (digest, id) record that belongs to one of
`fan_in ** levels` runs. In each round the records of `fan_in` runs meet and
merge: equal digests keep their largest id and the sum of their counts. After
`levels` rounds one run is left with one record per text. However many copies a
text has, a merge sees at most `fan_in` records of it.

Only built-in functions run here, and after the first pass no text is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.llm.grouping import spread
from rebatewise.session import materialize

#: A text is known by its SHA-256; its length in bytes is compared as well.
DIGEST = ["digest", "n_bytes"]


def merge_runs(records: DataFrame, fan_in: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The first level's records (one per digest and run) and the last level's (one per digest)."""
    first = records.groupBy(*DIGEST, "run").agg(F.max("id").alias("keep_id"),
                                                F.count("*").alias("group_size"))
    level = first
    for step in range(1, levels + 1):
        keys = DIGEST if step == levels else [*DIGEST, F.floor(F.col("run") / fan_in).alias("run")]
        level = level.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"),
                                         F.sum("group_size").alias("group_size"))
    return first, level


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 16, levels: int = 2) -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their characters are; a NULL text counts as an empty
    one. Of equal texts the row with the largest id stays; rows without an id stay
    only where their whole group has none. Where the staying row itself is
    repeated (same id, same text), one of its copies is kept. Other columns of
    `docs` are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                          F.octet_length(text).alias("n_bytes"))
    records = materialize(records, "text_digests")
    records = records.withColumn("run", spread("id", parts=fan_in ** levels))
    first, last = merge_runs(records, fan_in, levels)
    # Back down the tree: each run learns the outcome, then its records do.
    outcome = first.select(*DIGEST, "run").join(last, DIGEST)
    repeat = F.row_number().over(W.partitionBy(*DIGEST, "run", "id").orderBy("id"))
    return (records.join(outcome, [*DIGEST, "run"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
