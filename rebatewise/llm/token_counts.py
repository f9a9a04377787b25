"""Documents and their token counts in flat token files without an index.

Such a file is nothing but token ids; an end-of-document id follows each document. Blocks
of it are searched for that id independently. A prefix scan over the blocks then tells each
one where the document that runs into it began, so documents may span any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rebatewise.session import materialize

#: Blocks that are scanned as one in the upper level of the prefix scan.
GROUP = 1024


def count_tokens(blocks: DataFrame, end_id: int, id_type: str = "<u2") -> DataFrame:
    """One row per document: file, document (number in its file, from 0), start, n_tokens, ended.

    `blocks` holds the files in pieces: file, offset (of the first token in the file) and
    content (whole ids of `id_type`, as bytes). start and n_tokens count tokens without the
    end id; `ended` is false for tokens after a file's last end id. Empty documents count, an
    empty or NULL block changes nothing, and other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, last = [], []
            for offset, content in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                ids = np.frombuffer(content.as_buffer() or b"", id_type) if content.is_valid else np.zeros(0)
                ends.append(np.flatnonzero(ids == end_id) + offset)
                last.append(offset + len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(last, pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], ["file", "offset", "last", "ends"])

    found = materialize(
        blocks.select(F.col("file").cast("string"), F.col("offset").cast("long"), "content")
        .mapInArrow(search, "file string, offset long, last long, ends array<long>"), "block_ends")
    rows = found.select("file", "offset", "last", "ends", F.size("ends").alias("n"),
                        F.get("ends", F.size("ends") - 1).alias("end"))
    width = found.agg(F.max(F.col("last") - F.col("offset"))).first()[0] or 1
    rows = rows.withColumn("group", F.floor(F.col("offset") / (width * GROUP)))

    def before(*keys: str) -> W:
        return W.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(W.unboundedPreceding, -1)

    upper = rows.groupBy("file", "group").agg(F.sum("n").alias("n"), F.max("end").alias("end"))
    upper = upper.select("file", "group", F.sum("n").over(before("file", "group")).alias("n_before"),
                         F.max("end").over(before("file", "group")).alias("end_before"))
    inner = before("file", "group", "offset")
    rows = rows.withColumn("n_in", F.sum("n").over(inner)).withColumn("end_in", F.max("end").over(inner)) \
        .join(upper, ["file", "group"])
    number = F.coalesce("n_before", F.lit(0)) + F.coalesce("n_in", F.lit(0))
    start = F.coalesce("end_in", "end_before", F.lit(-1)) + 1
    docs = rows.select("file", number.alias("number"), start.alias("first"), "ends",
                       F.posexplode("ends").alias("k", "stop")) \
        .withColumn("start", F.when(F.col("k") == 0, F.col("first"))
                    .otherwise(F.get("ends", F.col("k") - 1) + 1)) \
        .select("file", (F.col("number") + F.col("k")).alias("document"), "start",
                (F.col("stop") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    open_ = found.select("file", "last", F.size("ends").alias("n"),
                         F.get("ends", F.size("ends") - 1).alias("end")) \
        .groupBy("file").agg(F.max("last").alias("last"), F.sum("n").alias("document"),
                             (F.coalesce(F.max("end"), F.lit(-1)) + 1).alias("start")) \
        .filter("last > start").select("file", "document", "start",
                                       (F.col("last") - F.col("start")).alias("n_tokens"), F.lit(False))
    return docs.union(open_)
