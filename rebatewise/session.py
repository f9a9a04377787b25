"""Session settings and the shared working folder.

Jobs that write intermediate tables put them under the folder the cluster
names in `spark.checkpoint.dir`, which is shared storage visible to every
executor. Only when that setting is absent (a laptop or a unit test) does the
library fall back to the session's warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for: UTC times, adaptive execution with skew
# handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication keeps one state row per distinct line; RocksDB
    # keeps that state on local disk instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rebatewise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `extra` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (time zone, overwrite mode)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def small_batches(spark: SparkSession) -> None:
    """Hands rows to Python in batches of a few megabytes for the rest of the session.

    The default of 64 MB suits narrow tables. Long texts are held several times over while a
    batch is on its way, by each task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def list_in_few_tasks(spark: SparkSession) -> None:
    """Lists folders in two tasks a core for the rest of the session.

    By default each path is a task of its own. A stream lists its landing folder and the files of
    each micro-batch, so with thousands of small files the tasks took longer than the work on them.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   2 * spark.sparkContext.defaultParallelism)


def read_in_small_parts(spark: SparkSession) -> None:
    """Reads files in parts of 32 MB for the rest of the session, unless it has a size of its own.

    Feeds are small when stored and many times larger as rows. A task that groups the lines of its
    part before they are shuffled holds nearly all of them, so the part bounds its memory.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "32m")


@contextmanager
def few_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within get two shuffle partitions a core, or fewer if the session has fewer.

    A stream takes over the session's settings when it starts, so they are set back afterwards.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder for this session.

    Read from `spark.checkpoint.dir`, which is fixed when the session starts.
    Where it is unset, a folder below the warehouse serves instead, and the
    context's checkpoint directory is pointed there so `checkpoint()` works.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rebatewise"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return "/".join([shared_dir(spark), *parts])


def dataset_tag(data_dir: str) -> str:
    """Short stable tag for an input folder, so outputs of two inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    h = hashlib.sha256(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:8]
    return f"{base}-{h}"


def write_scratch(df, name: str) -> str:
    """Writes `df` once as Parquet to a new folder under the shared folder; returns the path.

    Each call writes to a new folder, so concurrent runs never share files.
    """
    import uuid
    spark = df.sparkSession
    path = work_path(spark, "materialized", f"{name}-{uuid.uuid4().hex[:12]}")
    # These tables stay until the shared folder is cleared, so room counts for more than speed.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def materialize(df, name: str):
    """Writes `df` once as Parquet under the shared folder and returns the re-read table.

    Used where a plan would otherwise recompute an expensive intermediate
    several times. The written copy is columnar, so later plans read only
    the columns they need, and the lineage is cut at this point.
    """
    return df.sparkSession.read.parquet(write_scratch(df, name))
