"""Writers for layer tables and the exception ledger.

Every table is written as Parquet and then copied to CSV from the written
Parquet, so the CSV never recomputes the plan and both copies hold the same
rows. Overwrites use Spark's own overwrite mode; nothing is deleted by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rebatewise.operators.ledger import LEDGER_SCHEMA
from rebatewise.sources.feeds import path_exists

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    # Values stay as they are: edge spaces are kept and quotes are doubled.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    # Spark, pandas and DuckDB read these files like plain ones, at about a fifth of the size.
    "compression": "gzip",
}
# Ids and keys, the bulk of most tables, take about half the room that they take by default.
PARQUET_OPTIONS = {"compression": "zstd"}
LEDGER_STAGES = ("silver", "gold")


def parquet_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def _csv_safe(df: DataFrame) -> DataFrame:
    """CSV holds scalars only: arrays are written as `|`-joined text."""
    from pyspark.sql import functions as F
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name), "|").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrites `<folder>/<name>.parquet` and returns the stored rows."""
    path = parquet_path(folder, name)
    df.write.mode("overwrite").options(**PARQUET_OPTIONS, partitionOverwriteMode="static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dual(df: DataFrame, folder: str, name: str,
               partition_by: Sequence[str] = ()) -> str:
    """Overwrite `<folder>/<name>.parquet`, then copy it to `<folder>/<name>.csv`.

    Only the Parquet table is partitioned. A partition column is missing from the files
    below its folders, and every CSV file should hold whole rows.
    """
    pq = parquet_path(folder, name)
    writer = df.write.mode("overwrite").options(**PARQUET_OPTIONS, partitionOverwriteMode="static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(pq)
    written = df.sparkSession.read.schema(df.schema).parquet(pq).select(*df.columns)
    _csv_safe(written).write.mode("overwrite").options(**CSV_OPTIONS).csv(csv_path(folder, name))
    return pq


def ledger_stage_path(folder: str, stage: str) -> str:
    return f"{folder.rstrip('/')}/exception_ledger/{stage}"


def write_ledger_stage(records: DataFrame, folder: str, stage: str) -> str:
    """Overwrite one stage's ledger records, an empty result included.

    Each stage owns its folder, so a rerun of a stage replaces its own
    findings instead of appending them again.
    """
    base = ledger_stage_path(folder, stage)
    records = records.select([f.name for f in LEDGER_SCHEMA.fields])
    return write_dual(records, base, "records")


def read_ledger(spark: SparkSession, folder: str,
                stages: Sequence[str] = LEDGER_STAGES) -> DataFrame:
    """The whole ledger: the union of the stage folders that exist."""
    out = spark.createDataFrame([], LEDGER_SCHEMA)
    for stage in stages:
        pq = parquet_path(ledger_stage_path(folder, stage), "records")
        if path_exists(spark, pq):
            out = out.unionByName(spark.read.schema(LEDGER_SCHEMA).parquet(pq))
    return out


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written Parquet table with the given schema, or an empty one if absent."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
