"""The exception ledger: one long-form record per bad line and failed rule.

Rules are declared as data (`Rule`) and evaluated together: each line builds
one array of the rules it broke, and the ledger is that array exploded. The
table and the ledger therefore come from a single projection of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LEDGER_SCHEMA = StructType([
    StructField("row_id", StringType()),
    StructField("source", StringType()),
    StructField("error_type", StringType()),
    StructField("severity", StringType()),
    StructField("field", StringType()),
    StructField("detected_at", TimestampType()),
    StructField("status", StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

OPEN = "open"


@dataclass(frozen=True)
class Rule:
    """A validation rule: the flag column it reads and the record it logs."""

    flag: str
    error_type: str
    severity: str
    field: str


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of `{error_type, severity, field}` for the rules a line broke."""
    return F.filter(
        F.array(*[
            F.when(F.col(r.flag), F.struct(F.lit(r.error_type).alias("error_type"),
                                           F.lit(r.severity).alias("severity"),
                                           F.lit(r.field).alias("field")))
            for r in rules
        ]),
        lambda x: x.isNotNull(),
    )


def any_broken(rules: Sequence[Rule]) -> Column:
    """True when the line broke at least one rule; never NULL."""
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(F.col(r.flag), F.lit(False))
    return out


def ledger_records(lines: DataFrame, rules: Sequence[Rule], source: str,
                   detected_at: Column, extra: Sequence[str] = ()) -> DataFrame:
    """Explode each line's broken rules into open ledger records.

    `lines` must carry a `row_id` column and one boolean column per rule.
    Copies of a line each give their own records.
    """
    exploded = lines.select(
        "row_id", *extra, F.explode(broken_rules(rules)).alias("r"))
    return exploded.select(
        F.col("row_id"),
        F.lit(source).alias("source"),
        F.col("r.error_type").alias("error_type"),
        F.col("r.severity").alias("severity"),
        F.col("r.field").alias("field"),
        *extra,
        detected_at.cast("timestamp").alias("detected_at"),
        F.lit(OPEN).alias("status"),
    )


def finding_records(findings: DataFrame, source: str, error_type: str, severity: str,
                    field: str, detected_at: Column) -> DataFrame:
    """Ledger records for detector findings that already carry a `row_id`."""
    return findings.select(
        F.col("row_id"),
        F.lit(source).alias("source"),
        F.lit(error_type).alias("error_type"),
        F.lit(severity).alias("severity"),
        F.lit(field).alias("field"),
        detected_at.cast("timestamp").alias("detected_at"),
        F.lit(OPEN).alias("status"),
    )


def merge_ledgers(standing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a run's records into the standing ledger without duplication.

    Identity is (row_id, source, error_type, field). Repeated copies of one
    bad line are kept as a count: the larger of the two sides' counts. The
    earliest detection time wins, and the standing status is kept (`open` for
    new identities). Merging the same run twice changes nothing.
    """
    key = ["row_id", "source", "error_type", "field"]

    def tally(df: DataFrame, side: str) -> DataFrame:
        has_copies = "copies" in df.columns
        return df.groupBy(*key).agg(
            F.max("severity").alias(f"{side}_severity"),
            (F.sum("copies") if has_copies else F.count(F.lit(1))).alias(f"{side}_copies"),
            F.min("detected_at").alias(f"{side}_detected_at"),
            F.max("status").alias(f"{side}_status"),
        )

    s = tally(standing, "s")
    i = tally(incoming, "i")
    merged = s.join(i, key, "full_outer")
    return merged.select(
        *key,
        F.coalesce("s_severity", "i_severity").alias("severity"),
        F.greatest(F.coalesce("s_copies", F.lit(0)), F.coalesce("i_copies", F.lit(0)))
         .cast("bigint").alias("copies"),
        F.least("s_detected_at", "i_detected_at").alias("detected_at"),
        F.coalesce("s_status", F.lit(OPEN)).alias("status"),
    ).select("row_id", "source", "error_type", "severity", "field", "copies",
             "detected_at", "status")


def ledger_aging(snapshots: DataFrame) -> DataFrame:
    """Per error type, how long its open records have been open at the latest merge.

    A record counts from its first open merge after the last one with another status, so
    one that was opened again ages from then. Merges without it or its status say nothing.
    """
    record = ["row_id", "source", "error_type", "field"]
    merges = snapshots.select("merged_at").distinct().select(
        "merged_at", F.row_number().over(Window.orderBy(F.desc("merged_at"))).alias("merges_open"),
        F.max("merged_at").over(Window.partitionBy()).alias("latest"))
    other = F.max(F.when(F.col("status") != "open", F.col("merged_at")))
    opened = snapshots.where(F.col("status").isNotNull()) \
        .withColumn("_other", other.over(Window.partitionBy(*record))) \
        .where((F.col("status") == "open")
               & (F.col("_other").isNull() | (F.col("merged_at") > F.col("_other")))) \
        .groupBy(*record).agg(F.min("merged_at").alias("merged_at"))
    days = (F.unix_micros("latest") - F.unix_micros("merged_at")) / 86_400_000_000
    return opened.join(merges, "merged_at").groupBy("error_type").agg(
        F.count(F.lit(1)).alias("open_records"), F.avg(days).alias("mean_days_open"),
        F.max(days).alias("max_days_open"), F.max("merges_open").cast("bigint").alias("max_merges_open"))
