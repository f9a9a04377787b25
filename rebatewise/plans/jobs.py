"""Batch jobs that write layers: bronze to silver, silver to gold, marts, exports.

Each job checks its inputs before writing anything, writes every table with
Spark's overwrite mode, and re-reads what it wrote when a later step needs
it. Reading back a written table cuts the lineage, so a lost executor only
recomputes from the last written table, never from the raw feeds.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

from rebatewise.operators import cleaning, ledger, marts, monitoring, quality
from rebatewise.plans.workspace import Workspace
from rebatewise.session import materialize
from rebatewise.sources.feeds import Feeds, feeds_of, path_exists
from rebatewise.sources.sinks import (parquet_path, read_ledger, read_or_empty, write_dual,
                                      write_ledger_stage)

log = logging.getLogger(__name__)
T = TypeVar("T")

SILVER_INPUTS = ("partner_feed", "affiliate_feed", "rebate_feed")
COUNTS_SCHEMA = StructType([StructField("table_name", StringType(), False),
                            StructField("row_count", LongType(), False)])

SILVER_PARTNER_SCHEMA = StructType([
    StructField("partner_id", StringType()), StructField("partner_name", StringType()),
    StructField("partner_type", StringType()), StructField("ingest_seq", LongType()),
    StructField("bad_data_flag", BooleanType())])
SILVER_AFFILIATE_SCHEMA = StructType([
    StructField("affiliate_id", StringType()), StructField("affiliate_name", StringType()),
    StructField("parent_id", StringType()), StructField("state", StringType()),
    StructField("program_tier", StringType()), StructField("ingest_seq", LongType()),
    StructField("bad_data_flag", BooleanType()), StructField("unified_parent_id", StringType()),
    StructField("normalized_name", StringType())])
SILVER_REBATE_SCHEMA = StructType([
    StructField("transaction_id", StringType()), StructField("affiliate_id", StringType()),
    StructField("partner_id", StringType()), StructField("tran_date", DateType()),
    StructField("memo", StringType()), StructField("net_amount", DecimalType(28, 8)),
    StructField("gross_sales", DecimalType(28, 8)), StructField("batch_id", LongType()),
    StructField("bad_data_flag", BooleanType()), StructField("rebate_month", StringType()),
    StructField("tran_month", StringType()), StructField("load_timestamp", TimestampType())])

#: What `silver_rebate` looks like where the feed has a rebate date.
DATED_REBATE_SCHEMA = StructType([
    *SILVER_REBATE_SCHEMA.fields[:3], StructField("rebate_date", DateType()),
    *SILVER_REBATE_SCHEMA.fields[3:]])

#: Partitions of the merged ledger, by row id.
LEDGER_BUCKETS = 64
MERGED_LEDGER_SCHEMA = StructType([
    *[StructField(c, StringType()) for c in ("row_id", "source", "error_type", "severity", "field")],
    StructField("copies", LongType()), StructField("detected_at", TimestampType()),
    StructField("status", StringType()), StructField("bucket", IntegerType())])


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def silver_load(spark: SparkSession, source: str | Feeds, out_dir: str,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Bronze to silver: clean the three feeds, write silver tables and the ledger.

    `source` is a folder of Parquet feeds, or delivered CSV files or catalog tables (see
    `sources.feeds`). Where it can tell lines that don't fit their header, they are written to
    `malformed_lines`, none included, and their number is logged.

    Partners go first because their ids are the lookup for the rebate rule;
    the rebate stage reads the written partner table back. The whole ledger
    is replaced: the silver stage gets this run's records and the gold stage
    is emptied until the next gold run.
    """
    feeds = feeds_of(spark, source)
    feeds.require(SILVER_INPUTS)
    malformed = feeds.malformed(SILVER_INPUTS)
    if malformed is not None:
        lines = _count(spark, write_dual(malformed, out_dir, "malformed_lines"))
        log.log(logging.WARNING if lines else logging.INFO, "lines that don't fit their header: %s", lines)
    ws = Workspace(spark, feeds, run_ts)
    partner_pq = write_dual(ws.silver_partner, out_dir, "silver_partner")
    written_partner = spark.read.parquet(partner_pq)
    affiliate_pq = write_dual(ws.silver_affiliate, out_dir, "silver_affiliate")
    ids = cleaning.valid_partner_ids(written_partner)
    lines = cleaning.flag_rebate_lines(cleaning.rebate_lines(ws.rebate_raw, ids))
    rebate = cleaning.collapse_repeats(lines, ws.run_col)
    rebate_pq = write_dual(rebate, out_dir, "silver_rebate", partition_by=["tran_month"])
    records = cleaning.partner_exceptions(ws.partner_raw, ws.run_col) \
        .unionByName(cleaning.affiliate_exceptions(ws.affiliate_raw, ws.run_col)) \
        .unionByName(monitoring_free_rebate_records(lines, ws))
    write_ledger_stage(records, out_dir, "silver")
    write_ledger_stage(spark.createDataFrame([], records.schema), out_dir, "gold")
    return _counts(spark, [
        ("silver_partner", _count(spark, partner_pq)),
        ("silver_affiliate", _count(spark, affiliate_pq)),
        ("silver_rebate", _count(spark, rebate_pq)),
        ("exception_ledger", read_ledger(spark, out_dir).count()),
    ])


def monitoring_free_rebate_records(lines: DataFrame, ws: Workspace) -> DataFrame:
    """Ledger records of already-flagged rebate lines."""
    from rebatewise.operators.ledger import ledger_records
    return ledger_records(lines, cleaning.REBATE_RULES, "rebate", ws.run_col)


def read_silver(spark: SparkSession, silver_dir: str) -> dict[str, DataFrame]:
    """The silver tables with declared types; a missing table is an empty typed table."""
    return {
        "partner": read_or_empty(spark, parquet_path(silver_dir, "silver_partner"),
                                 SILVER_PARTNER_SCHEMA),
        "affiliate": read_or_empty(spark, parquet_path(silver_dir, "silver_affiliate"),
                                   SILVER_AFFILIATE_SCHEMA),
        "rebate": read_silver_rebate(spark, silver_dir),
    }


def read_silver_rebate(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The written silver rebate lines, with a rebate date where their feed had one."""
    path = parquet_path(silver_dir, "silver_rebate")
    dated = path_exists(spark, path) and "rebate_date" in spark.read.parquet(path).columns
    return read_or_empty(spark, path, DATED_REBATE_SCHEMA if dated else SILVER_REBATE_SCHEMA)


def gold_load(spark: SparkSession, silver_dir: str, out_dir: str,
              run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver to gold: six monitoring tables, and findings for the exception ledger.

    The monthly summary is written first and read back, so the detectors
    that reuse it start from the written table. Findings go to the gold stage of
    the ledger in `silver_dir`, the one place of all records. A rerun replaces them,
    and a new silver run clears them.
    """
    from rebatewise.plans.workspace import run_timestamp
    run_ts = run_ts or run_timestamp(spark)
    run_col = F.lit(run_ts).cast("timestamp")
    silver = read_silver(spark, silver_dir)
    rebate_g = monitoring.conform_rebate(silver["rebate"])
    affiliate_g = monitoring.conform_affiliate(silver["affiliate"])
    partner_g = monitoring.conform_partner(silver["partner"])
    shop_months = monitoring.shop_month_counts(rebate_g)
    latest = monitoring.resolved_latest(monitoring.latest_month(rebate_g))

    summary_pq = write_dual(monitoring.affiliate_monthly_summary(rebate_g, affiliate_g,
                                                                 shop_months),
                            out_dir, "affiliate_monthly_summary")
    summary = spark.read.parquet(summary_pq)
    missing_pq = write_dual(monitoring.missing_recent_activity(affiliate_g, summary, latest),
                            out_dir, "missing_recent_activity")
    decline_pq = write_dual(monitoring.decline_flags(summary, latest), out_dir, "decline_flags")
    health_pq = write_dual(monitoring.partner_feed_health(rebate_g, partner_g), out_dir,
                           "partner_feed_health")
    declines = spark.read.parquet(decline_pq)
    kpi_pq = write_dual(monitoring.kpi_summary(affiliate_g, shop_months, declines, latest,
                                               run_col), out_dir, "kpi_summary")
    recon_pq = reporting_unknown_tiers(
        monitoring.rebate_reconciliation(rebate_g, affiliate_g),
        lambda rows: write_dual(rows, out_dir, "rebate_reconciliation"))

    outliers = monitoring.volume_outliers(summary)
    silent = monitoring.silent_latest_month(
        silver["affiliate"], silver["rebate"],
        latest, run_col, monitoring.month_column(silver["rebate"])).drop("affiliate_id")
    findings = monitoring.outlier_findings(outliers, run_col).unionByName(silent)
    write_ledger_stage(findings, silver_dir, "gold")
    return _counts(spark, [
        ("affiliate_monthly_summary", _count(spark, summary_pq)),
        ("missing_recent_activity", _count(spark, missing_pq)),
        ("decline_flags", _count(spark, decline_pq)),
        ("partner_feed_health", _count(spark, health_pq)),
        ("kpi_summary", _count(spark, kpi_pq)),
        ("rebate_reconciliation", _count(spark, recon_pq)),
        ("exception_ledger", read_ledger(spark, silver_dir).count()),
    ])


def reporting_unknown_tiers(recon: DataFrame, write: Callable[[DataFrame], T]) -> T:
    """Hands the published reconciliation to `write`, and logs how many of its lines have no tier
    of the rate table. They are counted while they are written, so the plan runs once."""
    unknown = Observation("unknown_tier_lines")
    written = write(monitoring.reconciliation_output(recon.observe(unknown, monitoring.unknown_tier_count())))
    log.warning("rebate lines with a tier outside the rate table or none: %s", unknown.get["lines"])
    return written


def marts_build(spark: SparkSession, source: str | Feeds, out_dir: str) -> DataFrame:
    """Builds the marts: staging and classification as views, three stored tables.

    The data tests then run on the stored tables and their report is stored
    beside them.
    """
    feeds_of(spark, source).require(SILVER_INPUTS)
    ws = Workspace(spark, source)
    ws.staged.createOrReplaceTempView("staged_transactions")
    ws.affiliate_dim.createOrReplaceTempView("affiliate_dimension")
    ws.classified.createOrReplaceTempView("classified_rebates")
    partner_pq = write_dual(ws.partner_dim, out_dir, "partner_dimension")
    partners = spark.read.parquet(partner_pq)
    payout_pq = write_dual(marts.payout_fact(spark.table("classified_rebates")), out_dir,
                           "payout_fact")
    summary_pq = write_dual(
        marts.affiliate_summary_mart(spark.table("affiliate_dimension"),
                                     spark.table("classified_rebates"), partners),
        out_dir, "affiliate_summary_mart")
    from rebatewise.plans import data_tests
    report = data_tests.run_report(data_tests.declared_tests(
        ws, partners, spark.read.parquet(payout_pq), spark.read.parquet(summary_pq)))
    write_dual(report, out_dir, "data_tests")
    return _counts(spark, [
        ("partner_dimension", _count(spark, partner_pq)),
        ("payout_fact", _count(spark, payout_pq)),
        ("affiliate_summary_mart", _count(spark, summary_pq)),
    ])


def feed_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Silver rebate lines written partitioned by month, as Parquet plus a CSV copy.

    Returns one row per written month partition, counted from the written
    Parquet (NULL months land in their own partition).
    """
    feeds_of(spark, data_dir).require(("partner_feed", "rebate_feed"))
    ws = Workspace(spark, data_dir)
    pq = write_dual(ws.silver_rebate, out_dir, "silver_rebate_by_month",
                    partition_by=["tran_month"])
    written = spark.read.schema(SILVER_REBATE_SCHEMA).parquet(pq)
    return written.groupBy("tran_month").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def merge_into_ledger(incoming: DataFrame, ledger_path: str) -> DataFrame:
    """Merges records into the stored ledger at `ledger_path`; returns the ledger.

    The ledger is partitioned by a hash of the row id. Only partitions that new
    records fall into are read and written again. A missing ledger is created.
    """
    spark = incoming.sparkSession
    bucket = F.pmod(F.xxhash64("row_id"), F.lit(LEDGER_BUCKETS)).cast("int")
    incoming = materialize(incoming.withColumn("bucket", bucket), "incoming_records")
    touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
    standing = read_or_empty(spark, ledger_path, MERGED_LEDGER_SCHEMA)
    merged = ledger.merge_ledgers(standing.where(F.col("bucket").isin(touched)), incoming)
    # Written aside first: the partitions it is read from are about to be replaced.
    merged = materialize(merged.withColumn("bucket", bucket), "merged_records")
    merged.repartition("bucket").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(ledger_path)
    return read_or_empty(spark, ledger_path, MERGED_LEDGER_SCHEMA).drop("bucket")


def quarantine_flagged_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes every flagged silver line with its broken rules; returns the written table."""
    ws = Workspace(spark, data_dir)
    pq = write_dual(quality.flagged_line_reasons(ws.rebate_lines), out_dir, "quarantine_rebate")
    return spark.read.parquet(pq)
