"""Write jobs: round trips through Parquet and CSV, reruns, empty runs, ledger merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rebatewise.operators import ledger
from rebatewise.plans import jobs
from rebatewise.plans.workspace import Workspace
from rebatewise.session import materialize
from rebatewise.sources.sinks import csv_path, parquet_path, read_ledger, write_dual

RUN = dt.datetime(2026, 1, 31, 6, 0, 0)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_round_trip_and_rerun(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "silver")
    counts = {r.table_name: r.row_count for r in jobs.silver_load(spark, sf0001, out, RUN).collect()}
    ws = Workspace(spark, sf0001, RUN)
    written = spark.read.schema(jobs.SILVER_REBATE_SCHEMA).parquet(parquet_path(out, "silver_rebate"))
    _same(written.select(*ws.silver_rebate.columns), ws.silver_rebate)
    assert counts["silver_rebate"] == ws.silver_rebate.count()
    assert counts["exception_ledger"] == ws.silver_ledger.count()
    csv = spark.read.option("header", True).csv(csv_path(out, "silver_partner"))
    assert csv.count() == counts["silver_partner"]
    again = {r.table_name: r.row_count for r in jobs.silver_load(spark, sf0001, out, RUN).collect()}
    assert again == counts
    _same(read_ledger(spark, out), ws.silver_ledger)


def test_clean_run_leaves_empty_ledger(spark, scratch_dir):
    base = os.path.join(scratch_dir, "in")
    spark.createDataFrame([("201", "Harbor", "National", 1)],
                          "partner_id string, partner_name string, partner_type string, "
                          "ingest_seq bigint").write.parquet(os.path.join(base, "partner_feed.parquet"))
    spark.createDataFrame([("7", "Shop", None, "TX", "1", 1)],
                          "affiliate_id string, affiliate_name string, parent_id string, "
                          "state string, program_tier_id_tier string, ingest_seq bigint") \
        .write.parquet(os.path.join(base, "affiliate_feed.parquet"))
    spark.createDataFrame([("TXN-1", "7", "201", "2024-01-05", "Core", "5.00", "100.00", 1)],
                          "transaction_id string, affiliate_id string, partner_id string, "
                          "transaction_date string, memo string, net_amount string, "
                          "gross_sales string, batch_id bigint") \
        .write.parquet(os.path.join(base, "rebate_feed.parquet"))
    out = os.path.join(scratch_dir, "silver")
    counts = {r.table_name: r.row_count for r in jobs.silver_load(spark, base, out, RUN).collect()}
    assert counts["exception_ledger"] == 0 and counts["silver_rebate"] == 1


def test_missing_input_stops_before_writing(spark, scratch_dir):
    import pytest
    from rebatewise.sources.feeds import MissingInputError
    out = os.path.join(scratch_dir, "silver")
    with pytest.raises(MissingInputError):
        jobs.silver_load(spark, os.path.join(scratch_dir, "nothing"), out, RUN)
    assert not os.path.exists(out)


def test_gold_rerun_does_not_repeat_findings(spark, sf0001, scratch_dir):
    silver = os.path.join(scratch_dir, "silver")
    gold = os.path.join(scratch_dir, "gold")
    jobs.silver_load(spark, sf0001, silver, RUN)
    first = {r.table_name: r.row_count for r in jobs.gold_load(spark, silver, gold, RUN).collect()}
    second = {r.table_name: r.row_count for r in jobs.gold_load(spark, silver, gold, RUN).collect()}
    assert first == second
    ws = Workspace(spark, sf0001, RUN)
    assert first["exception_ledger"] == ws.gold_ledger.count()
    assert first["missing_recent_activity"] == ws.missing_activity.count()
    summary = spark.read.parquet(parquet_path(gold, "affiliate_monthly_summary"))
    _same(summary, ws.summary)
    # One ledger for both jobs: a new silver run clears what gold found before.
    _same(read_ledger(spark, silver), ws.gold_ledger)
    jobs.silver_load(spark, sf0001, silver, RUN)
    _same(read_ledger(spark, silver), ws.silver_ledger)


def test_csv_copy_holds_the_same_rows(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(" 201 ", 'say "hi"', "2024-01"), ("Core ", "two\nlines", "2024-02"), ("a,b", "back\\", None)],
        "id string, note string, month string")
    write_dual(rows, scratch_dir, "notes", partition_by=["month"])
    csv = spark.read.schema(rows.schema).options(header=True, multiLine=True, escape='"') \
        .csv(csv_path(scratch_dir, "notes"))
    _same(csv, rows)
    _same(spark.read.schema(rows.schema).parquet(parquet_path(scratch_dir, "notes"))
          .select(*rows.columns), rows)


def test_stored_ledger_is_updated_by_record(spark, scratch_dir):
    def records(*rows):
        return spark.createDataFrame(
            [(i, "rebate", "bad_date", "HIGH", "tran_date", at, "open") for i, at in rows],
            ledger.LEDGER_SCHEMA)

    path = os.path.join(scratch_dir, "ledger")
    later = RUN + dt.timedelta(hours=1)
    jobs.merge_into_ledger(records(("a", RUN), ("a", RUN), ("b", RUN)), path)
    for _ in range(2):
        merged = jobs.merge_into_ledger(records(("a", later), ("c", later)), path)
        got = {r.row_id: (r.copies, r.detected_at) for r in merged.collect()}
        assert got == {"a": (2, RUN), "b": (1, RUN), "c": (1, later)}


def test_gold_reads_missing_silver_as_empty(spark, scratch_dir):
    counts = {r.table_name: r.row_count for r in
              jobs.gold_load(spark, os.path.join(scratch_dir, "none"),
                             os.path.join(scratch_dir, "gold"), RUN).collect()}
    assert counts["kpi_summary"] == 1 and counts["affiliate_monthly_summary"] == 0


def test_feed_export_partitions_add_up(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    parts = jobs.feed_export(spark, sf0001, out).collect()
    ws = Workspace(spark, sf0001)
    assert sum(r.row_count for r in parts) == ws.silver_rebate.count()
    assert any(r.tran_month is None for r in parts) == \
        (ws.silver_rebate.where(F.col("tran_month").isNull()).count() > 0)
    csv = spark.read.option("header", True).csv(csv_path(out, "silver_rebate_by_month"))
    assert csv.count() == ws.silver_rebate.count()


def test_marts_build_and_data_tests(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "marts")
    counts = {r.table_name: r.row_count for r in jobs.marts_build(spark, sf0001, out).collect()}
    assert set(counts) == {"partner_dimension", "payout_fact", "affiliate_summary_mart"}
    report = spark.read.parquet(parquet_path(out, "data_tests"))
    assert report.count() == 27
    assert report.groupBy("test_type").count().collect()


def test_merging_the_same_run_twice_changes_nothing(spark, sf0001):
    ws = Workspace(spark, sf0001, RUN)
    later = Workspace(spark, sf0001, RUN + dt.timedelta(hours=1))
    once = ledger.merge_ledgers(ws.gold_ledger, later.gold_ledger)
    twice = ledger.merge_ledgers(once, later.gold_ledger)
    _same(once, twice)
    assert once.where(F.col("detected_at") != F.lit(RUN).cast("timestamp")).count() == 0
    copies = ws.gold_ledger.groupBy("row_id", "source", "error_type", "field").count()
    _same(once.select("row_id", "source", "error_type", "field", F.col("copies").alias("count")),
          copies)


def test_stored_tables_are_packed_tightly(spark, scratch_dir):
    write_dual(spark.range(3), scratch_dir, "t")
    parts = [f for f in os.listdir(parquet_path(scratch_dir, "t")) if f.startswith("part-")]
    assert parts and all(".zstd." in f for f in parts)


def test_intermediate_tables_are_packed_tightly(spark):
    parts = materialize(spark.range(3), "t").inputFiles()
    assert parts and all(".zstd." in f for f in parts)
