"""Feed readers: header CSV read as text, NULL tokens, header normalisation, typed reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rebatewise.operators import cleaning
from rebatewise.operators.headers import header_report
from rebatewise.plans import jobs
from rebatewise.sources.feeds import CatalogFeeds, CsvFeeds, MissingInputError, feeds_of
from rebatewise.sources.sinks import parquet_path, read_or_empty


def test_csv_feed_keeps_text_and_maps_null_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partner_feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Partner-ID,PartnerName,partner_type,ingest_seq\n")
        f.write("201.0,Harbor Coatings,National,1\n")
        f.write("NA,Legacy,NULL,2\n")
        f.write(" 0203 ,Kestrel,Specialty,3\n")
    df = CsvFeeds(spark, scratch_dir, null_tokens=("NA", "NULL")).read("partner_feed")
    assert all(isinstance(f.dataType, StringType) for f in df.schema.fields if f.name != "ingest_seq")
    assert CsvFeeds(spark, scratch_dir).read("partner_feed").collect()[1]["Partner-ID"] == "NA"
    rows = df.collect()
    assert rows[0]["Partner-ID"] == "201.0"
    assert rows[1]["Partner-ID"] is None and rows[1]["partner_type"] is None
    silver = {r.ingest_seq: r for r in cleaning.silver_partner(df).collect()}
    assert silver[1].partner_id == "201" and silver[3].partner_id == "0203"
    assert silver[2].partner_id is None and silver[2].bad_data_flag


def test_header_report_flags_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Net Amount` int, `net-amount` int, `TranDate` int")
    rows = {r.raw_name: r for r in header_report(spark, {"t": df}).collect()}
    assert rows["Net Amount"].normalized_name == "net_amount" and rows["Net Amount"].collides
    assert rows["TranDate"].normalized_name == "tran_date" and not rows["TranDate"].collides


def test_missing_written_table_reads_as_empty_typed_table(spark, scratch_dir):
    schema = StructType([StructField("a", StringType()), StructField("n", LongType())])
    df = read_or_empty(spark, os.path.join(scratch_dir, "absent.parquet"), schema)
    assert df.count() == 0 and df.schema == schema


def test_lines_that_dont_fit_their_header_are_listed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "partner_feed.csv")
    os.makedirs(folder)
    for name, lines in (("b", "3,C\n"), ("a", '1,"A, ""first""\nline"\n2\n2,B,more\n')):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write("Partner ID,PartnerName\n" + lines)
    feeds = CsvFeeds(spark, scratch_dir)
    bad = {(r.feed, r.line, r.values_read) for r in feeds.malformed(["partner_feed"]).collect()}
    assert bad == {("partner_feed", "2", 1), ("partner_feed", "2,B,more", 2)}
    # Without an order of its own, the extract's lines count in the order of files and lines.
    rows = feeds.read("partner_feed").orderBy("ingest_seq").collect()
    assert [(r[0], r[1]) for r in rows] == [("1", 'A, "first"\nline'), ("2", None), ("2", "B"), ("3", "C")]
    kept = {r.partner_id: r.partner_name for r in cleaning.silver_partner(feeds.read("partner_feed")).collect()}
    assert kept == {"1": 'A, "first"\nline', "2": None, "3": "C"}


def test_marts_are_equal_from_a_folder_and_from_named_tables(spark, sf0001, scratch_dir):
    names = {}
    for feed in jobs.SILVER_INPUTS:
        spark.read.parquet(os.path.join(sf0001, f"{feed}.parquet")).createOrReplaceTempView(f"raw_{feed}")
        names[feed] = f"raw_{feed}"
    tables = CatalogFeeds(spark, names)
    with pytest.raises(MissingInputError):
        CatalogFeeds(spark, {"rebate_feed": "no_such_table"}).require(["rebate_feed"])
    for source, out in ((sf0001, "folder"), (tables, "named")):
        jobs.marts_build(spark, source, os.path.join(scratch_dir, out))
    for mart in ("partner_dimension", "payout_fact", "affiliate_summary_mart"):
        a, b = (spark.read.parquet(parquet_path(os.path.join(scratch_dir, out), mart)) for out in ("folder", "named"))
        assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_feeds_are_read_in_small_parts_unless_set_otherwise(spark, scratch_dir):
    setting = "spark.sql.files.maxPartitionBytes"
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(setting, "1m")
    read = {s: s.conf.get(setting) for s in (plain, own) if feeds_of(s, scratch_dir)}
    assert read == {plain: "32m", own: "1m"}
