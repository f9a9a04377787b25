"""Silver cleaning and the exception ledger on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from rebatewise.operators import cleaning



def run_col():
    return F.lit(dt.datetime(2026, 5, 1, 12, 0, 0)).cast("timestamp")

REBATE = ("transaction_id string, affiliate_id string, partner_id string, "
          "transaction_date string, memo string, net_amount string, gross_sales string, "
          "batch_id bigint")
PARTNER = "partner_id string, partner_name string, partner_type string, ingest_seq bigint"


def partners(spark, rows=None):
    rows = rows if rows is not None else [("201", "Harbor", "National", 1)]
    return spark.createDataFrame(rows, PARTNER)


def test_identical_bad_lines_log_each_copy_and_collapse(spark):
    # made-up rebate lines: two identical copies, NULL shop and negative amount
    line = ("TXN-1", None, "201", "2024-01-05", "Core", "-5.00", "100.00", 1)
    raw = spark.createDataFrame([line, line], REBATE)
    ledger = cleaning.rebate_exceptions(raw, cleaning.silver_partner(partners(spark)), run_col())
    types = sorted(r.error_type for r in ledger.collect())
    assert types == ["negative_amount", "negative_amount", "null_affiliate_id",
                     "null_affiliate_id"]
    silver = cleaning.silver_rebate(raw, cleaning.silver_partner(partners(spark)), run_col()).collect()
    assert len(silver) == 1 and silver[0].bad_data_flag


def test_unknown_partner_rule_skipped_without_valid_ids(spark):
    raw = spark.createDataFrame([("TXN-1", "7", "999", "2024-01-05", "Core", "5.00", None, 1)],
                                REBATE)
    empty = cleaning.silver_partner(partners(spark, []))
    assert cleaning.rebate_exceptions(raw, empty, run_col()).count() == 0
    known = cleaning.silver_partner(partners(spark))
    assert [r.error_type for r in cleaning.rebate_exceptions(raw, known, run_col()).collect()] == \
        ["unrecognized_partner"]


def test_bad_date_logged_blank_date_not(spark):
    raw = spark.createDataFrame([
        ("TXN-1", "7", "201", "2024-02-30", "Core", "5.00", None, 1),
        ("TXN-2", "7", "201", "  ", "Core", "5.00", None, 1),
    ], REBATE)
    recs = cleaning.rebate_exceptions(raw, cleaning.silver_partner(partners(spark)), run_col()).collect()
    assert [(r.error_type, r.field) for r in recs] == [("bad_date", "tran_date")]


def test_repeats_collapse_to_smallest_batch_and_dates_compare_parsed(spark):
    raw = spark.createDataFrame([
        ("TXN-1", "7", "201", "2024-01-05", "Core", "5.00", None, 9),
        ("TXN-1", "7", "201", "01/05/2024", "Core", "$5.0", None, 4),
        ("TXN-1", "7.0", " 201 ", "2024-01-05", "Core ", "5", None, 6),
    ], REBATE)
    rows = cleaning.silver_rebate(raw, cleaning.silver_partner(partners(spark)), run_col()).collect()
    assert len(rows) == 1 and rows[0].batch_id == 4 and rows[0].tran_month == "2024-01"


def test_keep_first_treats_null_ids_as_one_group(spark):
    raw = spark.createDataFrame([
        ("203", "Kestrel", "Specialty", 3), ("203", "Kestrel Inc", "Specialty", 37),
        ("", "Unassigned", "Regional", 40), (None, "Legacy", None, 41), ("223.0", "Larch", "x", 23),
    ], PARTNER)
    rows = {r.ingest_seq: r for r in cleaning.silver_partner(raw).collect()}
    assert sorted(rows) == [3, 23, 40]
    assert rows[40].partner_id is None and rows[40].bad_data_flag
    assert rows[23].partner_id == "223"


def test_affiliate_unified_parent_and_normalised_name(spark):
    raw = spark.createDataFrame([
        (" 100.0", "  ACME Body\t", "5001.0", "tx ", "3.0", 1),
        ("101", None, None, "TX", "2", 2),
    ], "affiliate_id string, affiliate_name string, parent_id string, state string, "
       "program_tier_id_tier string, ingest_seq bigint")
    rows = {r.affiliate_id: r for r in cleaning.silver_affiliate(raw).collect()}
    assert rows["100"].unified_parent_id == "5001" and rows["100"].normalized_name == "acme body"
    assert rows["101"].unified_parent_id == "101" and rows["101"].normalized_name is None
    assert rows["100"].program_tier == "3.0" and rows["100"].state == "tx"


def test_master_fingerprint_falls_back_to_all_texts(spark):
    raw = spark.createDataFrame([(None, "Legacy", None, 41), ("", "Unassigned", "Regional", 40)],
                                PARTNER)
    recs = cleaning.partner_exceptions(raw, run_col()).collect()
    import hashlib
    want = {"partner_" + hashlib.sha256(t.encode()).hexdigest()[:16]
            for t in ("Legacy", "Unassigned|Regional")}
    assert {r.row_id for r in recs} == want


def test_partner_texts_stay_blank_and_ids_hash_as_delivered(spark):
    raw = spark.createDataFrame([(".0", " ", None, 1)], "partner_id string, partner_name string, "
                                "partner_type string, ingest_seq bigint")
    row = cleaning.partner_lines(raw).first()
    assert (row.partner_id, row.partner_name, row.partner_type) == (None, "", None)
    assert row.row_id == "partner_" + hashlib.sha256(b".0").hexdigest()[:16]
    shops = spark.createDataFrame([(".0", "Shop", 1)], "affiliate_id string, affiliate_name string, "
                                  "ingest_seq bigint")
    assert cleaning.affiliate_lines(shops).first().row_id == \
        "affiliate_" + hashlib.sha256(b".0|Shop").hexdigest()[:16]
