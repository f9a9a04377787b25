"""Feeds that carry a rebate date beside the purchase date, and gold's column aliases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebatewise.operators import cleaning, monitoring
from rebatewise.operators.ledger import ledger_records


def run_time():
    return F.lit(dt.datetime(2026, 1, 31)).cast("timestamp")


COLUMNS = ("transaction_id string, affiliate_id string, partner_id string, transaction_date string, "
           "rebate_date string, memo string, net_amount string, gross_sales string, batch_id bigint")


def lines(spark, *dates: tuple[str | None, str | None]):
    rows = [("T", "7", "201", bought, granted, "Core", "5", None, 1) for bought, granted in dates]
    return cleaning.flag_rebate_lines(cleaning.rebate_lines(spark.createDataFrame(rows, COLUMNS), None))


def test_both_dates_are_read_checked_and_compared(spark):
    found = lines(spark, ("2024-01-31", "2024-02-03"), ("2024-01-31", "2/3/2024"), ("2024-01-31", "2024-02-04"),
                  ("2024-01-31", "soon"), ("never", "soon"), ("2024-01-31", " "))
    records = ledger_records(found, cleaning.REBATE_RULES, "rebate", run_time()).groupBy("error_type", "field").count()
    assert {tuple(r) for r in records.collect()} == {("bad_date", "rebate_date", 2), ("bad_date", "tran_date", 1)}
    silver = cleaning.collapse_repeats(found, run_time())
    got = {(str(r.rebate_date), r.rebate_month, r.tran_month, r.bad_data_flag) for r in silver.collect()}
    assert silver.count() == 5 and got == {
        ("2024-02-03", "2024-02", "2024-01", False), ("2024-02-04", "2024-02", "2024-01", False),
        ("None", None, "2024-01", True), ("None", None, None, True), ("None", None, "2024-01", False)}


@pytest.mark.parametrize("dates, month", [
    ([("2024-01-31", "2024-02-03"), ("2024-01-05", None)], {"2024-02", None}),
    ([("2024-01-31", None), ("2024-03-05", "soon")], {"2024-01", "2024-03"})])
def test_one_month_rule_for_the_whole_table(spark, dates, month):
    gold = monitoring.conform_rebate(cleaning.collapse_repeats(lines(spark, *dates), run_time()))
    assert {r.rebate_month for r in gold.collect()} == month


def test_feeds_without_a_rebate_date_keep_their_columns(spark):
    raw = spark.createDataFrame([("T", "7", "201", "2024-01-31", "Core", "5")],
                                "transaction_id string, affiliate_id string, partner_id string, "
                                "transaction_date string, memo string, net_amount string")
    silver = cleaning.silver_rebate(raw, None, run_time())
    assert "rebate_date" not in silver.columns and silver.first().rebate_month is None


@pytest.mark.parametrize("text, number", [("5001", 5001), ("2.5", None), ("-3", None), ("+3", None), ("x", None)])
def test_gold_ids_are_digits_only(spark, text, number):
    shops = spark.createDataFrame([(text, "Shop")], "id string, name string")
    assert monitoring.conform_affiliate(shops).first().affiliate_id == number


@pytest.mark.parametrize("id_name", monitoring.AFFILIATE_ID_ALIASES)
@pytest.mark.parametrize("name", monitoring.NAME_ALIASES)
@pytest.mark.parametrize("parent", monitoring.PARENT_ALIASES)
@pytest.mark.parametrize("tier", monitoring.TIER_ALIASES)
def test_every_shop_alias_is_read(spark, id_name, name, parent, tier):
    shops = spark.createDataFrame([("7", "Shop", "9", "3")],
                                  ", ".join(f"{c} string" for c in (id_name, name, parent, tier)))
    r = monitoring.conform_affiliate(shops).first()
    assert (r.affiliate_id, r.affiliate_name, r.parent_id, r.unified_parent_id, r.program_tier) == (7, "Shop", 9, 9, "3")


def test_absent_shop_and_partner_columns_have_defaults(spark):
    r = monitoring.conform_affiliate(spark.createDataFrame([("7",)], "affiliate_id string")).first()
    assert (r.affiliate_name, r.parent_id, r.unified_parent_id, r.program_tier) == ("Unknown", None, 7, None)
    r = monitoring.conform_partner(spark.createDataFrame([("201",)], "partner_id string")).first()
    assert (r.partner_id, r.partner_name) == (201, None)


@pytest.mark.parametrize("name", monitoring.PARTNER_NAME_ALIASES)
def test_every_partner_alias_is_read(spark, name):
    partners = spark.createDataFrame([("201", "Harbor")], f"partner_id string, {name} string")
    assert monitoring.conform_partner(partners).first().partner_name == "Harbor"


@pytest.mark.parametrize("amount", monitoring.AMOUNT_ALIASES)
@pytest.mark.parametrize("date", monitoring.DATE_ALIASES)
def test_every_rebate_alias_is_read(spark, amount, date):
    rows = spark.createDataFrame([("7", "201", dt.date(2024, 1, 5), "5.50")],
                                 f"affiliate_id string, partner_id string, {date} date, {amount} string")
    r = monitoring.conform_rebate(rows).first()
    assert (str(r.tran_date), float(r.net_amount), r.bad_data_flag) == ("2024-01-05", 5.5, False)
