"""Mart classification, deduplication, silent-shop rules and contract checks."""

from __future__ import annotations

from decimal import Decimal

import pytest

from rebatewise.operators import marts

STAGED = ("transaction_id string, affiliate_id string, partner_id string, "
          "transaction_date date, memo string, net_amount decimal(18,2)")
DIM = ("affiliate_id string, affiliate_name string, parent_id string, state string, "
       "program_tier string, ingest_seq bigint")
PDIM = "partner_id string, partner_name string, partner_type string, ingest_seq bigint"


def _staged(spark, rows):
    return spark.createDataFrame(
        [(t, a, p, d, m, None if x is None else Decimal(str(x))) for t, a, p, d, m, x in rows],
        STAGED)


def test_zero_amount_wins_over_null_memo(spark):
    import datetime as dt
    d = dt.date(2024, 1, 5)
    c = marts.classified_rebates(_staged(spark, [("T1", "1", "201", d, None, 0),
                                                ("T2", "1", "201", d, "m", "0.00")])).collect()
    assert {r.exception_type for r in c} == {"zero_amount"}
    assert all(r.is_exception for r in c)


def test_latest_date_wins_then_smallest_shop(spark):
    import datetime as dt
    rows = [("T1", "9", "201", dt.date(2024, 1, 5), "m", 5),
            ("T1", "8", "201", dt.date(2024, 1, 6), "m", 5),
            ("T1", "7", "201", dt.date(2024, 1, 6), "m", 5),
            ("T1", None, "201", dt.date(2024, 1, 6), "m", 5),
            ("T2", "1", "201", None, "m", 5), ("T2", "2", "201", dt.date(2023, 1, 1), "m", 5)]
    got = {r.transaction_id: (r.affiliate_id, r.transaction_date)
           for r in marts.classified_rebates(_staged(spark, rows)).collect()}
    assert got == {"T1": ("7", dt.date(2024, 1, 6)), "T2": ("2", dt.date(2023, 1, 1))}


@pytest.mark.parametrize("amounts,memos,coded,strict", [
    ([5, -1], ["m", "m"], True, False),
    ([0, 0], ["m", "m"], True, True),
    ([5, 5], [None, None], False, False),
    ([], [], False, False),
])
def test_silent_rules(spark, amounts, memos, coded, strict):
    import datetime as dt
    rows = [(f"T{i}", "1", "201", dt.date(2024, 1, 1), m, a)
            for i, (a, m) in enumerate(zip(amounts, memos))]
    classified = marts.classified_rebates(_staged(spark, rows))
    dim = spark.createDataFrame([("1", "A", None, "TX", "1", 1)], DIM)
    pdim = spark.createDataFrame([("201", "P", "National", 1)], PDIM)
    row = marts.affiliate_summary_mart(dim, classified, pdim).collect()[0]
    assert (row.is_silent_shop, row.is_silent_shop_strict) == (coded, strict)
    assert row.total_transactions == len(amounts)


def test_summary_counts_repeat_with_duplicate_dimension_lines(spark):
    import datetime as dt
    rows = [("T1", "1", "201", dt.date(2024, 1, 1), "m", 5),
            ("T2", "1", "201", dt.date(2024, 1, 1), "m", 0)]
    classified = marts.classified_rebates(_staged(spark, rows))
    dim = spark.createDataFrame([("1", "A", None, "TX", "1", 1), ("1", "A", None, "TX", "1", 2)], DIM)
    pdim = spark.createDataFrame([("201", "P", "National", 1), ("201", "Q", "National", 2)], PDIM)
    row = marts.affiliate_summary_mart(dim, classified, pdim).collect()[0]
    # 2 dimension lines x 2 rebate lines x 2 partner lines
    assert (row.total_transactions, row.clean_transactions, row.zero_amount_count) == (8, 4, 4)
    assert row.total_rebate_amount == Decimal("20.00") and row.partner_name == "Q"
