"""Hand-worked cases for partner switches and the age of open ledger records."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from rebatewise.operators.activity import shop_partner_switches
from rebatewise.operators.ledger import ledger_aging
from rebatewise.plans import queries


def test_open_records_age_from_their_reopening(spark):
    merges = [datetime(2025, m, 1) for m in range(1, 6)]
    rows = [("r", "bad_date", merges[i], s) for i, s in enumerate(["open", "closed", "open", None, "open"])]
    rows += [("s", "bad_date", merges[4], "open")] * 2 + [("t", "silent_shop", merges[4], "closed")]
    table = spark.createDataFrame([(a, "rebate", e, "f", m, s) for a, e, m, s in rows],
                                  "row_id string, source string, error_type string, field string, "
                                  "merged_at timestamp, status string")
    assert [tuple(r) for r in ledger_aging(table).collect()] == [("bad_date", 2, 30.5, 61.0, 3)]


def test_switches_skip_months_without_lines(spark):
    rows = [("1", p, m, Decimal(a)) for p, m, a in [
        ("201", "2025-01", 5), ("201", "2025-02", 9), ("205", "2025-02", 8), ("205", "2025-04", 3),
        ("201", "2025-05", 4), ("205", "2025-05", 4)]] + [("x", "201", "2025-01", None)]
    lines = spark.createDataFrame(rows, "affiliate_id string, partner_id string, tran_month string, "
                                        "net_amount decimal(28,8)")
    names = spark.createDataFrame([("201", "North")], "partner_id string, partner_name string")
    got = sorted(tuple(r) for r in shop_partner_switches(lines, names).collect())
    assert got == [(1, "2025-04", "2025-02", 201, "North", 205, "Unknown"),
                   (1, "2025-05", "2025-04", 205, "Unknown", 201, "North")]


def test_both_run_on_the_tables(spark, sf0001):
    assert queries.ledger_aging(spark, sf0001).count() > 0
    assert queries.shop_partner_switches(spark, sf0001).count() > 0
