"""Hand-worked cases for purchases claimed twice and for the replay of decline alerts."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from rebatewise.operators.backtest import decline_alert_backtest
from rebatewise.operators.purchases import double_claimed_purchases


def test_claims_pair_within_seven_days_wherever_they_fall(spark):
    rows = [(shop, t, "201", date(2025, 1, 1) + timedelta(first + d), Decimal(5), Decimal(90))
            for first in range(9) for shop in [f"s{first}"]
            for t, d in (("A", 7), ("B", 0), ("C", 14), ("D", 30), ("B", 0))]
    rows += [(None, "A", "201", date(2025, 1, 1), Decimal(5), Decimal(90)),
             ("s0", "E", "201", date(2025, 1, 1), Decimal(0), Decimal(90)), ("s0", "F", None, None, Decimal(5), Decimal(90))]
    lines = spark.createDataFrame(rows, "affiliate_id string, transaction_id string, partner_id string, "
                                        "tran_date date, net_amount decimal(28,8), gross_sales decimal(28,8)")
    got = sorted((r.affiliate_id, r.transaction_id, r.other_transaction_id, r.days_apart, r.same_partner)
                 for r in double_claimed_purchases(lines).collect())
    assert got == [(f"s{k}", "A", other, 7, True) for k in range(9) for other in "BC"]


def test_alerts_are_judged_by_the_next_month_present(spark):
    rows = [(1, "2025-01", 100), (1, "2025-02", 29),                       # alerted, then quiet
            (2, "2025-01", 100), (2, "2025-02", 30), (2, "2025-04", 10),   # exactly 30 %: no alert
            (3, "2025-01", 100), (3, "2025-02", 90)]                       # quiet without an alert
    summary = spark.createDataFrame([(a, m, Decimal(x)) for a, m, x in rows],
                                    "affiliate_id long, rebate_month string, total_rebate_amount decimal(38,8)")
    got = sorted(tuple(r) for r in decline_alert_backtest(summary).collect())
    assert got == [("2025-01", "2025-02", 0, 0, 0, 0), ("2025-02", "2025-04", 3, 1, 1, 1)]
