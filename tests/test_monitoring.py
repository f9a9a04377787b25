"""Gold detectors on hand-built monthly data, with the published known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebatewise.operators import monitoring

SUMMARY = ("affiliate_id bigint, rebate_month string, total_rebate_amount decimal(38,8), "
           "affiliate_name string")
REBATE_G = ("transaction_id string, affiliate_id bigint, partner_id bigint, "
            "rebate_month string, net_amount decimal(28,8), gross_sales decimal(28,8), "
            "bad_data_flag boolean, batch_id bigint")


def _summary(spark, rows):
    return spark.createDataFrame([(a, m, Decimal(str(t)), "S") for a, m, t in rows], SUMMARY)


def _latest(spark, month):
    return spark.createDataFrame([(month,)], "latest_month string")


def test_outlier_example(spark):
    s = _summary(spark, [(1, "2024-01", 10), (2, "2024-01", 20), (3, "2024-01", 30),
                         (4, "2024-01", 1000), (5, "2024-02", 10), (6, "2024-02", 20),
                         (7, "2024-02", 5000)])
    rows = monitoring.volume_outliers(s).collect()
    assert [(r.affiliate_id, r.q1, r.q3) for r in rows] == [(4, 17.5, 272.5)]


@pytest.mark.parametrize("latest,alert", [("30", False), ("29.99", True), (None, False)])
def test_decline_threshold_is_exact(spark, latest, alert):
    rows = [(1, "2024-01", 100), (1, "2024-02", 100)]
    if latest is not None:
        rows.append((1, "2024-03", latest))
    else:
        rows.append((2, "2024-03", 1))
    got = monitoring.decline_flags(_summary(spark, rows), _latest(spark, "2024-03")).collect()
    assert (len(got) == 1) == alert


def test_decline_known_answer(spark):
    s = _summary(spark, [(1, "2026-03", "815.6541784238094"), (1, "2026-04", "213.48")])
    row = monitoring.decline_flags(s, _latest(spark, "2026-04")).collect()[0]
    # The history is stored with 8 decimal places, so the last digits differ.
    assert row.decline_pct == pytest.approx(73.82714321251513, rel=1e-9)
    assert row.status == "Decline Alert"


def _rebate(spark, rows):
    return spark.createDataFrame(
        [(f"T{i}", a, p, m, None if amt is None else Decimal(str(amt)),
          None if g is None else Decimal(str(g)), False, 1)
         for i, (a, p, m, amt, g) in enumerate(rows)], REBATE_G)


PARTNERS = "partner_id bigint, partner_name string, ingest_seq bigint"


@pytest.mark.parametrize("counts,complete", [([10, 10, 8], True), ([10, 10, 7], False)])
def test_partial_feed_threshold(spark, counts, complete):
    rows = []
    for i, n in enumerate(counts):
        rows += [(1, 201, f"2024-0{i + 1}", 1, None)] * n
    health = monitoring.partner_feed_health(_rebate(spark, rows),
                                            spark.createDataFrame([], PARTNERS))
    last = {r.rebate_month: r for r in health.collect()}[f"2024-0{len(counts)}"]
    assert last.is_complete_feed is complete
    assert last.feed_health_status == ("Complete" if complete else "Possible Partial Feed.")
    assert last.partner_name == "Unknown"


def test_single_month_feed_is_complete_with_null_mean(spark):
    health = monitoring.partner_feed_health(_rebate(spark, [(1, 201, "2024-01", 1, None)]),
                                            spark.createDataFrame([], PARTNERS)).collect()
    assert health[0].is_complete_feed and health[0].partner_hist_avg_transactions is None


AFFILIATES = ("affiliate_id bigint, affiliate_name string, parent_id bigint, "
              "unified_parent_id bigint, state string, program_tier string, ingest_seq bigint")


def test_kpi_one_row_on_empty_input(spark):
    empty_r = spark.createDataFrame([], REBATE_G)
    empty_a = spark.createDataFrame([], AFFILIATES)
    latest = monitoring.latest_month(empty_r)
    summary = monitoring.affiliate_monthly_summary(empty_r, empty_a)
    declines = monitoring.decline_flags(summary, latest)
    row = monitoring.kpi_summary(empty_a, monitoring.shop_month_counts(empty_r), declines, latest,
                                 F.lit(dt.datetime(2026, 1, 1)).cast("timestamp")).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.total_affiliates, r.active_latest_month, r.inactive_latest_month,
            r.decline_alert_count, r.total_latest_month_rebates, r.latest_rebate_month) == \
        (0, 0, 0, 0, Decimal(0), None)


def test_reconciliation_rates(spark):
    aff = spark.createDataFrame([(1, "A", None, 1, None, "3", 1), (2, "B", None, 2, None, "8", 2),
                                 (3, "C", None, 3, None, None, 3)], AFFILIATES)
    reb = _rebate(spark, [(1, 201, "2024-01", 9, 100), (2, 201, "2024-01", 9, 100),
                          (3, 201, "2024-01", 9, 100), (4, 201, "2024-01", None, 100)])
    recon = monitoring.rebate_reconciliation(reb, aff)
    got = {r.affiliate_id: (r.expected_amount, r.gap_amount)
           for r in monitoring.reconciliation_output(recon).collect()}
    assert got[1] == (Decimal("10"), Decimal("1"))
    assert got[2][0] == Decimal("5") and got[3][0] == Decimal("5")
    assert got[4] == (Decimal("5"), None)
    assert recon.agg(monitoring.unknown_tier_count()).collect()[0][0] == 3


def test_missing_activity_gap_and_never_active(spark):
    aff = spark.createDataFrame([(1, "A", None, 1, None, "1", 1), (2, None, None, 2, None, "1", 2),
                                 (None, "N", None, None, None, "1", 3),
                                 (4, "D", None, 4, None, "1", 4)], AFFILIATES)
    s = _summary(spark, [(1, "2026-02", 5), (4, "2026-04", 5)])
    rows = {r.affiliate_id: r for r in monitoring.missing_recent_activity(
        aff, s, _latest(spark, "2026-04")).collect()}
    assert sorted(rows, key=lambda k: (k is None, k)) == [1, 2, None]
    assert (rows[1].months_since_last_activity, rows[1].activity_status) == (2, "Dormant")
    assert (rows[2].activity_status, rows[2].affiliate_name) == ("Never Active", "Unknown")


def test_month_of_only_null_amounts(spark):
    reb = _rebate(spark, [(1, 201, "2024-01", None, None), (1, 202, "2024-01", None, None)])
    row = monitoring.affiliate_monthly_summary(reb, spark.createDataFrame([], AFFILIATES)).collect()[0]
    assert (row.transaction_count, row.total_rebate_amount, row.avg_rebate_amount,
            row.distinct_partner_count, row.affiliate_name, row.unified_parent_id) == \
        (2, Decimal(0), None, 2, "Unknown", 1)


def test_quartiles_are_exact_for_any_number_of_shops(spark):
    totals = {"2024-01": [10, 20, 30, 1000], "2024-02": [7] * 50, "2024-03": [1, 2, 3],
              "2024-04": [(i * 7919) % 5003 / 4 for i in range(5000)], "2024-05": [0] * 300 + [5, 9, 9]}
    rows = spark.createDataFrame([(m, float(v)) for m, vs in totals.items() for v in vs],
                                 "rebate_month string, total_rebate_amount double")
    got = {r.rebate_month: (r.q1, r.q3) for r in monitoring.month_quartiles(rows).collect()}
    assert got["2024-01"] == (17.5, 272.5) and "2024-03" not in got
    assert got == {m: tuple(np.quantile(v, [0.25, 0.75])) for m, v in totals.items() if len(v) > 3}
