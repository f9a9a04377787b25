"""Approximate variants stay within their stated error bounds of the exact results."""

from __future__ import annotations

import bisect

import pytest

from pyspark.sql import functions as F

from rebatewise.operators import approx, delivery, monitoring
from rebatewise.plans.workspace import Workspace


def test_approx_distinct_within_bounds(spark, sf001):
    ws = Workspace(spark, sf001)
    exact = {(r.partner_id, r.rebate_month): r.distinct_affiliate_count
             for r in ws.feed_health.collect()}
    rows = approx.approx_distinct_shops(ws.rebate_g).collect()
    assert len(rows) == len(exact)
    errs = [abs(r.approx_distinct_affiliates - exact[(r.partner_id, r.rebate_month)])
            / max(exact[(r.partner_id, r.rebate_month)], 1) for r in rows]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


def test_approx_outliers_differ_only_near_fences(spark, sf001):
    ws = Workspace(spark, sf001)
    exact = {(r.affiliate_id, r.rebate_month) for r in ws.outliers.collect()}
    approx_rows = {(r.affiliate_id, r.rebate_month)
                   for r in approx.approx_volume_outliers(ws.summary).collect()}
    totals = {}
    for r in ws.summary.select("rebate_month", "affiliate_id", "total_rebate_amount").collect():
        totals.setdefault(r.rebate_month, []).append((float(r.total_rebate_amount), r.affiliate_id))
    for month in {m for _, m in exact ^ approx_rows}:
        vals = sorted(v for v, _ in totals[month])
        n = len(vals)
        slack = max(1, int(0.01 * n))

        def value_at(rank):
            return vals[min(max(rank, 0), n - 1)]
        lo_q1, hi_q1 = value_at(int(0.25 * (n - 1)) - slack), value_at(int(0.25 * (n - 1)) + slack + 1)
        lo_q3, hi_q3 = value_at(int(0.75 * (n - 1)) - slack), value_at(int(0.75 * (n - 1)) + slack + 1)
        low_fences = sorted([lo_q1 - 1.5 * (hi_q3 - lo_q1), hi_q1 - 1.5 * (lo_q3 - hi_q1)])
        high_fences = sorted([lo_q3 + 1.5 * (lo_q3 - hi_q1), hi_q3 + 1.5 * (hi_q3 - lo_q1)])
        for key in (exact ^ approx_rows):
            if key[1] != month:
                continue
            v = next(t for t, a in totals[month] if a == key[0])
            assert low_fences[0] <= v <= low_fences[1] or high_fences[0] <= v <= high_fences[1]


def test_arrival_lag_quantile_ranks(spark, sf001):
    ws = Workspace(spark, sf001)
    lags = {}
    for r in delivery.file_lag_days(ws.batches).select("partner_id", "lag_days").collect():
        lags.setdefault(r.partner_id, []).append(r.lag_days)
    for r in delivery.arrival_lag_quantiles(ws.batches).collect():
        vals = sorted(lags[r.partner_id])
        n = len(vals)
        assert r.files == n
        for q, got in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days), (0.99, r.p99_lag_days)):
            rank = bisect.bisect_left(vals, got)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1


def test_exact_quartiles_match_numpy_linear_interpolation(spark, sf0001):
    import numpy as np
    ws = Workspace(spark, sf0001)
    q = {r.rebate_month: (r.q1, r.q3) for r in monitoring.month_quartiles(ws.summary).collect()}
    groups = {}
    for r in ws.summary.select("rebate_month", F.col("total_rebate_amount").cast("double")
                               .alias("t")).collect():
        groups.setdefault(r.rebate_month, []).append(r.t)
    for month, vals in groups.items():
        if len(vals) < 4:
            assert month not in q
            continue
        want = np.percentile(vals, [25, 75])
        assert q[month][0] == pytest.approx(want[0])
        assert q[month][1] == pytest.approx(want[1])
