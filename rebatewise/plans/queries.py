"""Named queries over an input folder: one function per published product.

Each function takes a SparkSession and the folder holding the feed tables
(`partner_feed`, `affiliate_feed`, `rebate_feed`, `feed_batches` as Parquet)
and returns a DataFrame. Jobs write layers, the three marts and the outlier findings
are stored before they are returned, and the gold queries store what they share (see
`Workspace`). The rest are lazy plans.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rebatewise.operators import (activity, approx, backtest, cleaning, delivery, headers,
                                  ledger, monitoring, payout_audit, profile, purchases, quality,
                                  reports)
from rebatewise.plans import jobs
from rebatewise.plans.workspace import Workspace
from rebatewise.session import dataset_tag, materialize, work_path
from rebatewise.sources.sinks import write_ledger_stage, write_table


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace(spark, data_dir)


# -- silver ------------------------------------------------------------------
def silver_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).silver_partner


def silver_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).silver_affiliate


def silver_rebate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).silver_rebate


def silver_exception_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).silver_ledger


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return headers.header_report(spark, {"partner_feed": ws.partner_raw,
                                         "affiliate_feed": ws.affiliate_raw,
                                         "rebate_feed": ws.rebate_raw})


def rebate_row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _ws(spark, data_dir).rebate_raw
    return raw.select("transaction_id", "affiliate_id", "partner_id", "memo", "net_amount",
                      "batch_id", cleaning.rebate_row_id(raw).alias("row_id"))


def matched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return activity.matched_activity(ws.silver_affiliate, ws.silver_rebate)


def never_active_affiliates(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return activity.never_active_affiliates(ws.silver_affiliate, ws.silver_rebate)


def master_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return quality.master_duplicate_report(ws.partner_raw, ws.affiliate_raw)


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unreadable_value_counts(_ws(spark, data_dir).rebate_raw)


def shop_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shop_name_collisions(_ws(spark, data_dir).silver_affiliate)


# -- gold --------------------------------------------------------------------
def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).latest_plan


def affiliate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).summary


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier shop-months, each with a record in the exception ledger. A rerun replaces these."""
    ws = _ws(spark, data_dir)
    outliers = materialize(ws.outliers, "volume_outliers")
    write_ledger_stage(monitoring.outlier_findings(outliers, ws.run_col),
                       _job_dir(spark, data_dir, "outliers"), "gold")
    return outliers


def outlier_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir).stored_silver()
    return monitoring.outlier_row_flags(ws.rebate_g, ws.outliers)


def missing_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).missing_activity


def silent_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    # The month alone is needed here, not the counts that other detectors share.
    ws.latest = monitoring.resolved_latest(ws.latest_plan)
    return ws.silent_records


def decline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).declines


def partner_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).feed_health


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).kpis


def rebate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the reconciliation and reports lines of unknown tiers on the way."""
    return jobs.reporting_unknown_tiers(_ws(spark, data_dir).reconciliation_full,
                                        lambda rows: materialize(rows, "reconciliation"))


def gold_exception_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).stored().gold_ledger


def gold_rebate_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).rebate_conformed.drop("batch_id")


def exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exception_counts(_ws(spark, data_dir).stored().gold_ledger)


def shop_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.shop_activity_span(_ws(spark, data_dir).summary)


def parent_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.parent_monthly_rollup(_ws(spark, data_dir).summary)


def reconciliation_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.reconciliation_by_partner(_ws(spark, data_dir).reconciliation)


def partner_share_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.partner_share_by_shop(_ws(spark, data_dir).rebate_g)


def tier_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.tier_rate_drift(_ws(spark, data_dir).reconciliation_full)


def monthly_shop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_shop_activity(_ws(spark, data_dir).summary)


def top_shops_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_shops_per_month(_ws(spark, data_dir).summary)


# -- delivery ----------------------------------------------------------------
def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return delivery.resent_file_detection(ws.rebate_lines, ws.batches)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return delivery.late_line_report(ws.rebate_lines, ws.batches)


def duplicate_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return delivery.duplicate_line_counts(ws.rebate_lines, ws.batches)


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.file_arrival_lag(_ws(spark, data_dir).batches)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.arrival_lag_quantiles(_ws(spark, data_dir).batches)


def streaming_on_time_lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the on-time report: the result the stream converges to."""
    ws = _ws(spark, data_dir)
    return delivery.on_time_lines(delivery.first_arrivals(ws.rebate_lines, ws.batches))


# -- approximate -------------------------------------------------------------
def approx_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_volume_outliers(_ws(spark, data_dir).summary)


def approx_distinct_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_shops(_ws(spark, data_dir).rebate_g)


# -- marts -------------------------------------------------------------------
def _stored_mart(spark: SparkSession, data_dir: str, mart: DataFrame, name: str) -> DataFrame:
    """The mart as it now stands in the folder of `marts_build`."""
    return write_table(mart, _job_dir(spark, data_dir, "marts"), name)


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).staged


def affiliate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).affiliate_dim


def partner_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, _ws(spark, data_dir).partner_dim, "partner_dimension")


def classified_rebates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ws(spark, data_dir).classified


def payout_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, _ws(spark, data_dir).payouts, "payout_fact")


def affiliate_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, _ws(spark, data_dir).mart_summary, "affiliate_summary_mart")


def total_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_payouts(_ws(spark, data_dir).payouts)


def active_silent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_silent_counts(_ws(spark, data_dir).mart_summary)


def exception_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exception_rate(_ws(spark, data_dir).mart_summary)


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return reports.dashboard_headlines(ws.payouts, ws.mart_summary)


def monthly_payout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_payout_trend(_ws(spark, data_dir).payouts)


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return reports.top_partners(ws.payouts, ws.partner_dim)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tier_distribution(_ws(spark, data_dir).mart_summary)


def silent_shop_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_shop_ledger(_ws(spark, data_dir).mart_summary)


def silent_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_by_state(reports.silent_shop_ledger(_ws(spark, data_dir).mart_summary))


def silent_flags_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_flags_by_tier(
        reports.silent_shop_ledger(_ws(spark, data_dir).mart_summary))


# -- ledger maintenance ------------------------------------------------------
def exception_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger of one gold run, updated in place with a second run's records."""
    first = _ws(spark, data_dir)
    second = Workspace(spark, data_dir, run_ts=first.run_ts + dt.timedelta(hours=1))
    path = work_path(spark, "ledgers", f"{dataset_tag(data_dir)}-{uuid.uuid4().hex[:12]}")
    # Both runs start from the same lines; only their run times differ.
    second.rebate_lines = first.stored().rebate_lines
    second.silver_rebate = first.stored_silver().silver_rebate
    second.shop_months = first.shop_months
    jobs.merge_into_ledger(first.gold_ledger, path)
    return jobs.merge_into_ledger(second.gold_ledger, path)


def ledger_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_aging(spark.read.parquet(f"{data_dir}/ledger_snapshots.parquet"))


def shop_partner_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return activity.shop_partner_switches(ws.silver_rebate, ws.silver_partner)


def purchase_rebates(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_rebates(_ws(spark, data_dir).classified)


def double_claimed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.double_claimed_purchases(_ws(spark, data_dir).silver_rebate)


def payout_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return payout_audit.payout_audit_trail(ws.staged_by_file, ws.batches)


def decline_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.decline_alert_backtest(_ws(spark, data_dir).summary)


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return delivery.feed_delivery_calendar(ws.silver_partner, ws.batches, ws.rebate_raw)


def partner_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return delivery.partner_month_restatements(ws.rebate_lines, ws.batches)


def feed_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _ws(spark, data_dir)
    return profile.feed_value_profile({"partner_feed": ws.partner_raw, "affiliate_feed": ws.affiliate_raw,
                                       "rebate_feed": ws.rebate_raw})


# -- jobs that write -----------------------------------------------------------
def _job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of a job for this input, under the session's shared folder."""
    return work_path(spark, "jobs", dataset_tag(data_dir), job)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.silver_load(spark, data_dir, _job_dir(spark, data_dir, "silver"))


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the silver job, then the gold job on what it wrote, with one run time."""
    ws = _ws(spark, data_dir)
    silver_dir = _job_dir(spark, data_dir, "silver")
    jobs.silver_load(spark, data_dir, silver_dir, ws.run_ts)
    return jobs.gold_load(spark, silver_dir, _job_dir(spark, data_dir, "gold"), ws.run_ts)


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.marts_build(spark, data_dir, _job_dir(spark, data_dir, "marts"))


def feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_export(spark, data_dir, _job_dir(spark, data_dir, "export"))


def flagged_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine_flagged_lines(spark, data_dir, _job_dir(spark, data_dir, "quarantine"))
