"""Lazy wiring of the operators over one source of feeds.

`Workspace` builds each layer's DataFrame on first use and reuses it afterwards.
Little runs before a caller triggers an action: only the shop-month counts, from
which all detectors start, are stored when first used. Queries, jobs and tests all go
through it, so every product is defined once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.parse import month_of, to_long_id
from rebatewise.operators import cleaning, marts, monitoring
from rebatewise.session import materialize
from rebatewise.sources.feeds import Feeds, feeds_of

RUN_TS_CONF = "rebatewise.run.timestamp"


def run_timestamp(spark: SparkSession) -> dt.datetime:
    """The run time stamped on ledger records and KPI rows.

    Taken from the session setting `rebatewise.run.timestamp` (ISO text)
    when present, so a rerun can reproduce its records; else the current
    UTC time to the second.
    """
    text = spark.conf.get(RUN_TS_CONF, None)
    if text:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Workspace:
    """All layers derived from the feeds of a source, built lazily.

    `source` is the folder of Parquet feeds, or any other `Feeds`.
    """

    def __init__(self, spark: SparkSession, source: str | Feeds,
                 run_ts: dt.datetime | None = None) -> None:
        self.spark = spark
        self.feeds = feeds_of(spark, source)
        self.run_ts = run_ts or run_timestamp(spark)

    @property
    def run_col(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")

    # -- bronze -------------------------------------------------------------
    @cached_property
    def partner_raw(self) -> DataFrame:
        return self.feeds.read("partner_feed")

    @cached_property
    def affiliate_raw(self) -> DataFrame:
        return self.feeds.read("affiliate_feed")

    @cached_property
    def rebate_raw(self) -> DataFrame:
        return self.feeds.read("rebate_feed")

    @cached_property
    def batches(self) -> DataFrame:
        return self.feeds.read("feed_batches")

    # -- silver -------------------------------------------------------------
    @cached_property
    def silver_partner(self) -> DataFrame:
        return cleaning.silver_partner(self.partner_raw)

    @cached_property
    def silver_affiliate(self) -> DataFrame:
        return cleaning.silver_affiliate(self.affiliate_raw)

    @cached_property
    def rebate_lines(self) -> DataFrame:
        """Cleaned, flagged rebate lines, one per delivered line."""
        ids = cleaning.valid_partner_ids(self.silver_partner)
        return cleaning.flag_rebate_lines(cleaning.rebate_lines(self.rebate_raw, ids))

    @cached_property
    def silver_rebate(self) -> DataFrame:
        """De-repeated silver lines."""
        return cleaning.collapse_repeats(self.rebate_lines, self.run_col)

    @cached_property
    def silver_ledger(self) -> DataFrame:
        from rebatewise.operators.ledger import ledger_records
        return cleaning.partner_exceptions(self.partner_raw, self.run_col) \
            .unionByName(cleaning.affiliate_exceptions(self.affiliate_raw, self.run_col)) \
            .unionByName(ledger_records(self.rebate_lines, cleaning.REBATE_RULES, "rebate",
                                        self.run_col))

    # -- gold ---------------------------------------------------------------
    @cached_property
    def rebate_g(self) -> DataFrame:
        return monitoring.conform_rebate(self.silver_rebate)

    @cached_property
    def rebate_conformed(self) -> DataFrame:
        """Silver lines as they are published for gold, with ids rounded to whole numbers."""
        return monitoring.conform_rebate(self.silver_rebate, to_long_id)

    @cached_property
    def affiliate_g(self) -> DataFrame:
        return monitoring.conform_affiliate(self.silver_affiliate)

    @cached_property
    def partner_g(self) -> DataFrame:
        return monitoring.conform_partner(self.silver_partner)

    def stored(self) -> Workspace:
        """This workspace with its cleaned lines stored, for products that need them repeatedly."""
        self.rebate_lines = materialize(self.rebate_lines, "rebate_lines")
        return self

    def stored_silver(self) -> Workspace:
        """This workspace with its de-repeated lines stored, for products that read them twice."""
        self.silver_rebate = materialize(self.silver_rebate, "silver_rebate")
        return self

    @cached_property
    def shop_months(self) -> DataFrame:
        """The lines counted by shop and month, stored: the one pass over them for all detectors."""
        return materialize(monitoring.shop_month_counts(self.rebate_g), "shop_months")

    @cached_property
    def latest(self) -> DataFrame:
        """The latest month as a constant, so that plans don't derive it again at every use."""
        return monitoring.resolved_latest(monitoring.latest_from_counts(self.shop_months))

    @cached_property
    def latest_plan(self) -> DataFrame:
        """The latest month from the delivered dates alone: repeats can't change a maximum.

        As in `monitoring.month_column`, purchase months count only where no line has a rebate date.
        """
        lines = cleaning.rebate_lines(self.rebate_raw, None)
        dates = [c for c in (cleaning.REBATE_DATE, "tran_date") if c in lines.columns]
        months = lines.agg(*[F.max(month_of(c)).alias(c) for c in dates])
        return months.select(F.coalesce(*dates).alias("latest_month"))

    @cached_property
    def summary(self) -> DataFrame:
        return monitoring.affiliate_monthly_summary(self.rebate_g, self.affiliate_g,
                                                    self.shop_months)

    @cached_property
    def outliers(self) -> DataFrame:
        return monitoring.volume_outliers(self.summary)

    @cached_property
    def missing_activity(self) -> DataFrame:
        return monitoring.missing_recent_activity(self.affiliate_g, self.summary, self.latest)

    @cached_property
    def silent_records(self) -> DataFrame:
        return monitoring.silent_latest_month(self.silver_affiliate, self.silver_rebate,
                                              self.latest, self.run_col,
                                              monitoring.month_column(self.silver_rebate))

    @cached_property
    def declines(self) -> DataFrame:
        return monitoring.decline_flags(self.summary, self.latest)

    @cached_property
    def feed_health(self) -> DataFrame:
        return monitoring.partner_feed_health(self.rebate_g, self.partner_g)

    @cached_property
    def kpis(self) -> DataFrame:
        return monitoring.kpi_summary(self.affiliate_g, self.shop_months, self.declines,
                                      self.latest, self.run_col)

    @cached_property
    def reconciliation_full(self) -> DataFrame:
        return monitoring.rebate_reconciliation(self.rebate_g, self.affiliate_g)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return monitoring.reconciliation_output(self.reconciliation_full)

    @cached_property
    def gold_findings(self) -> DataFrame:
        """Gold-stage ledger records: outliers and silent shops."""
        silent = self.silent_records.drop("affiliate_id")
        return monitoring.outlier_findings(self.outliers, self.run_col).unionByName(silent)

    @cached_property
    def gold_ledger(self) -> DataFrame:
        return self.silver_ledger.unionByName(self.gold_findings)

    # -- marts --------------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return marts.staged_transactions(self.rebate_raw)

    @cached_property
    def staged_by_file(self) -> DataFrame:
        """The staged lines with the file that delivered them."""
        return marts.staged_transactions(self.rebate_raw, keep=("batch_id",))

    @cached_property
    def affiliate_dim(self) -> DataFrame:
        return marts.affiliate_dimension(self.affiliate_raw)

    @cached_property
    def partner_dim(self) -> DataFrame:
        return marts.partner_dimension(self.partner_raw)

    @cached_property
    def classified(self) -> DataFrame:
        return marts.classified_rebates(self.staged)

    @cached_property
    def payouts(self) -> DataFrame:
        return marts.payout_fact(self.classified)

    @cached_property
    def mart_summary(self) -> DataFrame:
        return marts.affiliate_summary_mart(self.affiliate_dim, self.classified,
                                            self.partner_dim)
