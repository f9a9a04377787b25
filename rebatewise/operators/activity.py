"""Shop and partner activity analyses built on the monthly summary and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.functions.parse import months_between_months

GOLD_MONEY = "decimal(38,8)"
MISMATCH_TOLERANCE = 0.01


def matched_activity(affiliate_s: DataFrame, rebate_s: DataFrame) -> DataFrame:
    """One row: rebate lines whose shop id is in the master, and how many such shops.

    Lines are counted per shop id before meeting the master, so the chain
    shop's lines are one pre-aggregated row in the join.
    """
    per_shop = rebate_s.where(F.col("affiliate_id").isNotNull()).groupBy("affiliate_id") \
        .agg(F.count(F.lit(1)).alias("_lines"))
    master = affiliate_s.where(F.col("affiliate_id").isNotNull()).select("affiliate_id").distinct()
    matched = per_shop.join(master, "affiliate_id", "inner")
    return matched.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.count(F.lit(1)).cast("bigint").alias("matched_affiliates"),
    )


def never_active_affiliates(affiliate_s: DataFrame, rebate_s: DataFrame) -> DataFrame:
    """Master shops with no rebate line at all; a NULL-id shop is always listed."""
    active = rebate_s.where(F.col("affiliate_id").isNotNull()) \
        .select(F.col("affiliate_id").alias("_active_id")).distinct()
    never = affiliate_s.join(active, affiliate_s.affiliate_id == active._active_id, "left_anti")
    return never.select("affiliate_id", "affiliate_name", "unified_parent_id", "state",
                        "program_tier")


def shop_activity_span(summary: DataFrame) -> DataFrame:
    """Per shop: first and last month, active months, span and idle months inside it."""
    per = summary.groupBy("affiliate_id").agg(
        F.min("rebate_month").alias("first_month"),
        F.max("rebate_month").alias("last_month"),
        F.count(F.lit(1)).cast("bigint").alias("active_months"),
        F.sum("total_rebate_amount").cast(GOLD_MONEY).alias("total_rebate_amount"),
    )
    span = (months_between_months("last_month", "first_month") + 1).cast("int")
    return per.select("affiliate_id", "first_month", "last_month", "active_months",
                      span.alias("span_months"),
                      (span - F.col("active_months")).cast("int").alias("idle_months"),
                      "total_rebate_amount")


def parent_monthly_rollup(summary: DataFrame) -> DataFrame:
    """Per organisation and month: active shops, lines and rebate total."""
    return summary.groupBy("unified_parent_id", "rebate_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_shops"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_rebate_amount").cast(GOLD_MONEY).alias("total_rebate_amount"),
    )


def reconciliation_by_partner(recon: DataFrame,
                              tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Per partner and month: expected versus paid over lines with known gross sales."""
    known = F.col("gap_amount").isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).cast(GOLD_MONEY)

    return recon.where(F.col("partner_id").isNotNull() & F.col("rebate_month").isNotNull()) \
        .groupBy("partner_id", "rebate_month").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_if(known).cast("bigint").alias("reconciled_lines"),
            total("expected_amount").alias("expected_total"),
            total("actual_amount").alias("actual_total"),
            total("gap_amount").alias("gap_total"),
            F.count_if(known & (F.abs("gap_amount") > F.lit(tolerance)))
            .cast("bigint").alias("mismatched_lines"),
        )


def monthly_shop_activity(summary: DataFrame) -> DataFrame:
    """Per month: active shops, shops first seen, and shops last seen that month."""
    bounds = summary.groupBy("affiliate_id").agg(F.min("rebate_month").alias("_first"),
                                                 F.max("rebate_month").alias("_last"))
    marked = summary.select("affiliate_id", "rebate_month").join(bounds, "affiliate_id")
    return marked.groupBy("rebate_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_shops"),
        F.count_if(F.col("rebate_month") == F.col("_first")).cast("bigint").alias("new_shops"),
        F.count_if(F.col("rebate_month") == F.col("_last")).cast("bigint")
        .alias("last_seen_shops"),
    )


def top_shops_per_month(summary: DataFrame, k: int = 10) -> DataFrame:
    """The `k` shops with the largest totals in each month.

    A rank filter over a per-month window; Spark plans it with a group limit
    on both sides of the shuffle, so each task forwards at most `k` rows per
    month.
    """
    w = Window.partitionBy("rebate_month").orderBy(F.desc("total_rebate_amount"),
                                                   F.asc("affiliate_id"))
    ranked = summary.select("rebate_month", "affiliate_id", "affiliate_name",
                            "total_rebate_amount", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "rebate_month", F.col("rank").cast("int").alias("rank"), "affiliate_id",
        "affiliate_name", "total_rebate_amount")


def partner_share_by_shop(rebate_g: DataFrame) -> DataFrame:
    """Per shop, month and partner: lines, rebate total and the partner's share of the
    shop-month total.

    Lines are aggregated to one row per (shop, month, partner) first; the
    share then comes from a window over those few rows per shop-month. A
    NULL partner forms its own group; the share is NULL when the shop-month
    total is 0.
    """
    per = rebate_g.where(F.col("affiliate_id").isNotNull() & F.col("rebate_month").isNotNull()) \
        .groupBy("affiliate_id", "rebate_month", "partner_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(GOLD_MONEY).alias("partner_amount"))
    shop_total = F.sum("partner_amount").over(Window.partitionBy("affiliate_id", "rebate_month"))
    return per.select(
        "affiliate_id", "rebate_month", "partner_id", "lines", "partner_amount",
        shop_total.cast(GOLD_MONEY).alias("shop_month_amount"),
    ).withColumn("partner_share", F.when(F.col("shop_month_amount") != 0,
                                         F.col("partner_amount").cast("double")
                                         / F.col("shop_month_amount").cast("double")))


def tier_rate_drift(recon_lines: DataFrame) -> DataFrame:
    """Per program tier and month: paid rebates against gross sales, next to the tier rate.

    `recon_lines` are rebate lines with `_tier` (whole-number tier or NULL),
    `_rate` (the rate the tier pays), gross sales and the paid amount; only
    lines with both amounts known count.
    """
    known = recon_lines.where(F.col("gross_sales").isNotNull() & F.col("net_amount").isNotNull()
                              & F.col("rebate_month").isNotNull())
    agg = known.groupBy(F.col("_tier").alias("program_tier"), "rebate_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("gross_sales").cast(GOLD_MONEY).alias("gross_total"),
        F.sum("net_amount").cast(GOLD_MONEY).alias("paid_total"),
        F.max("_rate").cast("double").alias("tier_rate"),
    )
    effective = F.when(F.col("gross_total") != 0,
                       F.col("paid_total").cast("double") / F.col("gross_total").cast("double"))
    return agg.select("program_tier", "rebate_month", "lines", "gross_total", "paid_total",
                      effective.alias("paid_rate"), "tier_rate",
                      (effective - F.col("tier_rate")).alias("rate_gap"))


def shop_partner_switches(silver_rebate: DataFrame, silver_partner: DataFrame) -> DataFrame:
    """Shop-months whose main partner differs from that of the shop's previous active month.

    The main partner paid most in the month; ties go to more lines, then the smaller id.
    """
    def number(c: str):
        return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("bigint"))

    totals = silver_rebate.select(
        number("affiliate_id").alias("affiliate_id"), number("partner_id").alias("partner_id"),
        F.col("tran_month").alias("rebate_month"), "net_amount").dropna(
        subset=["affiliate_id", "partner_id", "rebate_month"]) \
        .groupBy("affiliate_id", "rebate_month", "partner_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).alias("_paid"), F.count(F.lit(1)).alias("_lines"))
    best = Window.partitionBy("affiliate_id", "rebate_month") \
        .orderBy(F.desc("_paid"), F.desc("_lines"), "partner_id")
    months = Window.partitionBy("affiliate_id").orderBy("rebate_month")
    switches = totals.withColumn("_place", F.row_number().over(best)).where("_place = 1").select(
        "affiliate_id", "rebate_month", F.lag("rebate_month").over(months).alias("previous_month"),
        F.lag("partner_id").over(months).alias("old_partner_id"),
        F.col("partner_id").alias("new_partner_id")).where("old_partner_id != new_partner_id")
    names = silver_partner.groupBy(number("partner_id").alias("_id")).agg(F.min("partner_name").alias("_name"))
    for side in ("old", "new"):
        switches = switches.join(names.withColumnsRenamed(
            {"_id": f"{side}_partner_id", "_name": f"{side}_partner_name"}), f"{side}_partner_id", "left")
    return switches.select(
        "affiliate_id", "rebate_month", "previous_month",
        *[c for s in ("old", "new") for c in (
            F.col(f"{s}_partner_id"),
            F.coalesce(f"{s}_partner_name", F.lit("Unknown")).alias(f"{s}_partner_name"))])
