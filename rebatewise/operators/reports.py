"""Dashboard computations over the marts. Each returns a small DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILENT_RULES = {"coded": "is_silent_shop", "strict": "is_silent_shop_strict"}
MART_MONEY_SUM = "decimal(38,2)"


def _silent_column(rule: str) -> str:
    try:
        return SILENT_RULES[rule]
    except KeyError:
        raise ValueError(f"unknown silent rule {rule!r}; use one of {sorted(SILENT_RULES)}")


def total_payouts(payouts: DataFrame) -> DataFrame:
    """One row: total of all payouts, 0 when the fact is empty."""
    return payouts.agg(F.coalesce(F.sum("rebate_amount"), F.lit(0)).cast(MART_MONEY_SUM)
                       .alias("total_payout"))


def active_silent_counts(summary: DataFrame, rule: str = "coded") -> DataFrame:
    """One row: shops not flagged silent and shops flagged, under the chosen rule."""
    flag = F.col(_silent_column(rule))
    return summary.agg(
        F.count_if(~flag).cast("bigint").alias("active_count"),
        F.count_if(flag).cast("bigint").alias("silent_count"),
    )


def exception_rate(summary: DataFrame) -> DataFrame:
    """One row: percentage of mart rebate rows that are exceptions; 0 when undefined."""
    num = F.sum("exception_count").cast("double")
    den = F.sum("total_transactions").cast("double")
    return summary.agg(F.coalesce(F.when(den != 0, num * 100 / den), F.lit(0.0))
                       .alias("exception_rate"))


def dashboard_headlines(payouts: DataFrame, summary: DataFrame) -> DataFrame:
    """The headline row: total payout, active and silent shops, exception rate."""
    return total_payouts(payouts).crossJoin(active_silent_counts(summary)) \
        .crossJoin(exception_rate(summary))


def monthly_payout_trend(payouts: DataFrame) -> DataFrame:
    """Payout total per calendar month, oldest first; undated lines form one NULL period."""
    agg = payouts.groupBy("transaction_year", "transaction_month") \
        .agg(F.sum("rebate_amount").cast(MART_MONEY_SUM).alias("monthly_rebate"))
    period = F.concat(F.col("transaction_year").cast("string"), F.lit("-"),
                      F.lpad(F.col("transaction_month").cast("string"), 2, "0"))
    return agg.select(period.alias("period"), "monthly_rebate").orderBy(F.asc_nulls_last("period"))


def top_partners(payouts: DataFrame, partners: DataFrame, k: int = 10) -> DataFrame:
    """The `k` partner names with the largest payout totals, ranked.

    Payouts are summed per partner id first and meet the (small) partner
    dimension only as one row per id; each dimension line with a matching id
    counts the payout again, as an inner join would.
    """
    per_id = payouts.groupBy("partner_id").agg(F.sum("rebate_amount").alias("_amount"))
    named = per_id.join(partners.select("partner_id", "partner_name"), "partner_id", "inner")
    totals = named.groupBy("partner_name").agg(
        F.sum("_amount").cast(MART_MONEY_SUM).alias("total_payout"))
    top = totals.orderBy(F.desc("total_payout"), F.asc_nulls_last("partner_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_payout"),
                                              F.asc_nulls_last("partner_name")))
    return top.select(rank.cast("int").alias("rank"), "partner_name", "total_payout")


def tier_distribution(summary: DataFrame) -> DataFrame:
    """Shop summary rows per program tier, largest first."""
    return summary.groupBy("program_tier").agg(F.count(F.lit(1)).alias("site_count")) \
        .orderBy(F.desc("site_count"), F.asc_nulls_last("program_tier"))


def silent_shop_ledger(summary: DataFrame, rule: str = "coded") -> DataFrame:
    """Silent shops with their attributes and flagged line count, most flagged first."""
    return summary.where(F.col(_silent_column(rule))).select(
        "affiliate_id", "affiliate_name", "state", "program_tier", "partner_name",
        F.col("exception_count").alias("flagged_transactions"),
    ).orderBy(F.desc("flagged_transactions"), F.asc_nulls_last("affiliate_id"))


def silent_by_state(ledger: DataFrame) -> DataFrame:
    """Silent shops per state, most first; rows without a state are dropped."""
    return ledger.where(F.col("state").isNotNull()).groupBy("state") \
        .agg(F.count(F.lit(1)).alias("silent_count")) \
        .orderBy(F.desc("silent_count"), F.asc("state"))


def silent_flags_by_tier(ledger: DataFrame) -> DataFrame:
    """Flagged lines of silent shops per tier, most first; rows without a tier are dropped."""
    return ledger.where(F.col("program_tier").isNotNull()).groupBy("program_tier") \
        .agg(F.sum("flagged_transactions").cast("bigint").alias("flagged_transactions")) \
        .orderBy(F.desc("flagged_transactions"), F.asc("program_tier"))
