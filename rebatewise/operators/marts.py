"""Reporting marts: staged lines, dimensions, classified lines, payout fact, shop summary.

The mart track leaves bad lines out of the payout fact instead of flagging
them, and keeps delivered ids as text exactly as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.hashing import surrogate_key
from rebatewise.functions.parse import MART_MONEY, parse_date, parse_money
from rebatewise.functions.text import trim_edges, upper_trim
from rebatewise.operators.headers import first_present

TIER_ALIASES = ("program_tier_id_tier", "program_tier", "sponsor_tier", "paint_sponsor")
# Exception kinds in the order they are tested; the first that holds is the type.
AMOUNT_EXCEPTIONS = ("null_amount", "negative_amount", "zero_amount")
MART_MONEY_SUM = "decimal(38,2)"


def staged_transactions(rebate_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered rebate lines typed for the marts, one row per line.

    Ids and memo stay as delivered (no trim, blank kept). The date is read
    from the trimmed text; the amount is read as cents, halves away from zero.
    `keep` names further columns to hand on.
    """
    return rebate_raw.select(
        "transaction_id", "affiliate_id", "partner_id",
        parse_date("transaction_date").alias("transaction_date"),
        "memo",
        parse_money(trim_edges("net_amount"), MART_MONEY).alias("net_amount"), *keep,
    )


def affiliate_dimension(affiliate_raw: DataFrame) -> DataFrame:
    """Shop dimension: delivered ids, upper-cased trimmed name, state and tier."""
    tier = first_present(affiliate_raw, TIER_ALIASES)
    return affiliate_raw.select(
        "affiliate_id",
        upper_trim("affiliate_name").alias("affiliate_name"),
        "parent_id",
        upper_trim("state").alias("state"),
        (upper_trim(tier) if tier else F.lit(None).cast("string")).alias("program_tier"),
        "ingest_seq",
    )


def partner_dimension(partner_raw: DataFrame) -> DataFrame:
    """Partner dimension: delivered id, upper-cased trimmed name and type."""
    return partner_raw.select(
        "partner_id",
        upper_trim("partner_name").alias("partner_name"),
        upper_trim("partner_type").alias("partner_type"),
        "ingest_seq",
    )


def latest_per_identity(staged: DataFrame) -> DataFrame:
    """One line per (transaction, partner, memo, amount): the latest-dated one.

    NULL dates sort last, then the smallest shop id wins, NULL last. Written as
    a min over an ordering struct so it combines map-side: a line identity
    repeated many times never gathers in one task.
    """
    key = ["transaction_id", "partner_id", "memo", "net_amount"]
    no_date = F.lit((1 << 31) - 1)
    order = F.struct(
        F.coalesce(-F.unix_date("transaction_date"), no_date).alias("_neg_day"),
        F.col("affiliate_id").isNull().alias("_shop_missing"),
        F.col("affiliate_id").alias("affiliate_id"),
    )
    best = staged.groupBy(*key).agg(F.min(order).alias("_best"))
    return best.select(
        "transaction_id", F.col("_best.affiliate_id").alias("affiliate_id"), "partner_id",
        F.date_from_unix_date(-F.nullif(F.col("_best._neg_day"), no_date)).alias("transaction_date"),
        "memo", "net_amount",
    )


def exception_type() -> Column:
    """Why a line is no payout: the first fault that it has, NULL if none."""
    amt = F.col("net_amount")
    return (F.when(amt.isNull(), F.lit("null_amount"))
            .when(amt < 0, F.lit("negative_amount"))
            .when(amt == 0, F.lit("zero_amount"))
            .when(F.col("memo").isNull(), F.lit("null_memo"))
            .when(F.col("partner_id").isNull(), F.lit("null_partner")))


def classified_rebates(staged: DataFrame) -> DataFrame:
    """Deduplicated lines with surrogate key, calendar parts and exception type."""
    lines = latest_per_identity(staged)
    etype = exception_type()
    return lines.select(
        surrogate_key(["transaction_id", "partner_id", "memo"]).alias("unique_key"),
        "transaction_id", "affiliate_id", "partner_id", "transaction_date",
        F.year("transaction_date").alias("transaction_year"),
        F.month("transaction_date").alias("transaction_month"),
        "memo", "net_amount",
        etype.alias("exception_type"),
        etype.isNotNull().alias("is_exception"),
    )


def payout_fact(classified: DataFrame) -> DataFrame:
    """Clean classified lines as payouts; lines of unknown shops or partners stay."""
    return classified.where(~F.col("is_exception")).select(
        F.col("unique_key").alias("rebate_payout_id"),
        "transaction_id", "affiliate_id", "partner_id", "transaction_date",
        "transaction_year", "transaction_month", "memo",
        F.col("net_amount").alias("rebate_amount"),
    )


def affiliate_summary_mart(affiliates: DataFrame, classified: DataFrame,
                           partners: DataFrame) -> DataFrame:
    """Per shop dimension group: partner, counts by exception kind, clean total, silent flags.

    Semantically the shop dimension left-joined to the classified lines and
    then to the partner dimension, grouped by (id, name, state, tier). The
    plan aggregates before joining instead: partner lines collapse to one row
    per partner id with a multiplicity, the fact collapses to one row per shop
    id, and the shop groups carry their own multiplicity. Counts and totals
    are scaled by those multiplicities, which gives the join's results without
    ever materialising the joined lines.
    """
    per_partner = partners.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("_partner_lines"), F.max("partner_name").alias("_pname"))
    lines = classified.where(F.col("affiliate_id").isNotNull()) \
        .join(per_partner, "partner_id", "left")
    w = F.coalesce(F.col("_partner_lines"), F.lit(1))
    clean = ~F.col("is_exception")
    typed_amount = F.coalesce(F.col("exception_type").isin(*AMOUNT_EXCEPTIONS), F.lit(False))
    per_shop = lines.groupBy("affiliate_id").agg(
        F.max("_pname").alias("partner_name"),
        F.sum(w).alias("_total"),
        F.sum(F.when(clean, w).otherwise(0)).alias("_clean"),
        F.sum(F.when(~clean, w).otherwise(0)).alias("_exceptions"),
        F.sum(F.when(F.col("exception_type") == "zero_amount", w).otherwise(0)).alias("_zero"),
        F.sum(F.when(F.col("exception_type") == "null_partner", w).otherwise(0))
        .alias("_null_partner"),
        F.sum(F.when(clean, F.col("net_amount") * w)).alias("_amount"),
        F.max(typed_amount).alias("_any_amount_exc"),
        F.min(typed_amount).alias("_all_amount_exc"),
    )
    groups = affiliates.groupBy("affiliate_id", "affiliate_name", "state", "program_tier") \
        .agg(F.count(F.lit(1)).alias("_m"))
    joined = groups.join(per_shop, "affiliate_id", "left")
    m = F.col("_m")

    def scaled(c: str):
        return (F.coalesce(F.col(c), F.lit(0)) * m).cast("bigint")

    has_rows = F.col("_total").isNotNull()
    return joined.select(
        "affiliate_id", "affiliate_name", "state", "program_tier", "partner_name",
        scaled("_total").alias("total_transactions"),
        scaled("_clean").alias("clean_transactions"),
        scaled("_exceptions").alias("exception_count"),
        scaled("_zero").alias("zero_amount_count"),
        scaled("_null_partner").alias("null_partner_count"),
        (F.coalesce(F.col("_amount"), F.lit(0)) * m).cast(MART_MONEY_SUM)
        .alias("total_rebate_amount"),
        (has_rows & F.coalesce(F.col("_any_amount_exc"), F.lit(False))).alias("is_silent_shop"),
        (has_rows & F.coalesce(F.col("_all_amount_exc"), F.lit(False)))
        .alias("is_silent_shop_strict"),
    )
