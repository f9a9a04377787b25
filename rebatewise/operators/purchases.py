"""Views of whole purchases: their rebate lines together, and rebates claimed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.text import clean_id
from rebatewise.session import materialize


def purchase_rebates(classified: DataFrame) -> DataFrame:
    """One row per transaction with its lines, total, and whether they name one shop and partner."""
    lines = classified.select("transaction_id", "is_exception", "net_amount",
                              clean_id("affiliate_id").alias("_shop"), clean_id("partner_id").alias("_partner"))
    found = lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rebate_lines"),
        F.count_if("is_exception").cast("bigint").alias("exception_lines"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_rebate_amount"),
        F.count_distinct("_shop").alias("shop_count"), F.count_distinct("_partner").alias("partner_count"))
    return found.withColumn("is_consistent", (F.col("shop_count") <= 1) & (F.col("partner_count") <= 1))


def double_claimed_purchases(silver_rebate: DataFrame, days: int = 7) -> DataFrame:
    """Pairs of transactions of one shop with equal sales value, at most `days` days apart.

    Lines meet by shop, value and span of `days` + 1 days: the later line in its own span, the
    earlier one in its own and the next. So a value that a shop often sells is never held
    against all its dates.
    """
    span = days + 1
    day = F.unix_date("tran_date")
    lines = silver_rebate.where((F.col("gross_sales") > 0) & (F.col("net_amount") > 0)) \
        .where(F.col("affiliate_id").isNotNull() & F.col("transaction_id").isNotNull()
               & F.col("tran_date").isNotNull()) \
        .groupBy("affiliate_id", "gross_sales", "transaction_id", day.alias("day"), "partner_id") \
        .agg(F.max("net_amount").alias("amount")) \
        .withColumn("span", F.floor(F.col("day") / span))
    # Both sides of the join read them.
    lines = materialize(lines, "purchase_lines")
    shared = ["affiliate_id", "gross_sales", "span"]
    own = F.struct("transaction_id", "day", "partner_id", "amount")
    early = lines.select(*shared[:2], F.explode(F.array("span", F.col("span") + 1)).alias("span"), own.alias("x"))
    late = lines.select(*shared, own.alias("y"))
    apart = F.col("y.day") - F.col("x.day")
    pairs = early.join(late, shared).where(apart.between(0, days)
                                           & (F.col("x.transaction_id") != F.col("y.transaction_id")))
    in_order = F.col("x.transaction_id") < F.col("y.transaction_id")
    return pairs.select(
        "affiliate_id", "gross_sales", apart.alias("apart"),
        F.when(in_order, F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(in_order, F.col("y")).otherwise(F.col("x")).alias("b"),
    ).groupBy("affiliate_id", "gross_sales", F.col("a.transaction_id").alias("transaction_id"),
              F.col("b.transaction_id").alias("other_transaction_id")).agg(
        F.min("apart").cast("int").alias("days_apart"),
        F.max("a.amount").alias("rebate_amount"), F.max("b.amount").alias("other_rebate_amount"),
        F.max(F.coalesce(F.col("a.partner_id") == F.col("b.partner_id"), F.lit(False))).alias("same_partner"))
