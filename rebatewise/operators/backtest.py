"""How well past decline alerts foretold shops that went quiet."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.operators.monitoring import DECLINE_THRESHOLD


def decline_alert_backtest(summary: DataFrame, threshold: Decimal = DECLINE_THRESHOLD) -> DataFrame:
    """Per month but the last: shops checked and alerted, and how many had no lines in the next month.

    `summary` has one row per shop and month. Only a shop's earlier months decide on its alert,
    as when the alerts were raised. A shop's window holds one row a month.
    """
    by_month = Window.partitionBy("affiliate_id").orderBy("rebate_month")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("total_rebate_amount")
    shops = summary.select("rebate_month", total, F.count(total).over(before).alias("n"),
                           F.sum(total).over(before).alias("earlier"),
                           F.lead("rebate_month").over(by_month).alias("returns"))
    checked = F.coalesce(F.col("earlier") > 0, F.lit(False))
    # Operands are narrowed so that both products fit in 38 digits.
    low = total.cast("decimal(27,8)") * F.col("n").cast("decimal(10,0)") \
        < F.lit(threshold) * F.col("earlier").cast("decimal(33,8)")
    # One row per pair of months from here on.
    tally = shops.groupBy("rebate_month", "returns").agg(
        F.count_if(checked).alias("checked"), F.count_if(checked & low).alias("alerted"))
    months = tally.select("rebate_month").distinct() \
        .withColumn("next_month", F.lead("rebate_month").over(Window.orderBy("rebate_month"))) \
        .where(F.col("next_month").isNotNull())
    quiet = F.col("returns").isNull() | (F.col("returns") > F.col("next_month"))
    return tally.join(months, "rebate_month").groupBy("rebate_month", "next_month").agg(
        F.sum("checked").alias("checked_shops"), F.sum("alerted").alias("alerted_shops"),
        F.sum(F.when(quiet, F.col("alerted")).otherwise(0)).alias("alerted_quiet"),
        F.sum(F.when(quiet, F.col("checked") - F.col("alerted")).otherwise(0)).alias("other_quiet"))
