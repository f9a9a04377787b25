"""Approximate variants for months and feeds too large to rank or count exactly.

Both use mergeable sketches (a quantile summary and HyperLogLog++) whose
partial states combine map-side, so memory per group stays fixed however many
lines or shops a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.operators.monitoring import volume_outliers

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def approx_volume_outliers(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Volume outliers with sketch quartiles (rank error at most n / accuracy)."""
    return volume_outliers(summary, approx_accuracy=accuracy)


def approx_distinct_shops(rebate_g: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per partner and month: exact line count and estimated distinct shops."""
    return rebate_g.where(F.col("partner_id").isNotNull() & F.col("rebate_month").isNotNull()) \
        .groupBy("partner_id", "rebate_month").agg(
            F.count(F.lit(1)).cast("bigint").alias("transaction_count"),
            F.approx_count_distinct("affiliate_id", rsd).cast("bigint")
            .alias("approx_distinct_affiliates"),
        )
