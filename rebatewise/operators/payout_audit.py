"""What became of every delivered rebate line on its way to the payout total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.operators.marts import MART_MONEY_SUM, exception_type

IDENTITY = ("transaction_id", "partner_id", "memo", "net_amount")


def payout_audit_trail(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """Per file and outcome: lines and their amount.

    `staged` are the typed lines with their `batch_id`. Of the lines with one identity the
    latest-dated one counts, in the file that delivered it first; it is `paid` or has the
    exception type that keeps it out. Copies equal to it are a `repeat`, others `superseded`.

    Equal lines of a file are counted first, so the window over an identity holds at most one
    row per file, date and shop.
    """
    date, shop = F.col("transaction_date"), F.col("affiliate_id")
    files = batches.select("batch_id", "source_file", F.col("received_at").cast("timestamp").alias("received_at"))
    counted = staged.groupBy(*IDENTITY, "transaction_date", "affiliate_id", "batch_id") \
        .agg(F.count(F.lit(1)).alias("n")).join(files, "batch_id", "left")
    version = F.struct(date.isNull().alias("undated"), (-F.unix_date(date)).alias("day"),
                       shop.isNull().alias("no_shop"), shop.alias("shop"))
    place = F.struct(F.col("received_at").isNull().alias("unlisted"), "received_at", "batch_id")
    kept = F.min(F.struct(version.alias("version"), place.alias("place"))).over(Window.partitionBy(*IDENTITY))
    ranked = counted.select("batch_id", "source_file", "n", *IDENTITY[2:], "partner_id",
                            version.alias("version"), kept.alias("kept"))
    same = F.col("version").eqNullSafe(F.col("kept.version"))
    counts = F.when(same & (F.col("batch_id") == F.col("kept.place.batch_id")), 1).otherwise(0)
    outcomes = ranked.select("batch_id", "source_file", "net_amount", F.explode(F.array(
        F.struct(F.coalesce(exception_type(), F.lit("paid")).alias("outcome"), counts.cast("bigint").alias("n")),
        F.struct(F.when(same, "repeat").otherwise("superseded").alias("outcome"),
                 (F.col("n") - counts).alias("n")))).alias("o")).where("o.n > 0")
    amount = F.col("net_amount") * F.col("o.n").cast("decimal(18,0)")
    return outcomes.groupBy("batch_id", "source_file", F.col("o.outcome").alias("outcome")).agg(
        F.sum("o.n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(MART_MONEY_SUM).alias("net_amount"))
