"""Analyses of how rebate files were delivered: repeats, resends, lateness, lag.

Lines are compared in their cleaned form (as silver compares them), grouping
on the cleaned columns themselves. Files are ordered by arrival time,
then file id, using struct comparisons rather than a global ranking window,
so no step funnels the manifest through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.functions.hashing import line_identity
from rebatewise.functions.parse import (epoch_seconds, month_end_epoch_seconds, month_of,
                                        months_between_months)
from rebatewise.functions.text import clean_id
from rebatewise.operators.cleaning import line_columns

SECONDS_PER_DAY = 86400.0
LATE_FILE_DAYS = 30
ON_TIME_DAYS = 45


def with_line_identity(lines: DataFrame) -> DataFrame:
    """Adds `line_key`: equal exactly when two cleaned lines are equal (batch ignored)."""
    return lines.withColumn("line_key", line_identity(line_columns(lines)))


def file_lag_days(batches: DataFrame) -> DataFrame:
    """Each file with its lag: days from the end of its period month to arrival."""
    lag = (epoch_seconds("received_at") - month_end_epoch_seconds("period_month")) \
        / SECONDS_PER_DAY
    return batches.withColumn("lag_days", lag.cast("double"))


def file_arrival_lag(batches: DataFrame, late_days: float = LATE_FILE_DAYS) -> DataFrame:
    """Per partner: files, mean and worst lag in days, and files later than `late_days`."""
    return file_lag_days(batches).groupBy("partner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > late_days).cast("bigint").alias("late_files"),
    )


def arrival_lag_quantiles(batches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per partner: approximate median, 90th and 99th percentile lag (mergeable sketch)."""
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return file_lag_days(batches).groupBy("partner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), q.alias("_q")
    ).select("partner_id", "files",
             F.col("_q")[0].alias("p50_lag_days"), F.col("_q")[1].alias("p90_lag_days"),
             F.col("_q")[2].alias("p99_lag_days"))


def duplicate_line_counts(flagged_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per file: raw lines, distinct cleaned lines, and repeats within the file.

    Lines are grouped on the cleaned columns themselves (NULLs equal), which is
    exact and needs no per-line hash.
    """
    per_line = flagged_lines.groupBy("batch_id", *line_columns(flagged_lines)) \
        .agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("batch_id").agg(
        F.sum("_n").alias("raw_lines"), F.count(F.lit(1)).alias("distinct_lines"))
    joined = batches.select("batch_id").join(per_file, "batch_id", "left")
    raw = F.coalesce(F.col("raw_lines"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    return joined.select("batch_id", raw.alias("raw_lines"), distinct.alias("distinct_lines"),
                         (raw - distinct).alias("repeated_lines"))


def resent_file_detection(flagged_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per file: lines, lines already delivered in an earlier file, and whether it is a resend.

    Lines are first counted per (file, cleaned line); a window per cleaned
    line then finds its first arrival over (received_at, batch_id). That
    window holds at most one row per file for any line, so even a line
    repeated across every file stays small, and no join back is needed.
    """
    arrivals = batches.select("batch_id", F.col("received_at").cast("timestamp")
                              .alias("received_at"))
    per_line_file = flagged_lines.groupBy("batch_id", *line_columns(flagged_lines)) \
        .agg(F.count(F.lit(1)).alias("_n")).join(arrivals, "batch_id", "left")
    arrival = F.struct("received_at", "batch_id")
    first = F.min(arrival).over(Window.partitionBy(*line_columns(flagged_lines)))
    seen = per_line_file.select("batch_id", "_n", (arrival > first).alias("_earlier_copy"))
    per_file = seen.groupBy("batch_id").agg(
        F.sum("_n").alias("_lines"),
        F.sum(F.when(F.col("_earlier_copy"), F.col("_n")).otherwise(0)).alias("_seen"))
    joined = batches.join(per_file, "batch_id", "left")
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    seen_before = F.coalesce(F.col("_seen"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id", "partner_id", "period_month",
        F.col("received_at").cast("timestamp").alias("received_at"),
        lines.alias("lines"), seen_before.alias("seen_before"),
        ((lines > 0) & (seen_before == lines)).alias("is_resend"),
    )


def late_line_report(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per file partner and purchase month: lines delivered in a later month's file.

    `lines` are cleaned lines (repeats included) with `tran_date` and `batch_id`.
    """
    files = batches.select("batch_id", F.col("partner_id").alias("_file_partner"),
                           "period_month")
    joined = lines.where(F.col("tran_date").isNotNull()).select("batch_id", "tran_date") \
        .join(files, "batch_id")
    purchase = month_of("tran_date")
    late = joined.select(F.col("_file_partner").alias("partner_id"),
                         purchase.alias("purchase_month"), "period_month") \
        .where(F.col("purchase_month") < F.col("period_month"))
    return late.groupBy("partner_id", "purchase_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.max(months_between_months("period_month", "purchase_month")).cast("int")
        .alias("max_months_late"),
    )


def first_arrivals(flagged_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Each distinct cleaned line once, with the arrival time of its first-received copy."""
    arrivals = batches.select("batch_id", F.col("received_at").cast("timestamp")
                              .alias("received_at"))
    firsts = flagged_lines.join(arrivals, "batch_id", "left").groupBy(*line_columns(flagged_lines)).agg(
        F.min(F.struct("received_at", "batch_id")).alias("_f"))
    return with_line_identity(firsts).select(
        "line_key", F.col("_f.received_at").alias("received_at"),
        F.col("_f.batch_id").alias("batch_id"), "partner_id", "tran_date")


def on_time_lines(first: DataFrame, grace_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per partner and purchase month: distinct lines on time and late.

    The deadline is the first instant after the purchase month plus `grace_days`.
    """
    dated = first.where(F.col("tran_date").isNotNull()) \
        .withColumn("purchase_month", month_of("tran_date"))
    deadline = month_end_epoch_seconds("purchase_month") + grace_days * 86400
    on_time = epoch_seconds("received_at") <= deadline
    return dated.groupBy("partner_id", "purchase_month").agg(
        F.count_if(on_time).cast("bigint").alias("on_time_lines"),
        F.count_if(~on_time | F.col("received_at").isNull()).cast("bigint").alias("late_lines"),
    )


def feed_delivery_calendar(partners: DataFrame, batches: DataFrame, rebate_raw: DataFrame) -> DataFrame:
    """Per partner and calendar month: files, lines and first arrival; months without a file are marked.

    Partners come from the master and from the files; months run without gaps from the first to
    the last period of the files. Periods that aren't a `yyyy-MM` month are left out.
    """
    files = batches.where(F.col("period_month").rlike(r"\A\d{4}-(0[1-9]|1[0-2])\z")).select(
        clean_id("partner_id").alias("partner_id"), "period_month", "batch_id",
        F.col("received_at").cast("timestamp").alias("received_at"))
    per_file = rebate_raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_lines"))
    delivered = files.join(per_file, "batch_id", "left").groupBy("partner_id", "period_month").agg(
        F.count(F.lit(1)).alias("_files"), F.sum("_lines").alias("_sum"),
        F.min("received_at").alias("first_received_at"))
    first, last = files.agg(F.min("period_month"), F.max("period_month")).first()
    start, end = (F.to_date(F.lit(m and f"{m}-01")) for m in (first, last))
    known = partners.select("partner_id").union(batches.select(clean_id("partner_id"))) \
        .where(F.col("partner_id").isNotNull()).distinct()
    grid = known.withColumn("_month", F.explode(F.sequence(start, end, F.expr("interval 1 month")))) \
        .select("partner_id", month_of("_month").alias("period_month"))
    n = F.coalesce("_files", F.lit(0)).cast("bigint")
    return grid.join(delivered, ["partner_id", "period_month"], "left").select(
        "partner_id", "period_month", n.alias("files"),
        F.coalesce("_sum", F.lit(0)).cast("bigint").alias("lines"), "first_received_at",
        (n == 0).alias("is_missing"))


def partner_month_restatements(flagged_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """How each partner's total for a purchase month grew with the files of later months.

    A distinct line counts once, in the month (UTC) in which its first copy arrived. Copies
    from files that the manifest doesn't list are left out.
    """
    day = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / 86400).cast("int")
    arrivals = batches.where(F.col("received_at").isNotNull()).select("batch_id", day.alias("_day"))
    first = flagged_lines.join(arrivals, "batch_id").groupBy(*line_columns(flagged_lines)) \
        .agg(F.min("_day").alias("_day"))
    # Lines without a partner or date go last. A filter on them would be moved down to the scan,
    # where it reads each line's texts a second time.
    counted = F.col("partner_id").isNotNull() & F.col("tran_date").isNotNull()
    new = first.groupBy("partner_id", month_of("tran_date").alias("purchase_month"),
                        month_of(F.date_from_unix_date("_day")).alias("arrival_month")).agg(
        F.count_if(counted).cast("bigint").alias("new_lines"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,8)").alias("new_amount")) \
        .where("new_lines > 0")
    so_far = Window.partitionBy("partner_id", "purchase_month").orderBy("arrival_month")
    return new.withColumn("total_to_date", F.sum("new_amount").over(so_far).cast("decimal(38,8)"))
