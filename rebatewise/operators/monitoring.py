"""Gold monitoring: monthly activity, detectors and the headline KPI row.

The fact is aggregated once per shop-month and once per partner-month; every
detector then runs on those much smaller results. The current period is the
latest month in the data (never the clock) and stays a one-row DataFrame that
is broadcast into the plans that need it, so no value is collected to the
driver between steps.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.functions.hashing import keyed_fingerprint
from rebatewise.functions.parse import digits_id, months_between_months, whole_number
from rebatewise.operators.headers import first_present
from rebatewise.operators.ledger import finding_records

GOLD_MONEY = "decimal(38,8)"
UNKNOWN = "Unknown"

DECLINE_THRESHOLD = Decimal("0.30")
PARTIAL_FEED_THRESHOLD = Decimal("0.80")
IQR_FENCE = 1.5
#: Slices of a month's shop totals, of which exact quartiles sort at most four.
SLICES = 64

# Rebate rate per program tier; any other tier, or none, pays the default rate.
TIER_RATES = {1: Decimal("0.05"), 2: Decimal("0.07"), 3: Decimal("0.10"), 4: Decimal("0.12"),
              5: Decimal("0.15")}
DEFAULT_RATE = Decimal("0.05")

GROSS_ALIASES = ("gross_sales", "grosssales", "gross_amount", "sales_amount", "total_sales")
AMOUNT_ALIASES = ("net_amount", "netamount", "net_amt", "amount")
DATE_ALIASES = ("tran_date", "trandate", "transaction_date")
NAME_ALIASES = ("affiliate_name", "companyname", "company_name", "name")
PARTNER_NAME_ALIASES = ("partner_name", "name", "partnername")
AFFILIATE_ID_ALIASES = ("affiliate_id", "id")
PARENT_ALIASES = ("parent_id", "parent")
TIER_ALIASES = ("program_tier", "program_tier_id_tier", "sponsor_tier", "paint_sponsor")


def _pick(df: DataFrame, aliases, dtype: str) -> Column:
    name = first_present(df, aliases)
    return F.col(name) if name else F.lit(None).cast(dtype)


# ---------------------------------------------------------------------------
# Conforming silver tables for gold
# ---------------------------------------------------------------------------
def month_column(silver: DataFrame) -> str | None:
    """The column that holds a silver table's months: `rebate_month` if any row has one,
    else `tran_month`.

    The rule is one for the whole table, settled by a search for one row. Where silver
    writes `rebate_month` as a NULL literal, the search folds to an empty plan.
    """
    if "rebate_month" in silver.columns and \
            silver.where(F.col("rebate_month").isNotNull()).select("rebate_month").take(1):
        return "rebate_month"
    return first_present(silver, ("tran_month",))


def conform_rebate(silver: DataFrame, read_id: Callable[[Column], Column] = digits_id) -> DataFrame:
    """Silver rebate lines re-typed for gold: BIGINT ids, and the month of `month_column`."""
    month = _pick(silver, (month_column(silver),), "string")
    flag = F.coalesce(_pick(silver, ("bad_data_flag",), "boolean"), F.lit(False))
    return silver.select(
        _pick(silver, ("transaction_id",), "string").alias("transaction_id"),
        read_id(_pick(silver, AFFILIATE_ID_ALIASES, "string")).alias("affiliate_id"),
        read_id(_pick(silver, ("partner_id",), "string")).alias("partner_id"),
        _pick(silver, DATE_ALIASES, "date").alias("tran_date"),
        _pick(silver, ("memo",), "string").alias("memo"),
        _pick(silver, AMOUNT_ALIASES, "decimal(28,8)").try_cast("decimal(28,8)")
        .alias("net_amount"),
        _pick(silver, GROSS_ALIASES, "decimal(28,8)").try_cast("decimal(28,8)")
        .alias("gross_sales"),
        month.alias("rebate_month"),
        flag.alias("bad_data_flag"),
        *([F.col("batch_id")] if "batch_id" in silver.columns else []),
    )


def conform_affiliate(silver: DataFrame) -> DataFrame:
    """Silver shops re-typed for gold: BIGINT ids, `Unknown` for an absent name column."""
    name_col = first_present(silver, NAME_ALIASES)
    aff = digits_id(_pick(silver, AFFILIATE_ID_ALIASES, "string"))
    parent = digits_id(_pick(silver, PARENT_ALIASES, "string"))
    return silver.select(
        aff.alias("affiliate_id"),
        (F.col(name_col) if name_col else F.lit(UNKNOWN)).alias("affiliate_name"),
        parent.alias("parent_id"),
        F.coalesce(parent, aff).alias("unified_parent_id"),
        _pick(silver, ("state",), "string").alias("state"),
        _pick(silver, TIER_ALIASES, "string").alias("program_tier"),
        _pick(silver, ("ingest_seq",), "bigint").alias("ingest_seq"),
    )


def conform_partner(silver: DataFrame) -> DataFrame:
    """Silver partners re-typed for gold: BIGINT id and name (NULL when absent)."""
    return silver.select(
        digits_id(_pick(silver, ("partner_id",), "string")).alias("partner_id"),
        _pick(silver, PARTNER_NAME_ALIASES, "string").alias("partner_name"),
        _pick(silver, ("ingest_seq",), "bigint").alias("ingest_seq"),
    )


def _lookup(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per non-NULL key (the earliest line), for left lookups that keep row counts."""
    picked = df.where(F.col(key).isNotNull()).groupBy(key) \
        .agg(F.min(F.struct("ingest_seq", *cols)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Period and monthly summary
# ---------------------------------------------------------------------------
def latest_month(rebate: DataFrame, month: str = "rebate_month") -> DataFrame:
    """One row: the greatest non-NULL month, or NULL when there is none."""
    return rebate.agg(F.max(month).alias("latest_month"))


def shop_month_counts(rebate_g: DataFrame) -> DataFrame:
    """Per shop id and month, NULL ids and months included: lines, amount sum and count,
    distinct partners.

    This is the one aggregate of the fact that the monthly summary, the latest
    month and the KPI row all derive from, so a plan that needs several of
    them shuffles the fact once and reuses the exchange.
    """
    return rebate_g.groupBy("affiliate_id", "rebate_month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("net_amount").alias("_sum"),
        F.count("net_amount").alias("_n"),
        F.count_distinct("partner_id").alias("distinct_partner_count"),
    )


def latest_from_counts(shop_months: DataFrame) -> DataFrame:
    """One row: the greatest month of the shop-month counts (NULL when none)."""
    return shop_months.agg(F.max("rebate_month").alias("latest_month"))


def resolved_latest(latest: DataFrame) -> DataFrame:
    """The latest month computed once and held as a one-row local table.

    Plans that filter on the current period then carry a constant instead of
    re-deriving it from the fact at every use.
    """
    value = latest.collect()[0]["latest_month"]
    return latest.sparkSession.createDataFrame([(value,)], "latest_month string")


def affiliate_monthly_summary(rebate_g: DataFrame, affiliate_g: DataFrame,
                              shop_months: DataFrame | None = None) -> DataFrame:
    """Per shop and month: lines, total, mean, distinct partners, name and parent.

    The fact is aggregated first and only the per-shop-month rows meet the
    shop dimension, so the chain shop's tenth of all lines is combined on the
    map side before any shuffle.
    """
    counts = shop_months if shop_months is not None else shop_month_counts(rebate_g)
    monthly = counts.where(F.col("affiliate_id").isNotNull() & F.col("rebate_month").isNotNull())
    return summary_from_monthly(monthly, affiliate_g)


def summary_from_monthly(monthly: DataFrame, affiliate_g: DataFrame) -> DataFrame:
    """Names and parents for per-shop-month counts (`transaction_count`, `_sum`, `_n`,
    `distinct_partner_count`), in the published summary layout."""
    shops = _lookup(affiliate_g, "affiliate_id", ["affiliate_name", "unified_parent_id"])
    joined = monthly.join(shops, "affiliate_id", "left")
    return joined.select(
        "affiliate_id",
        F.coalesce("unified_parent_id", "affiliate_id").alias("unified_parent_id"),
        "rebate_month",
        F.coalesce("affiliate_name", F.lit(UNKNOWN)).alias("affiliate_name"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast(GOLD_MONEY).alias("total_rebate_amount"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
        .alias("avg_rebate_amount"),
        F.col("distinct_partner_count").cast("bigint").alias("distinct_partner_count"),
    )


# ---------------------------------------------------------------------------
# Detectors
# ---------------------------------------------------------------------------
def month_quartiles(summary: DataFrame, approx_accuracy: int | None = None,
                    min_shops: int = 4) -> DataFrame:
    """Per month with at least `min_shops` shops: q1 and q3 of the shop totals.

    Exact quartiles interpolate linearly between order statistics. With
    `approx_accuracy` the answer of a mergeable quantile sketch is returned instead.
    """
    totals = summary.select("rebate_month", F.col("total_rebate_amount").cast("double").alias("_v"))
    at = [0.25, 0.75] if approx_accuracy else [k / SLICES for k in range(1, SLICES)]
    months = totals.groupBy("rebate_month").agg(
        F.count(F.lit(1)).alias("_shops"),
        F.percentile_approx("_v", at, approx_accuracy or 1000).alias("_cuts")) \
        .where(F.col("_shops") >= min_shops)
    if approx_accuracy:
        return months.select("rebate_month", F.col("_cuts")[0].alias("q1"),
                             F.col("_cuts")[1].alias("q3"))
    return _exact_quartiles(totals, months)


def _exact_quartiles(totals: DataFrame, months: DataFrame) -> DataFrame:
    """Quartiles from the few slices of a month's values that hold them.

    The sketched `_cuts` deal a month's distinct values out to SLICES slices. Counting
    the slices tells which ones hold the wanted ranks, and only their values are
    sorted, so no task ever holds a whole month.
    """
    values = totals.groupBy("rebate_month", "_v").agg(F.count(F.lit(1)).alias("_n")) \
        .join(F.broadcast(months), "rebate_month") \
        .withColumn("_slice", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))))
    last = F.col("_shops") - 1
    # Rank of the value below and above each quartile, from 0.
    ranks = [f((last * p).cast("double")) for p in (0.25, 0.75) for f in (F.floor, F.ceil)]
    by_slice = Window.partitionBy("rebate_month").orderBy("_slice")
    slices = values.groupBy("rebate_month", "_slice").agg(
        F.sum("_n").alias("_rows"), F.first("_shops").alias("_shops")) \
        .withColumn("_start", F.sum("_rows").over(by_slice) - F.col("_rows"))
    wanted = [(r >= F.col("_start")) & (r < F.col("_start") + F.col("_rows")) for r in ranks]
    slices = slices.where(wanted[0] | wanted[1] | wanted[2] | wanted[3]) \
        .select("rebate_month", "_slice", "_start")
    by_value = Window.partitionBy("rebate_month", "_slice").orderBy("_v")
    placed = values.join(F.broadcast(slices), ["rebate_month", "_slice"]) \
        .withColumn("_end", F.col("_start") + F.sum("_n").over(by_value))
    here = [F.max(F.when((r >= F.col("_end") - F.col("_n")) & (r < F.col("_end")), F.col("_v")))
            .alias(f"_at{i}") for i, r in enumerate(ranks)]
    found = placed.groupBy("rebate_month").agg(F.first("_shops").alias("_shops"), *here)

    def between(low: str, high: str, p: float) -> Column:
        part = last * p - F.floor(last * p)
        return F.when(F.col(low) == F.col(high), F.col(low)) \
            .otherwise((1 - part) * F.col(low) + part * F.col(high))

    return found.select("rebate_month", between("_at0", "_at1", 0.25).alias("q1"),
                        between("_at2", "_at3", 0.75).alias("q3"))


def volume_outliers(summary: DataFrame, approx_accuracy: int | None = None,
                    fence: float = IQR_FENCE) -> DataFrame:
    """Shop-months whose total lies strictly outside the month's IQR fences.

    The per-month quartile table has one row per calendar month, a size fixed
    by the time span rather than the data volume, so it is broadcast.
    """
    q = month_quartiles(summary, approx_accuracy)
    iqr = F.col("q3") - F.col("q1")
    total = F.col("total_rebate_amount").cast("double")
    joined = summary.join(F.broadcast(q), "rebate_month")
    return joined.where((total < F.col("q1") - fence * iqr) | (total > F.col("q3") + fence * iqr)) \
        .select("affiliate_id", "rebate_month", "total_rebate_amount", "q1", "q3")


def outlier_findings(outliers: DataFrame, detected_at: Column) -> DataFrame:
    """Ledger records for outlier shop-months: `rebate_<sha(shop|month)>`."""
    ids = outliers.select(
        keyed_fingerprint("rebate", [F.col("affiliate_id"), F.col("rebate_month")]).alias("row_id"))
    return finding_records(ids, "rebate", "volume_outlier", "MEDIUM", "total_rebate_amount",
                           detected_at)


def outlier_row_flags(rebate_g: DataFrame, outliers: DataFrame) -> DataFrame:
    """Every rebate line, marked when its shop-month is an outlier.

    The outlier set is joined on both keys with a marker column (a left
    join against a de-duplicated key set keeps the row count unchanged).
    """
    marks = outliers.select("affiliate_id", "rebate_month").distinct() \
        .withColumn("_outlier", F.lit(True))
    joined = rebate_g.join(marks, ["affiliate_id", "rebate_month"], "left")
    inside = F.coalesce(F.col("_outlier"), F.lit(False))
    return joined.select(
        "transaction_id", "affiliate_id", "partner_id", "rebate_month", "net_amount", "batch_id",
        inside.alias("in_outlier_month"),
        (F.col("bad_data_flag") | inside).alias("bad_data_flag"),
    )


def missing_recent_activity(affiliate_g: DataFrame, summary: DataFrame,
                            latest: DataFrame) -> DataFrame:
    """Shops without a summary row in the latest month, with last month and gap."""
    per_shop = summary.crossJoin(F.broadcast(latest)).groupBy("affiliate_id").agg(
        F.max("rebate_month").alias("last_active_month"),
        F.max(F.when(F.col("rebate_month") == F.col("latest_month"), F.lit(True)))
        .alias("_active_now"),
    )
    joined = affiliate_g.join(per_shop, "affiliate_id", "left").crossJoin(F.broadcast(latest))
    missing = joined.where(F.col("_active_now").isNull())
    return missing.select(
        "affiliate_id",
        F.coalesce("affiliate_name", F.lit(UNKNOWN)).alias("affiliate_name"),
        F.coalesce("unified_parent_id", "affiliate_id").alias("unified_parent_id"),
        "last_active_month",
        months_between_months("latest_month", "last_active_month").cast("int")
        .alias("months_since_last_activity"),
        F.when(F.col("last_active_month").isNull(), F.lit("Never Active"))
        .otherwise(F.lit("Dormant")).alias("activity_status"),
        F.lit("Missing Recent Activity").alias("status"),
    )


def silent_latest_month(affiliate_s: DataFrame, rebate_s: DataFrame, latest: DataFrame,
                        detected_at: Column, month: str = "tran_month") -> DataFrame:
    """A `silent_shop` record for each master shop without lines in the latest month.

    Shop ids compare as silver text. The active ids of the month are reduced
    to a distinct set before the anti-join, so the hot chain shop is one key.
    """
    active = rebate_s.join(F.broadcast(latest), F.col(month) == F.col("latest_month")) \
        .where(F.col("affiliate_id").isNotNull()) \
        .select(F.col("affiliate_id").alias("_active_id")).distinct()
    shops = affiliate_s.select("affiliate_id").crossJoin(F.broadcast(latest)) \
        .where(F.col("latest_month").isNotNull())
    silent = shops.join(active, shops.affiliate_id == active._active_id, "left_anti")
    return silent.select(
        keyed_fingerprint("affiliate", [F.col("affiliate_id"), F.col("latest_month")])
        .alias("row_id"),
        "affiliate_id",
        F.lit("affiliate").alias("source"),
        F.lit("silent_shop").alias("error_type"),
        F.lit("LOW").alias("severity"),
        F.lit("affiliate_id").alias("field"),
        detected_at.cast("timestamp").alias("detected_at"),
        F.lit("open").alias("status"),
    )


def decline_flags(summary: DataFrame, latest: DataFrame,
                  threshold: Decimal = DECLINE_THRESHOLD) -> DataFrame:
    """Shops whose latest-month total fell below `threshold` times their earlier mean.

    The comparison is made exactly on decimals (latest * n < threshold * sum),
    so a total of exactly 30 % of the mean is not an alert.
    """
    L = F.col("latest_month")
    m = F.col("rebate_month")
    per_shop = summary.crossJoin(F.broadcast(latest)).groupBy("affiliate_id").agg(
        F.count(F.when(m == L, F.lit(1))).alias("_n_latest"),
        F.sum(F.when(m == L, F.col("total_rebate_amount"))).alias("_latest"),
        F.count(F.when(m < L, F.lit(1))).alias("_n_hist"),
        F.sum(F.when(m < L, F.col("total_rebate_amount"))).alias("_sum_hist"),
        F.max(F.when(m == L, F.col("affiliate_name"))).alias("affiliate_name"),
        F.first(L).alias("latest_month"),
    )
    thr = F.lit(threshold)
    # Operands are narrowed so both products fit in 38 digits at full scale.
    lhs = F.col("_latest").cast("decimal(27,8)") * F.col("_n_hist").cast("decimal(10,0)")
    rhs = thr * F.col("_sum_hist").cast("decimal(33,8)")
    alerts = per_shop.where(
        (F.col("_n_latest") > 0) & (F.col("_n_hist") > 0) & (F.col("_sum_hist") > 0)
        & (lhs < rhs))
    hist = F.col("_sum_hist").cast("double") / F.col("_n_hist")
    return alerts.select(
        "affiliate_id", "affiliate_name", "latest_month",
        F.col("_latest").cast(GOLD_MONEY).alias("latest_amount"),
        hist.alias("historical_avg"),
        ((hist - F.col("_latest").cast("double")) / hist * 100).alias("decline_pct"),
        F.lit("Decline Alert").alias("status"),
    )


def partner_month_counts(rebate_g: DataFrame) -> DataFrame:
    """Per partner and month: lines, total of non-NULL amounts and distinct shops."""
    return rebate_g.where(F.col("partner_id").isNotNull() & F.col("rebate_month").isNotNull()) \
        .groupBy("partner_id", "rebate_month").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).cast(GOLD_MONEY).alias("total_rebate_amount"),
            F.count_distinct("affiliate_id").alias("distinct_affiliate_count"),
        )


def feed_health_from_counts(counts: DataFrame, partner_g: DataFrame,
                            threshold: Decimal = PARTIAL_FEED_THRESHOLD) -> DataFrame:
    """Compares each partner-month with the mean of the partner's other months.

    A leave-one-out mean from a per-partner window over the aggregated rows
    (one row per partner-month, so the window input is small). Equality with
    the threshold counts as complete; the test is exact integer arithmetic.
    """
    w = Window.partitionBy("partner_id")
    total = F.sum("transaction_count").over(w)
    months = F.count(F.lit(1)).over(w)
    with_hist = counts.select("*", total.alias("_total"), months.alias("_months"))
    others = F.col("_total") - F.col("transaction_count")
    hist = F.when(F.col("_months") > 1, others.cast("double") / (F.col("_months") - 1))
    complete = (F.col("_months") <= 1) | (
        F.col("transaction_count") * (F.col("_months") - 1) >= F.lit(threshold) * others)
    names = _lookup(partner_g, "partner_id", ["partner_name"])
    joined = with_hist.join(names, "partner_id", "left")
    return joined.select(
        "partner_id",
        F.coalesce("partner_name", F.lit(UNKNOWN)).alias("partner_name"),
        "rebate_month",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        "total_rebate_amount",
        F.col("distinct_affiliate_count").cast("bigint").alias("distinct_affiliate_count"),
        hist.alias("partner_hist_avg_transactions"),
        complete.alias("is_complete_feed"),
        F.when(complete, F.lit("Complete")).otherwise(F.lit("Possible Partial Feed."))
        .alias("feed_health_status"),
    )


def partner_feed_health(rebate_g: DataFrame, partner_g: DataFrame,
                        threshold: Decimal = PARTIAL_FEED_THRESHOLD) -> DataFrame:
    """Per partner-month feed volume, flagged when well below the partner's other months."""
    return feed_health_from_counts(partner_month_counts(rebate_g), partner_g, threshold)


def kpi_summary(affiliate_g: DataFrame, shop_months: DataFrame, declines: DataFrame,
                latest: DataFrame, run_ts: Column) -> DataFrame:
    """Exactly one headline row, even on empty input: a cross join of one-row aggregates.

    Active shops and the latest month's total come from the shop-month counts
    (`shop_month_counts`): one row per shop id and month, so counting the
    non-NULL ids of the latest month counts distinct active shops, and the
    NULL-id row keeps its amount in the total.
    """
    total = affiliate_g.agg(F.count_distinct("affiliate_id").alias("total_affiliates"))
    in_latest = shop_months.join(F.broadcast(latest),
                                 F.col("rebate_month") == F.col("latest_month"))
    active = in_latest.agg(
        F.count("affiliate_id").alias("active_latest_month"),
        F.coalesce(F.sum("_sum"), F.lit(0)).cast(GOLD_MONEY)
        .alias("total_latest_month_rebates"),
    )
    alerts = declines.agg(F.count(F.lit(1)).alias("decline_alert_count"))
    row = total.crossJoin(active).crossJoin(alerts).crossJoin(latest)
    return row.select(
        F.col("total_affiliates").cast("bigint").alias("total_affiliates"),
        F.col("active_latest_month").cast("bigint").alias("active_latest_month"),
        F.greatest(F.col("total_affiliates") - F.col("active_latest_month"), F.lit(0))
        .cast("bigint").alias("inactive_latest_month"),
        F.col("decline_alert_count").cast("bigint").alias("decline_alert_count"),
        "total_latest_month_rebates",
        F.col("latest_month").alias("latest_rebate_month"),
        run_ts.cast("timestamp").alias("as_of_timestamp"),
    )


def rate_for_tier(tier: Column, rates: dict[int, Decimal] = TIER_RATES,
                  default: Decimal = DEFAULT_RATE) -> Column:
    """Rebate rate of a whole-number tier from a constant map, else the default."""
    kv = []
    for k, v in sorted(rates.items()):
        kv += [F.lit(k), F.lit(v).cast("decimal(5,4)")]
    return F.coalesce(F.try_element_at(F.create_map(*kv), tier),
                      F.lit(default).cast("decimal(5,4)"))


def rebate_reconciliation(rebate_g: DataFrame, affiliate_g: DataFrame,
                          rates: dict[int, Decimal] = TIER_RATES,
                          default: Decimal = DEFAULT_RATE) -> DataFrame:
    """Per rebate line: expected rebate from gross sales at the tier rate, paid, and gap.

    Carries an internal `_tier_known` column; use `reconciliation_output` for
    the published columns and `unknown_tier_count` for the report count.
    """
    tiers = _lookup(affiliate_g, "affiliate_id", ["program_tier"]) \
        .select("affiliate_id", whole_number("program_tier").alias("_tier"))
    joined = rebate_g.join(tiers, "affiliate_id", "left")
    rate = rate_for_tier(F.col("_tier"), rates, default)
    expected = (F.col("gross_sales") * rate).cast(GOLD_MONEY)
    return joined.select(
        "affiliate_id", "partner_id", "rebate_month",
        "gross_sales", "net_amount", "_tier", rate.alias("_rate"),
        expected.alias("expected_amount"),
        F.col("net_amount").alias("actual_amount"),
        # Narrow the expected amount first: decimal(38,8) minus decimal(28,8)
        # would exceed 38 digits and make Spark drop a decimal place.
        (expected.cast("decimal(36,8)") - F.col("net_amount")).cast(GOLD_MONEY)
        .alias("gap_amount"),
        F.col("_tier").isin(list(rates.keys())).alias("_tier_known"),
    )


def reconciliation_output(recon: DataFrame) -> DataFrame:
    """The published reconciliation columns."""
    return recon.select("affiliate_id", "partner_id", "rebate_month", "expected_amount",
                        "actual_amount", "gap_amount")


def unknown_tier_count() -> Column:
    """`lines`: how many lines have a shop tier outside the rate table or none."""
    return F.count_if(~F.coalesce(F.col("_tier_known"), F.lit(False))).alias("lines")
