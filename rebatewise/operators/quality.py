"""Data-quality views: unreadable values, master duplicates, name collisions, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.parse import parse_date, parse_money
from rebatewise.functions.text import clean_id, clean_text, trim_edges
from rebatewise.operators.cleaning import REBATE_RULES

# Delivered text columns that carry a date or money value, and their readers.
READABLE_COLUMNS = {
    "transaction_date": parse_date,
    "net_amount": lambda c: parse_money(c),
    "gross_sales": lambda c: parse_money(c),
}


def unreadable_value_counts(rebate_raw: DataFrame) -> DataFrame:
    """Per column and trimmed text: delivered values that are non-blank but unreadable.

    All three columns are unpivoted in one projection, so the feed is
    scanned once.
    """
    entries = []
    for name, reader in READABLE_COLUMNS.items():
        if name not in rebate_raw.columns:
            continue
        t = clean_text(name)
        bad = t.isNotNull() & reader(t).isNull()
        entries.append(F.when(bad, F.struct(F.lit(name).alias("column_name"),
                                            t.alias("raw_text"))))
    bad = rebate_raw.select(F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull()))
                            .alias("b"))
    return bad.groupBy(F.col("b.column_name").alias("column_name"),
                       F.col("b.raw_text").alias("raw_text")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def duplicate_master_ids(feed: str, raw: DataFrame, key: str) -> DataFrame:
    """Ids found on more than one master line: lines, differing versions, kept line."""
    text = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    others = [c for c in raw.columns if c not in (key, "ingest_seq")]
    cleaned = raw.select(
        clean_id(key).alias("id"),
        *[(trim_edges(c) if c in text else F.col(c)).alias(c) for c in others],
        "ingest_seq",
    )
    return cleaned.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct(F.struct(*others)).cast("bigint").alias("versions"),
        F.min("ingest_seq").alias("kept_ingest_seq"),
    ).where(F.col("lines") > 1).select(F.lit(feed).alias("feed"), "id", "lines", "versions",
                                       "kept_ingest_seq")


def master_duplicate_report(partner_raw: DataFrame, affiliate_raw: DataFrame) -> DataFrame:
    """Repeated ids across both master extracts."""
    return duplicate_master_ids("partner", partner_raw, "partner_id") \
        .unionByName(duplicate_master_ids("affiliate", affiliate_raw, "affiliate_id"))


def shop_name_collisions(affiliate_s: DataFrame) -> DataFrame:
    """Normalised names shared by two or more shop ids in one state.

    The id lists are bounded by the number of shops sharing one name and
    state, which the output itself must list.
    """
    shops = affiliate_s.where(F.col("affiliate_id").isNotNull()
                              & F.col("normalized_name").isNotNull()
                              & F.col("state").isNotNull()) \
        .select("normalized_name", F.upper("state").alias("state"), "affiliate_id").distinct()
    return shops.groupBy("normalized_name", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("shop_count"),
        F.sort_array(F.collect_list("affiliate_id")).alias("affiliate_ids"),
    ).where(F.col("shop_count") >= 2)


def flagged_line_reasons(flagged_lines: DataFrame) -> DataFrame:
    """Every flagged distinct rebate line with the ordered list of rules it broke.

    `flagged_lines` are cleaned lines before de-repeating; the rule flags are
    OR-ed over the copies that collapse into one silver line.
    """
    from rebatewise.operators.cleaning import line_columns
    flags = [r.flag for r in REBATE_RULES]
    per_line = flagged_lines.where(F.col("bad_data_flag")).groupBy(*line_columns(flagged_lines)).agg(
        F.min("batch_id").alias("batch_id"), *[F.max(f).alias(f) for f in flags])
    reasons = F.filter(F.array(*[F.when(F.col(r.flag), F.lit(r.error_type))
                                 for r in REBATE_RULES]), lambda x: x.isNotNull())
    return per_line.select("transaction_id", "affiliate_id", "partner_id", "tran_date", "memo",
                           "net_amount", "batch_id", F.array_distinct(reasons).alias("reasons"))


def exception_counts(ledger: DataFrame) -> DataFrame:
    """Ledger records per source, error type and severity, with distinct row ids."""
    return ledger.groupBy("source", "error_type", "severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("row_id").cast("bigint").alias("distinct_rows"),
    )
