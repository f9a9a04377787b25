"""Bronze to silver cleaning: trim, type, validate, deduplicate.

Bad lines are flagged and kept (`bad_data_flag`); every failed rule of every
delivered line, repeats included, is also logged to the exception ledger.
Validation runs before deduplication so each copy of a bad line is logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.hashing import fingerprint
from rebatewise.functions.parse import month_of, parse_date, parse_money
from rebatewise.functions.text import clean_id, clean_text, strip_float_suffix, trim_edges
from rebatewise.operators.headers import first_present, normalize_headers
from rebatewise.operators.ledger import Rule, any_broken, ledger_records

# Alternative names a delivered column may carry, first match wins.
TIER_ALIASES = ("program_tier_id_tier", "program_tier", "sponsor_tier", "paint_sponsor")
REBATE_RENAMES = {"trandate": "tran_date", "netamount": "net_amount"}
REBATE_DATE_ALIASES = ("transaction_date", "tran_date")
#: When the rebate was granted, a second date that only some feeds carry.
REBATE_DATE = "rebate_date"
REBATE_FINGERPRINT_COLUMNS = ("transaction_id", "partner_id", "memo", "net_amount")

PARTNER_RULES = (Rule("_null_partner_id", "null_partner_id", "HIGH", "partner_id"),)
AFFILIATE_RULES = (Rule("_null_affiliate_id", "null_affiliate_id", "HIGH", "affiliate_id"),)
REBATE_RULES = (
    Rule("_null_affiliate_id", "null_affiliate_id", "HIGH", "affiliate_id"),
    Rule("_null_partner_id", "null_partner_id", "HIGH", "partner_id"),
    Rule("_bad_date", "bad_date", "HIGH", "tran_date"),
    Rule("_bad_rebate_date", "bad_date", "HIGH", "rebate_date"),
    Rule("_negative_amount", "negative_amount", "MEDIUM", "net_amount"),
    Rule("_unrecognized_partner", "unrecognized_partner", "MEDIUM", "partner_id"),
)

# The columns that decide whether two cleaned rebate lines are the same line; see `line_columns`.
REBATE_LINE_KEY = ["transaction_id", "affiliate_id", "partner_id", "tran_date", "memo",
                   "net_amount", "gross_sales", "bad_data_flag"]


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def _master_fingerprint(df: DataFrame, source: str) -> Column:
    """Row id of a master line: over the key texts that it shares with rebate lines (a
    partner id), else over all its trimmed texts."""
    return fingerprint(source, [c for c in REBATE_FINGERPRINT_COLUMNS if c in df.columns],
                       _text_columns(df))


def keep_first(df: DataFrame, key: str, order: str = "ingest_seq") -> DataFrame:
    """One line per key: the one with the smallest `order`; NULL keys form one group.

    Written as a min-of-struct aggregate rather than a ranking window, so it
    combines partially before the shuffle: a key that holds a third of all
    lines still reduces on the map side instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]]) \
        .select(*df.columns)


def _clean_master(raw: DataFrame, key: str) -> DataFrame:
    df = normalize_headers(raw)
    out = []
    for c in df.columns:
        if c == key:
            out.append(clean_id(c).alias(c))
        elif c in _text_columns(df):
            out.append(clean_text(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def partner_lines(raw: DataFrame) -> DataFrame:
    """Cleaned partner master lines, one per delivered line, with rule flags and row ids."""
    df = normalize_headers(raw)
    if "partner_id" not in df.columns:
        return _clean_master(df, "partner_id").withColumn(
            "row_id", fingerprint("partner", [], _text_columns(df))
        ).withColumn("_null_partner_id", F.lit(False))
    with_id = df.select(*df.columns, _master_fingerprint(df, "partner").alias("row_id"))
    out = with_id.select(
        *[(clean_id(c) if c == "partner_id" else trim_edges(c) if c in _text_columns(df)
           else F.col(c)).alias(c) for c in df.columns],
        "row_id",
    )
    return out.withColumn("_null_partner_id", F.col("partner_id").isNull())


def silver_partner(raw: DataFrame) -> DataFrame:
    """Clean partner master: trimmed texts, keyless lines flagged, first line per id kept."""
    lines = partner_lines(raw)
    if "partner_id" not in lines.columns:
        return lines.drop("row_id", "_null_partner_id").withColumn("bad_data_flag", F.lit(False))
    flagged = lines.withColumn("bad_data_flag", any_broken(PARTNER_RULES)) \
        .drop("row_id", "_null_partner_id")
    return keep_first(flagged, "partner_id")


def affiliate_lines(raw: DataFrame) -> DataFrame:
    """Cleaned shop master lines, one per delivered line, with rule flags and row ids."""
    df = normalize_headers(raw)
    tier = first_present(df, TIER_ALIASES)
    text_cols = _text_columns(df)
    with_id = df.select(*df.columns, _master_fingerprint(df, "affiliate").alias("row_id"))
    cols = []
    for c in df.columns:
        if c in ("affiliate_id", "parent_id"):
            cols.append(clean_id(c).alias(c))
        elif c == tier:
            cols.append(clean_text(c).alias("program_tier"))
        elif c in text_cols:
            cols.append(clean_text(c).alias(c))
        else:
            cols.append(F.col(c))
    out = with_id.select(*cols, "row_id")
    for missing in ("affiliate_id", "affiliate_name", "parent_id", "state", "program_tier"):
        if missing not in out.columns:
            out = out.withColumn(missing, F.lit(None).cast("string"))
    return out.withColumn("_null_affiliate_id", F.col("affiliate_id").isNull())


def silver_affiliate(raw: DataFrame) -> DataFrame:
    """Clean shop master: first line per shop, unified parent and normalised name."""
    lines = affiliate_lines(raw)
    flagged = lines.withColumn("bad_data_flag", any_broken(AFFILIATE_RULES)) \
        .drop("row_id", "_null_affiliate_id")
    kept = keep_first(flagged, "affiliate_id")
    lead = ["affiliate_id", "affiliate_name", "parent_id", "state", "program_tier",
            "ingest_seq", "bad_data_flag"]
    rest = [c for c in kept.columns if c not in lead]
    return kept.select(
        *[c for c in lead if c in kept.columns], *rest,
        F.coalesce("parent_id", "affiliate_id").alias("unified_parent_id"),
        F.lower("affiliate_name").alias("normalized_name"),
    )


def valid_partner_ids(silver_partner_df: DataFrame) -> DataFrame:
    """Distinct non-NULL partner ids of the cleaned partner master."""
    return silver_partner_df.where(F.col("partner_id").isNotNull()) \
        .select(F.col("partner_id").alias("_valid_partner_id")).distinct()


def _rebate_layout(raw: DataFrame) -> tuple[DataFrame, str | None]:
    df = normalize_headers(raw)
    df = df.toDF(*[REBATE_RENAMES.get(c, c) for c in df.columns])
    return df, first_present(df, REBATE_DATE_ALIASES)


def rebate_row_id(raw: DataFrame, trimmed: bool = False) -> Column:
    """`rebate_<16 hex>` over the trimmed delivered key texts (`.0` kept).

    Hashes transaction id, partner id, memo and amount, skipping blank ones;
    when all are blank, the shop id and date text instead. Copies of a line
    share the id, and a rerun gives the same ids.
    """
    df, date_col = _rebate_layout(raw)
    return fingerprint(
        "rebate",
        [c for c in REBATE_FINGERPRINT_COLUMNS if c in df.columns],
        [c for c in ("affiliate_id", date_col) if c and c in df.columns],
        trimmed=trimmed,
    )


def rebate_lines(raw: DataFrame, partner_ids: DataFrame | None) -> DataFrame:
    """Cleaned, typed rebate lines, one per delivered line, with rule flags.

    `partner_ids` holds the valid partner ids (`_valid_partner_id`); when it
    is None or empty the unknown-partner rule is skipped. The id set is joined,
    not collected: Spark broadcasts it when its measured size is small and
    shuffles otherwise.

    Texts are trimmed once in their own projection; every later expression
    reads the trimmed columns, so no value is trimmed twice per line.
    """
    df, date_col = _rebate_layout(raw)
    text_cols = ["transaction_id", "affiliate_id", "partner_id", "memo", "net_amount",
                 "gross_sales"]
    has_rebate_date = REBATE_DATE in df.columns
    text_cols += [c for c in (date_col, REBATE_DATE if has_rebate_date else None) if c]
    trimmed = df.select(
        *[(trim_edges(c) if c in df.columns else F.lit(None).cast("string")).alias(c)
          for c in dict.fromkeys(text_cols)],
        (F.col("batch_id") if "batch_id" in df.columns else F.lit(None).cast("bigint"))
        .alias("batch_id"),
    )

    def nonblank(c: str | None) -> Column:
        return F.nullif(F.col(c), F.lit("")) if c else F.lit(None).cast("string")

    def id_text(c: str) -> Column:
        return F.nullif(strip_float_suffix(c), F.lit(""))

    date_text, rebate_date_text = nonblank(date_col), nonblank(REBATE_DATE if has_rebate_date else None)
    lines = trimmed.select(
        nonblank("transaction_id").alias("transaction_id"),
        id_text("affiliate_id").alias("affiliate_id"),
        id_text("partner_id").alias("partner_id"),
        *([parse_date(rebate_date_text, trimmed=True).alias(REBATE_DATE)] if has_rebate_date else []),
        parse_date(date_text, trimmed=True).alias("tran_date"),
        nonblank("memo").alias("memo"),
        parse_money(nonblank("net_amount")).alias("net_amount"),
        parse_money(nonblank("gross_sales")).alias("gross_sales"),
        "batch_id",
        date_text.isNotNull().alias("_has_date_text"),
        rebate_date_text.isNotNull().alias("_has_rebate_date_text"),
        rebate_row_id(df, trimmed=True).alias("row_id"),
    )
    lines = lines.select(
        *[c for c in lines.columns if not c.startswith("_has_")],
        F.col("affiliate_id").isNull().alias("_null_affiliate_id"),
        F.col("partner_id").isNull().alias("_null_partner_id"),
        (F.col("_has_date_text") & F.col("tran_date").isNull()).alias("_bad_date"),
        (F.col("_has_rebate_date_text") & F.col(REBATE_DATE).isNull() if has_rebate_date
         else F.lit(False)).alias("_bad_rebate_date"),
        F.coalesce(F.col("net_amount") < 0, F.lit(False)).alias("_negative_amount"),
    )
    # The rule is skipped when the partner master has no valid id at all. That
    # is a property of the small master table, settled with a one-row probe
    # rather than a cross join carried through the fact's plan.
    if partner_ids is None or not partner_ids.take(1):
        return lines.withColumn("_unrecognized_partner", F.lit(False))
    joined = lines.join(partner_ids, lines.partner_id == partner_ids._valid_partner_id, "left")
    return joined.withColumn(
        "_unrecognized_partner",
        F.col("partner_id").isNotNull() & F.col("_valid_partner_id").isNull(),
    ).drop("_valid_partner_id")


def flag_rebate_lines(lines: DataFrame) -> DataFrame:
    """Adds `bad_data_flag`: true when any rebate rule failed."""
    return lines.withColumn("bad_data_flag", any_broken(REBATE_RULES))


def line_columns(lines: DataFrame) -> list[str]:
    """The columns in which two equal lines agree: REBATE_LINE_KEY, and the rebate date if there."""
    return [*REBATE_LINE_KEY, *[c for c in lines.columns if c == REBATE_DATE]]


def collapse_repeats(flagged: DataFrame, run_ts: Column,
                     extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct cleaned line; its batch is the smallest delivering batch.

    Exact repeats inside a file and resent files collapse here. The grouping
    key has line-level cardinality and combines map-side, so a hot shop or
    partner does not concentrate the shuffle.
    """
    aggs = [F.min("batch_id").alias("batch_id")]
    for name, expr in (extra_aggs or {}).items():
        aggs.append(expr.alias(name))
    dated = [REBATE_DATE] if REBATE_DATE in flagged.columns else []
    distinct = flagged.groupBy(*line_columns(flagged)).agg(*aggs)
    extra = list((extra_aggs or {}).keys())
    return distinct.select(
        "transaction_id", "affiliate_id", "partner_id", *dated, "tran_date", "memo", "net_amount",
        "gross_sales", "batch_id", "bad_data_flag",
        (month_of(REBATE_DATE) if dated else F.lit(None).cast("string")).alias("rebate_month"),
        month_of("tran_date").alias("tran_month"),
        run_ts.cast("timestamp").alias("load_timestamp"),
        *extra,
    )


def silver_rebate(raw: DataFrame, silver_partner_df: DataFrame | None, run_ts: Column
                  ) -> DataFrame:
    """Typed, validated, de-repeated rebate lines with month columns."""
    ids = valid_partner_ids(silver_partner_df) if silver_partner_df is not None else None
    return collapse_repeats(flag_rebate_lines(rebate_lines(raw, ids)), run_ts)


def rebate_exceptions(raw: DataFrame, silver_partner_df: DataFrame | None,
                      detected_at: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    """Ledger records of the rebate feed, one per delivered line and failed rule."""
    ids = valid_partner_ids(silver_partner_df) if silver_partner_df is not None else None
    return ledger_records(rebate_lines(raw, ids), REBATE_RULES, "rebate", detected_at, extra)


def partner_exceptions(raw: DataFrame, detected_at: Column) -> DataFrame:
    lines = partner_lines(raw)
    return ledger_records(lines, PARTNER_RULES, "partner", detected_at)


def affiliate_exceptions(raw: DataFrame, detected_at: Column) -> DataFrame:
    return ledger_records(affiliate_lines(raw), AFFILIATE_RULES, "affiliate", detected_at)


def silver_exception_ledger(partner_raw: DataFrame, affiliate_raw: DataFrame,
                            rebate_raw: DataFrame, detected_at: Column) -> DataFrame:
    """All silver-stage records of the three feeds, before any deduplication."""
    sp = silver_partner(partner_raw)
    return partner_exceptions(partner_raw, detected_at) \
        .unionByName(affiliate_exceptions(affiliate_raw, detected_at)) \
        .unionByName(rebate_exceptions(rebate_raw, sp, detected_at))
