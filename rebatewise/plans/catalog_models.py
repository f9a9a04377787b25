"""The reporting models as views and tables of Spark's catalog.

Raw tables and models are found by name, so that any SQL tool of the platform can use them.
Staged and classified models are views over their sources and always current; what
dashboards read often is stored as tables, which the next build replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebatewise.functions.parse import DATE_FORMATS, MART_MONEY, MONEY_NOISE
from rebatewise.functions.text import WHITESPACE_CHARS
from rebatewise.operators import marts
from rebatewise.operators.headers import first_present
from rebatewise.sources.feeds import CatalogFeeds

SOURCES = ("rebate_feed", "affiliate_feed", "partner_feed")
VIEWS = ("stg_transactions", "stg_affiliates", "stg_partners", "int_affiliates", "int_partners",
         "int_rebates")
TABLES = ("dim_partners", "fact_rebate_payouts", "mart_affiliate_summary")


def _literal(text: str) -> str:
    return "'" + "".join(f"\\u{ord(c):04x}" for c in text) + "'"


def _trim(column: str) -> str:
    return f"btrim({column}, {_literal(WHITESPACE_CHARS)})"


def _date(column: str) -> str:
    tries = [f"to_date(try_to_timestamp({_trim(column)}, {_literal(f)}))" for f in DATE_FORMATS]
    return f"coalesce({', '.join(tries)})"


def _cents(column: str) -> str:
    return f"try_cast(translate({_trim(column)}, {_literal(MONEY_NOISE)}, '') AS {MART_MONEY})"


def view_statements(feeds: CatalogFeeds, schema: str) -> dict[str, str]:
    """What each view selects, from the raw tables or from another view of `schema`."""
    tier = first_present(feeds.delivered("affiliate_feed"), marts.TIER_ALIASES)
    return {
        "stg_transactions": f"""
            SELECT CAST(transaction_id AS STRING), CAST(affiliate_id AS STRING), CAST(partner_id AS STRING),
                   {_date("transaction_date")} AS transaction_date, CAST(memo AS STRING),
                   {_cents("net_amount")} AS net_amount
            FROM {feeds.tables["rebate_feed"]}""",
        "stg_affiliates": f"""
            SELECT CAST(affiliate_id AS STRING), CAST(affiliate_name AS STRING), CAST(parent_id AS STRING),
                   CAST(state AS STRING), CAST({tier or "NULL"} AS STRING) AS program_tier, ingest_seq
            FROM {feeds.tables["affiliate_feed"]}""",
        "stg_partners": f"""
            SELECT CAST(partner_id AS STRING), CAST(partner_name AS STRING), CAST(partner_type AS STRING),
                   ingest_seq
            FROM {feeds.tables["partner_feed"]}""",
        "int_affiliates": f"""
            SELECT affiliate_id, upper({_trim("affiliate_name")}) AS affiliate_name, parent_id,
                   upper({_trim("state")}) AS state, upper({_trim("program_tier")}) AS program_tier, ingest_seq
            FROM {schema}.stg_affiliates""",
        "int_partners": f"""
            SELECT partner_id, upper({_trim("partner_name")}) AS partner_name,
                   upper({_trim("partner_type")}) AS partner_type, ingest_seq
            FROM {schema}.stg_partners""",
        # Of lines with one identity the latest-dated stays, then the one with the least shop id.
        "int_rebates": f"""
            WITH kept AS (
              SELECT transaction_id, partner_id, memo, net_amount,
                     min(struct(transaction_date IS NULL AS undated, -unix_date(transaction_date) AS age,
                                affiliate_id IS NULL AS shopless, affiliate_id, transaction_date)) AS line
              FROM {schema}.stg_transactions
              GROUP BY transaction_id, partner_id, memo, net_amount)
            SELECT md5(concat_ws('-', coalesce(transaction_id, ''), coalesce(partner_id, ''), coalesce(memo, '')))
                     AS unique_key,
                   transaction_id, line.affiliate_id, partner_id, line.transaction_date,
                   year(line.transaction_date) AS transaction_year,
                   month(line.transaction_date) AS transaction_month, memo, net_amount,
                   CASE WHEN net_amount IS NULL THEN 'null_amount' WHEN net_amount < 0 THEN 'negative_amount'
                        WHEN net_amount = 0 THEN 'zero_amount' WHEN memo IS NULL THEN 'null_memo'
                        WHEN partner_id IS NULL THEN 'null_partner' END AS exception_type,
                   exception_type IS NOT NULL AS is_exception
            FROM kept""",
    }


def build_models(spark: SparkSession, feeds: CatalogFeeds, schema: str, folder: str) -> DataFrame:
    """Publishes all nine models in `schema`; returns (model, kind, row_count).

    `feeds` names the raw tables. The files of stored tables lie below `folder`, each table in its
    own. A rerun replaces the models.
    """
    feeds.require(SOURCES)
    for name, statement in view_statements(feeds, schema).items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {statement}")

    def model(name: str) -> DataFrame:
        return spark.table(f"{schema}.{name}")

    def store(name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(f"{schema}.{name}")

    store("dim_partners", model("int_partners"))
    store("fact_rebate_payouts", marts.payout_fact(model("int_rebates")))
    store("mart_affiliate_summary", marts.affiliate_summary_mart(
        model("int_affiliates"), model("int_rebates"), model("dim_partners")))
    return spark.createDataFrame(
        [(name, kind, model(name).count()) for kind, names in (("view", VIEWS), ("table", TABLES))
         for name in names], "model string, kind string, row_count bigint")
