"""Profiles of delivered values: which forms they take, before anything is cleaned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_pattern(value: Column) -> Column:
    """The form of a text: `9` for a run of digits, `a` for letters, one space for white space."""
    digits = F.regexp_replace(value, "[0-9]+", "9")
    return F.regexp_replace(F.regexp_replace(digits, r"\p{L}+", "a"), r"\p{IsWhite_Space}+", " ")


def feed_value_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per table, text column and pattern: lines, different values, and the first and last of them.

    NULL values form a group of their own. Lines are first counted by value, so that each
    distinct value is matched against the patterns once, however often it was delivered.
    """
    def values(name: str, feed: DataFrame) -> DataFrame:
        texts = [c for c, kind in feed.dtypes if kind == "string"]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in texts])
        return feed.select(F.lit(name).alias("table_name"), F.inline(cells))

    every = reduce(DataFrame.unionByName, [values(n, f) for n, f in feeds.items()])
    counted = every.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("table_name", "column_name", value_pattern(F.col("value")).alias("pattern")).agg(
        F.sum("n").cast("bigint").alias("lines"), F.count("value").alias("distinct_values"),
        F.min("value").alias("least_value"), F.max("value").alias("greatest_value"))
