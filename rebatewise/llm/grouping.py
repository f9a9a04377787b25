"""Helpers for grouped work in which one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(*cols: str, parts: int) -> Column:
    """A part number from 0 that depends only on the row's own values, so a retried
    task deals its rows out in the same way."""
    return F.pmod(F.xxhash64(*cols), F.lit(parts)).cast("int")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], by: str,
                parts: int = 64) -> DataFrame:
    """`rows` with the columns of their group, without gathering a large group in one task.

    `groups` has one row per key. It is first joined to the (key, part) pairs
    that occur, at most `parts` per key; the rows then join on key and part, so a
    group spreads over that many tasks. Rows without a group get NULLs. `by` names
    the column whose value picks a row's part.
    """
    dealt = rows.withColumn("_part", spread(by, parts=parts))
    placed = dealt.select(*keys, "_part").distinct().join(groups, keys)
    return dealt.join(placed, [*keys, "_part"], "left").drop("_part")
