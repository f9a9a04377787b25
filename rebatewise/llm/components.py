"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.grouping import join_groups
from rebatewise.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; component is its least member.

    `links` has two id columns, `a` and `b`; direction, repeats and self-links
    don't matter. Links are rewritten in rounds until each points from a node to the
    least node of its component: first every node hands its larger neighbours to its
    least neighbour, then its smaller ones. A node with very many links is spread
    over several tasks, and links never leave the executors.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct(), "links")
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        up = join_groups(both.filter("b > a"), least, ["a"], by="b") \
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = join_groups(up, least, ["a"], by="b").filter("b != m") \
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(down.union(least).distinct(), "links")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(roots.select("node", F.col("node").alias("component")))
