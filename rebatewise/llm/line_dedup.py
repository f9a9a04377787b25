"""Boilerplate lines: those on too large a share of a site's pages.

For every site, the distinct pages that hold a line are divided by all distinct pages
of the site; lines beyond a ratio are cut from the site's pages. Only built-in functions
run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatewise.llm.grouping import spread
from rebatewise.session import materialize

#: At most so many boilerplate lines (about 16 bytes each) are sent to every executor.
BROADCAST_LINES = 500_000


def line_key(line: Column) -> Column:
    """What makes two lines the same: their characters, bar case and edge spaces."""
    return F.xxhash64(F.lower(F.trim(line)))


def page_key(text: Column) -> Column:
    """What makes two pages the same: their whole text; all pages without one are the same."""
    return F.xxhash64(text)


def line_pages(docs: DataFrame, host_col: str, text_col: str, least: int) -> DataFrame:
    """(host, line, n_pages): the distinct pages of a host that hold a line, `least` or more.

    Copies of a page count once; otherwise a page copied often enough would look like
    boilerplate itself.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: F.trim(x) != "")
    held = docs.select(F.col(host_col).alias("host"), page_key(F.col(text_col)).alias("page"),
                       F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"))
    return (held.distinct().groupBy("host", "line").agg(F.count("*").alias("n_pages"))
            .filter(F.col("n_pages") >= least))


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, ratio: float,
                      min_pages: int, parts: int = 16) -> DataFrame:
    """(host, line): the lines on more than `ratio` of their host's distinct pages."""
    counts = line_pages(docs, host_col, text_col, min_pages) \
        .withColumn("part", spread("line", parts=parts))
    pages = docs.select(F.col(host_col).alias("host"), page_key(F.col(text_col)).alias("page")).distinct()
    totals = (pages.groupBy("host").agg(F.count("*").alias("total"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    # Hosts may be NULL; such pages form a site of their own.
    same = counts["host"].eqNullSafe(totals["host"]) & (counts["part"] == totals["part"])
    return counts.join(totals, same).filter(F.col("n_pages") > ratio * F.col("total")) \
        .select(counts["host"], "line")


def without_lines(docs: DataFrame, lines: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """`docs` with `_rest`, its lines bar those that `lines` (host, line) names for its
    host; `_rest` is NULL where the host has none."""
    found = materialize(lines.groupBy("host").agg(F.collect_list("line").alias("_lines"))
                        .withColumnRenamed("host", "_host"), "frequent_lines")
    size = found.agg(F.sum(F.size("_lines"))).first()[0] or 0
    if size <= BROADCAST_LINES:
        joined = docs.join(F.broadcast(found), F.col(host_col).eqNullSafe(F.col("_host")), "left")
    else:
        parts = 64
        dealt = docs.withColumn("_part", spread(text_col, parts=parts))
        every = found.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        joined = dealt.join(every, F.col(host_col).eqNullSafe(F.col("_host"))
                            & (F.col("_part") == F.col("_of")), "left").drop("_part", "_of")
    rest = F.filter(F.split(F.col(text_col), "\n"),
                    lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("_lines"), line_key(x)))
    return joined.withColumn("_rest", F.when(F.col("_lines").isNotNull(), rest)) \
        .drop("_host", "_lines")


def drop_boilerplate(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                     ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """`docs` without the lines that stand on more than `ratio` of their host's pages.

    Copies of a page count once. Lines compare without case and edge spaces; blank lines always stay. A line
    on fewer than `min_pages` pages is never boilerplate, whatever the size of its
    host. Pages without a host form one site; a NULL text stays NULL, and a page
    that held nothing else becomes empty. The result has the columns of `docs` and
    `n_dropped_lines`, which replaces a column of that name.
    """
    docs = docs.drop("n_dropped_lines")
    lines = boilerplate_lines(docs, host_col, text_col, ratio, min_pages)
    rest = without_lines(docs, lines, host_col, text_col)
    text = F.coalesce(F.array_join("_rest", "\n"), F.col(text_col))
    dropped = F.size(F.split(F.col(text_col), "\n")) - F.size("_rest")
    return rest.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.when(F.col("_rest").isNull(), F.lit(0)).otherwise(dropped).cast("int").alias("n_dropped_lines"))
