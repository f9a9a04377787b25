"""Column-name normalisation and alias resolution for delivered feeds.

Names are plan metadata, not data, so this work happens on the driver while
the plan is built; no rows are touched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from rebatewise.functions.text import snake_case


class HeaderCollisionError(ValueError):
    """Two delivered columns normalise to the same name."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form; reject collisions."""
    names = [snake_case(c) for c in df.columns]
    dup = [n for n, k in Counter(names).items() if k > 1]
    if dup:
        raise HeaderCollisionError(f"columns collide after normalisation: {dup}")
    return df.toDF(*names)


def first_present(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """The first alias that names a column of `df`, or None."""
    cols = set(df.columns)
    for a in aliases:
        if a in cols:
            return a
    return None


HEADER_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("raw_name", StringType(), False),
    StructField("normalized_name", StringType(), False),
    StructField("collides", BooleanType(), False),
])


def header_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per delivered column: its snake_case name and whether it collides."""
    rows = []
    for table, df in tables.items():
        names = [snake_case(c) for c in df.columns]
        counts = Counter(names)
        rows.extend((table, raw, norm, counts[norm] > 1) for raw, norm in zip(df.columns, names))
    return spark.createDataFrame(rows, HEADER_REPORT_SCHEMA)
