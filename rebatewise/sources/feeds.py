"""Readers for the delivered feeds and for written layers.

Bronze feeds are read with every business column as text; typing happens in
the cleaning operators so that a bad value is flagged, not lost at read time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rebatewise.functions.text import snake_case
from rebatewise.session import read_in_small_parts

FEEDS = ("partner_feed", "affiliate_feed", "rebate_feed", "feed_batches")

#: Columns that aren't business texts, with their types.
BOOKKEEPING = {"ingest_seq": "bigint", "batch_id": "bigint", "received_at": "timestamp"}

#: How delivered CSV files are read: quotes are doubled inside quoted texts, which may hold line
#: breaks and keep their edge spaces. An empty field is NULL and a quoted empty one a blank text,
#: so `nullValue` is a text that never occurs. Files must agree on their header.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "encoding": "UTF-8", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\x00\x00", "mode": "PERMISSIVE", "enforceSchema": "false",
}
_MALFORMED = "_malformed"


class MissingInputError(FileNotFoundError):
    """Raised before any write when a required input table is absent."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's (Hadoop) file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _typed(df: DataFrame) -> DataFrame:
    """Every column as text, except load bookkeeping."""
    def typed(c: str, kind: str) -> Column:
        wanted = BOOKKEEPING.get(snake_case(c), "string")
        if wanted == "string":
            return F.col(f"`{c}`").cast("string").alias(c)
        return F.col(f"`{c}`").try_cast(wanted).alias(c) if kind == "string" else F.col(f"`{c}`")

    return df.select([typed(c, kind) for c, kind in df.dtypes])


class Feeds(ABC):
    """Where the delivered feeds come from. Jobs and queries take any of these."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Whether the feed is there."""

    @abstractmethod
    def delivered(self, name: str) -> DataFrame:
        """The feed as it was delivered."""

    def read(self, name: str) -> DataFrame:
        """The feed with every column but load bookkeeping as text."""
        return _typed(self.delivered(name))

    def require(self, names: Iterable[str]) -> None:
        """Fails before any work starts if one of the feeds is missing."""
        missing = [n for n in names if not self.exists(n)]
        if missing:
            raise MissingInputError(f"missing input tables in {self}: {', '.join(missing)}")

    def malformed(self, names: Iterable[str]) -> DataFrame | None:
        """(feed, line, values_read) of lines that don't fit their header, if the source can tell."""
        return None


class ParquetFeeds(Feeds):
    """Feeds stored as `<name>.parquet` in one folder."""

    suffix = "parquet"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def __str__(self) -> str:
        return self.folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.suffix}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def delivered(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class CsvFeeds(ParquetFeeds):
    """Feeds delivered as CSV files with a header: `<name>.csv`, a file or a folder of files.

    Nothing is guessed: an id like `5001.0` stays text, and so does `NA` unless `null_tokens` names
    it. Lines with too few or too many values are kept as far as they can be read, and
    `malformed` lists them. A master extract without `ingest_seq` gets it from the order
    of its lines and file names. One file is read by one task, since texts may hold line breaks;
    large feeds come as many files.
    """

    suffix = "csv"

    def __init__(self, spark: SparkSession, folder: str, null_tokens: Iterable[str] = ()) -> None:
        super().__init__(spark, folder)
        self.null_tokens = list(null_tokens)

    def _lines(self, name: str) -> tuple[DataFrame, list[str]]:
        reader = self.spark.read.options(**CSV_OPTIONS)
        columns = reader.csv(self.path(name)).columns
        schema = StructType([StructField(c, StringType()) for c in [*columns, _MALFORMED]])
        return reader.option("columnNameOfCorruptRecord", _MALFORMED).schema(schema) \
            .csv(self.path(name)), columns

    def delivered(self, name: str) -> DataFrame:
        lines, columns = self._lines(name)
        values = [F.col(f"`{c}`") for c in columns]
        if self.null_tokens:
            values = [F.when(~v.isin(self.null_tokens), v).alias(c)
                      for v, c in zip(values, columns, strict=True)]
        if name in ("partner_feed", "affiliate_feed") and "ingest_seq" not in map(snake_case, columns):
            return self._numbered(lines, values, columns)
        return lines.select(values)

    @staticmethod
    def _numbered(lines: DataFrame, values: list[Column], columns: list[str]) -> DataFrame:
        """The lines with ingest_seq: the file's place by name, then the line's place in it."""
        in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        placed = lines.select(*values, F.col("_metadata.file_path").alias("_file"), in_task.alias("_at"))
        # One row per delivered file of a master extract.
        files = placed.select("_file").distinct() \
            .withColumn("_n", F.row_number().over(Window.orderBy("_file")) - 1)
        return placed.join(files, "_file").select(
            *[F.col(f"`{c}`") for c in columns],
            (F.shiftleft(F.col("_n").cast("bigint"), 33) + F.col("_at")).alias("ingest_seq"))

    def malformed(self, names: Iterable[str]) -> DataFrame | None:
        def of(name: str) -> DataFrame:
            lines, columns = self._lines(name)
            read = F.size(F.array_compact(F.array(*[F.col(f"`{c}`") for c in columns])))
            return lines.where(F.col(_MALFORMED).isNotNull()).select(
                F.lit(name).alias("feed"), F.col(_MALFORMED).alias("line"), read.alias("values_read"))

        return reduce(DataFrame.union, [of(n) for n in names])


class CatalogFeeds(Feeds):
    """Feeds that are tables or views of Spark's catalog, by the names given for them."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, str]) -> None:
        super().__init__(spark)
        self.tables = dict(tables)

    def __str__(self) -> str:
        return f"the catalog ({', '.join(self.tables.values())})"

    def exists(self, name: str) -> bool:
        return name in self.tables and self.spark.catalog.tableExists(self.tables[name])

    def delivered(self, name: str) -> DataFrame:
        return self.spark.table(self.tables[name])


def feeds_of(spark: SparkSession, source: str | Feeds) -> Feeds:
    """The source itself, or the Parquet feeds of the folder that a text names."""
    read_in_small_parts(spark)
    return source if isinstance(source, Feeds) else ParquetFeeds(spark, source)


def read_feed(spark: SparkSession, source: str | Feeds, name: str) -> DataFrame:
    """A delivered feed with every column except load bookkeeping as text."""
    return feeds_of(spark, source).read(name)


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written Parquet table read with declared types.

    A missing table gives an empty table of that schema, so downstream jobs
    still produce their (empty) outputs with stable columns.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)
