"""Persistent line tables: an append-only store, a country-partitioned store and a keyed merge table.

All tables are plain Spark file tables (Parquet by default) written through
Spark's commit protocol, so a failed or retried task never leaves partial
files behind in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerframe.schema import LINE_COLUMNS, LINE_SCHEMA
from ledgerframe.streaming.sinks import latest_base, latest_per_key, mark_base, read_batches


def append_lines(lines: DataFrame, path: str | None = None, format: str = "parquet", **options: str) -> None:
    """Append the eight line columns to the table at ``path``; nothing is deduplicated.

    ``path`` may be omitted for sinks configured entirely by options.
    """
    writer = lines.select(*LINE_COLUMNS).write.format(format).mode("append").options(**options)
    writer.save(path) if path is not None else writer.save()


def read_store(spark: SparkSession, path: str | None = None, format: str = "parquet", **options: str) -> DataFrame:
    """Read a line table written by :func:`append_lines` with the fixed line schema."""
    reader = spark.read.format(format).schema(LINE_SCHEMA).options(**options)
    table = reader.load(path) if path is not None else reader.load()
    return table.select(*LINE_COLUMNS)


COUNTRY_KEY = "country_key"


def _country_key(country: Column) -> Column:
    """The country as a partition value that keeps null and empty text apart."""
    return F.coalesce(F.concat(F.lit("is "), country), F.lit("none"))


def store_lines_by_country(lines: DataFrame, path: str, mode: str = "append", max_records_per_file: int = 0) -> None:
    """Write lines to a table partitioned by exact ``Country``, null and empty text apart.

    The ``rebalance`` hint shuffles rows by country and lets AQE size the
    write tasks: a country holding a large share of all lines is split over
    several tasks of the advisory partition size, and small countries are
    coalesced, so each task writes few, well-sized files instead of one small
    file per country per input split.  ``max_records_per_file`` caps file size.
    """
    keyed = lines.select(*LINE_COLUMNS, _country_key(F.col("Country")).alias(COUNTRY_KEY))
    writer = keyed.hint("rebalance", COUNTRY_KEY).write.mode(mode).partitionBy(COUNTRY_KEY)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def read_country(spark: SparkSession, path: str, country: str) -> DataFrame:
    """Lines of one exact country from a country-partitioned table; only that partition is read."""
    schema = StructType([*LINE_SCHEMA.fields, StructField(COUNTRY_KEY, StringType())])
    table = spark.read.schema(schema).parquet(path)
    return table.where(F.col(COUNTRY_KEY) == _country_key(F.lit(country))).select(*LINE_COLUMNS)


class MergeTable:
    """A table keyed by some columns that accepts upserts.

    Each merge appends the incoming rows as a new commit (a partition
    ``commit=<number>``, one more than the last one stored); nothing already written is rewritten, so a
    merge costs only the size of its input.  Reading keeps, per key, the row
    of the latest commit: a replaced key shows its new row, a new key appears,
    and no key is ever deleted.  Merging the same rows again changes nothing
    that a reader sees.  :meth:`compact` folds the log into one commit so that
    reads stop scanning the history.
    """

    COMMIT = "commit"

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _next_commit(self) -> int:
        log = read_batches(self.spark, self.path)
        return 1 + ((log.agg(F.max(self.COMMIT)).first()[0] or 0) if log is not None else 0)

    def merge(self, rows: DataFrame) -> None:
        commit = self._next_commit()
        incoming = rows.dropDuplicates(self.keys).withColumn(self.COMMIT, F.lit(commit))
        incoming.write.mode("append").partitionBy(self.COMMIT).parquet(self.path)

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField(self.COMMIT, LongType())]))
        log = reader.parquet(self.path)
        base = latest_base(self.spark, self.path)
        if base is not None:
            # Commits before the latest compaction are folded into it; partition pruning skips them.
            log = log.where(F.col(self.COMMIT) >= F.lit(base))
        return latest_per_key(log, self.keys, self.COMMIT)

    def compact(self) -> None:
        """Fold every commit so far into one new commit; later reads skip the older ones.

        Nothing is deleted.  If compaction stops before its marker is written,
        the new commit only repeats the current rows and reads stay correct.
        """
        commit = self._next_commit()
        current = self.read().withColumn(self.COMMIT, F.lit(commit))
        current.write.mode("append").partitionBy(self.COMMIT).parquet(self.path)
        mark_base(self.spark, self.path, commit)


_LINE_SELECT = (
    "SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"
)

APPEND_TWICE_SQL = f"{_LINE_SELECT} UNION ALL {_LINE_SELECT}"

FRANCE_LINES_SQL = f"{_LINE_SELECT} WHERE Country = 'France'"
