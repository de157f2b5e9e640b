"""Scan of the stored line collection.

The collection is read with the fixed document schema instead of inferring
types from a sample, so a scan never costs an extra pass and a column that is
null in every sampled row still has its declared type.  Any Spark file or
table format works (Parquet by default, JSON lines for document exports);
Parquet gets column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.schema import DOCUMENT_SCHEMA, LINE_COLUMNS, LINE_SCHEMA


def _load(reader, path: str | None) -> DataFrame:
    return reader.load(path) if path is not None else reader.load()


def read_documents(spark: SparkSession, path: str | None = None, format: str = "parquet", **options: str) -> DataFrame:
    """The stored documents: ``_id`` plus the eight line columns.

    ``path`` may be omitted for sources configured entirely by options (a
    database connector, for instance).
    """
    return _load(spark.read.format(format).schema(DOCUMENT_SCHEMA).options(**options), path)


def read_lines(spark: SparkSession, path: str | None = None, format: str = "parquet", **options: str) -> DataFrame:
    """The eight business columns of every stored line, values exactly as stored."""
    reader = spark.read.format(format).options(**options)
    if format in ("parquet", "json", "orc", "csv", "avro"):
        # Declaring the document schema keeps _id optional in the source and
        # lets the projection below prune it from the scan.
        return _load(reader.schema(DOCUMENT_SCHEMA), path).select(*LINE_COLUMNS)
    return _load(reader.schema(LINE_SCHEMA), path).select(*LINE_COLUMNS)


def scan_documents(documents: DataFrame) -> DataFrame:
    """The eight business columns of a document frame; ``_id`` is dropped."""
    return documents.select(*LINE_COLUMNS)


SCAN_DOCUMENTS_SQL = (
    "SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"
)
