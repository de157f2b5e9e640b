"""Export of results as JSON records: one JSON object per row, null fields left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_json_records(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as a JSON object, keys in column order."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def write_json_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each row as one JSON line of text files in the folder ``path``."""
    to_json_records(df).write.mode(mode).text(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines records written by :func:`write_json_records` back as text values."""
    return spark.read.text(path)


PRODUCT_QUANTITY_RECORDS_SQL = (
    "WITH q AS (SELECT StockCode, CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines GROUP BY StockCode) "
    "SELECT CAST(CASE WHEN StockCode IS NULL AND Quantities IS NULL THEN '{}' "
    "WHEN StockCode IS NULL THEN json_object('Quantities', Quantities) "
    "WHEN Quantities IS NULL THEN json_object('StockCode', StockCode) "
    "ELSE json_object('StockCode', StockCode, 'Quantities', Quantities) END AS VARCHAR) AS value FROM q"
)
