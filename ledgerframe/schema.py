"""Schemas of the line store and of the raw inputs it is built from."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight business columns of one invoice line, in stored order.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "InvoiceDate", "CustomerID", "Country"]

LINE_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType(), True),
        StructField("StockCode", StringType(), True),
        StructField("Description", StringType(), True),
        StructField("Quantity", LongType(), True),
        StructField("InvoiceDate", StringType(), True),
        StructField("UnitPrice", DoubleType(), True),
        StructField("CustomerID", StringType(), True),
        StructField("Country", StringType(), True),
    ]
)

# A stored document: the line plus its insertion id (24 hex digits whose first
# eight are the insertion time in epoch seconds, so text order is insertion order).
DOCUMENT_SCHEMA = StructType([StructField("_id", StringType(), False)] + LINE_SCHEMA.fields)

# A decoded workbook row before typing: every cell is text.
SHEET_ROW_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("sheet_row", LongType(), False),
    ]
    + [StructField(c, StringType(), True) for c in LINE_COLUMNS]
)

# The shape of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)
