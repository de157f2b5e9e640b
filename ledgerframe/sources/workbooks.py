"""Uploaded workbooks as Spark DataFrames: screening, parallel decoding, typing.

The input is a binary-file listing (``path``, ``content``, ...), as returned
by ``spark.read.format("binaryFile").load(folder)``.  Screening is a pure
Spark predicate on the bytes.  Decoding runs the per-file decoder of
:mod:`ledgerframe.sources.xlsx` inside ``mapInPandas``: each task decodes the
files of its partition, so files decode in parallel across the cluster, and
rows leave the decoder in bounded Arrow batches.  A workbook cannot be split,
so one file is the unit of parallelism (Spark's binaryFile source caps a file
at 2 GiB).  The decoder travels with the tasks (pickled by value), so
executors need no installed copy of this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerframe.functions.cells import is_blank, is_nan_text, plain_decimal, whole_number
from ledgerframe.schema import LINE_COLUMNS
from ledgerframe.sources.xlsx import REQUIRED_HEADERS, WorkbookError, iter_first_sheet

ZIP_MAGIC = bytes.fromhex("504B0304")
WORKBOOK_PART = b"xl/workbook.xml"
DECODE_BATCH_ROWS = 10_000

# Decoder output.  Data rows carry a sheet row number.  Every file also gets
# one marker row (null sheet row) saying whether it passed the byte screen,
# whether it was empty and, when it was refused, why.
DECODED_SCHEMA = StructType(
    [StructField("path", StringType(), False), StructField("sheet_row", LongType(), True)]
    + [StructField(c, StringType(), True) for c in LINE_COLUMNS]
    + [
        StructField("screened", BooleanType(), True),
        StructField("empty_file", BooleanType(), True),
        StructField("error", StringType(), True),
    ]
)

NOT_A_WORKBOOK = "not a spreadsheet workbook"


def read_binary_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """List a landing folder with Spark's binaryFile source (zero-byte files are skipped by Spark)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def is_workbook(content: str | Column = "content") -> Column:
    """Screen by bytes: a zip archive (``PK\\x03\\x04``) that names ``xl/workbook.xml``.

    The name of the file plays no part.  A truncated archive can pass the
    screen and still fail to decode.
    """
    c = F.col(content) if isinstance(content, str) else content
    screened = F.startswith(c, F.lit(ZIP_MAGIC)) & F.contains(c, F.lit(WORKBOOK_PART))
    return F.coalesce(screened, F.lit(False))


def classify_files(files: DataFrame) -> DataFrame:
    """Per file: its path and whether its bytes are a spreadsheet workbook."""
    return files.select("path", is_workbook().alias("is_workbook"))


def _decoder(sheet: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _decode_partition(batches, sheet)

    return decode


def _decode_partition(batches: Iterator[pd.DataFrame], sheet: int = 0) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in DECODED_SCHEMA.fields]
    blank = [None] * len(LINE_COLUMNS)
    out: list[list] = []
    for batch in batches:
        for path, length, screened, content in zip(batch["path"], batch["length"], batch["screened"], batch["content"]):
            if length == 0:
                out.append([path, None, *blank, False, True, None])
                continue
            if not screened:
                out.append([path, None, *blank, False, False, NOT_A_WORKBOOK])
                continue
            error = None
            try:
                for sheet_row, values in iter_first_sheet(bytes(content), REQUIRED_HEADERS, sheet):
                    out.append([path, sheet_row, *values, None, None, None])
                    if len(out) >= DECODE_BATCH_ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
            except WorkbookError as exc:
                # Rows already produced for this file stay; the marker refuses the file.
                error = str(exc)
            out.append([path, None, *blank, True, False, error])
    if out:
        yield pd.DataFrame(out, columns=columns)


def decode_workbooks(files: DataFrame, sheet: int = 0) -> DataFrame:
    """Decode the first sheet (or sheet number ``sheet``) of every file of a listing that passes the byte screen.

    The screen runs in Spark; only the bytes of files that pass it reach the
    Python decoder.  Output: one text row per data row (``path``,
    ``sheet_row``, eight cells) plus one marker row per file (null
    ``sheet_row``) with ``screened``, ``empty_file`` and the refusal reason in
    ``error`` (null when the file decoded).
    """
    ship_decoder()
    screened = is_workbook()
    listing = files.select(
        "path",
        F.coalesce(F.col("length"), F.length("content").cast("long")).alias("length"),
        screened.alias("screened"),
        F.when(screened, F.col("content")).alias("content"),
    )
    return listing.mapInPandas(_decoder(sheet), DECODED_SCHEMA)


def ship_decoder() -> None:
    """Send the decoder to the executors with the task, by value.

    Executors then need no installed copy of this package; the decoder and
    the module it uses travel inside the pickled function.
    """
    for name in ("ledgerframe.sources.xlsx", __name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def scan_workbooks(decoded: DataFrame) -> DataFrame:
    """The untyped data rows of workbooks that decoded cleanly: path, sheet row and eight text cells.

    A file whose sheet breaks part-way gives no rows at all: rows the decoder
    streamed out before the failure are dropped by a semi-join with the
    per-file markers (one row per file, small enough for AQE to broadcast).
    """
    clean = decoded.where(F.col("sheet_row").isNull() & F.col("screened") & F.col("error").isNull()).select("path")
    rows = decoded.where(F.col("sheet_row").isNotNull()).join(clean, "path", "left_semi")
    return rows.select("path", "sheet_row", *LINE_COLUMNS)


def read_workbooks(spark: SparkSession, path: str, sheet: int = 0, glob: str | None = None) -> DataFrame:
    """Untyped rows of the first sheet of every workbook under ``path`` (see :func:`scan_workbooks`)."""
    return scan_workbooks(decode_workbooks(read_binary_files(spark, path, glob), sheet))


def file_markers(decoded: DataFrame) -> DataFrame:
    """The one marker row per file of a decoded listing."""
    return decoded.where(F.col("sheet_row").isNull()).select("path", "screened", "empty_file", "error")


def undecodable_files(decoded: DataFrame) -> DataFrame:
    """Files that passed the screen but could not be decoded, with the reason."""
    markers = file_markers(decoded)
    return markers.where(F.col("screened") & F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def typed_workbook_columns() -> list[Column]:
    """Workbook cells typed into the line schema: empty text becomes null, numbers parse leniently."""
    cols = []
    for c in LINE_COLUMNS:
        if c == "Quantity":
            cols.append(whole_number(c).alias(c))
        elif c == "UnitPrice":
            cols.append(plain_decimal(c).alias(c))
        else:
            cols.append(F.when(F.col(c) != "", F.col(c)).alias(c))
    return cols


def row_problem() -> Column:
    """Why a decoded row fails strict typing, or null when it passes."""
    q, p = F.col("Quantity"), F.col("UnitPrice")
    return (
        F.when(is_blank(q), F.lit("blank Quantity"))
        .when(whole_number(q).isNull(), F.concat(F.lit("Quantity is not a whole number: "), q))
        .when(~is_blank(p) & ~is_nan_text(p) & plain_decimal(p).isNull(), F.concat(F.lit("UnitPrice is not numeric: "), p))
    )
