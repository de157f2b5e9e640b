"""Typing of decoded sheet rows into the line schema.

Decoded rows carry every cell as text plus the file and the 1-based sheet row
they came from.  :func:`conform_lines` types them leniently (cells that do not
parse become null); :func:`validate_sheet_rows` applies the strict rules a
file must pass to be imported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.cells import plain_decimal, price_ok, quantity_ok, text_cell, whole_number
from ledgerframe.schema import LINE_COLUMNS, TEXT_COLUMNS

KEY_COLUMNS = ["source_file", "sheet_row"]


def typed_columns(rows: DataFrame) -> list:
    """The eight line columns typed leniently from text cells, in stored order."""
    cols = []
    for c in LINE_COLUMNS:
        if c == "Quantity":
            cols.append(whole_number(c).alias(c))
        elif c == "UnitPrice":
            cols.append(plain_decimal(c).alias(c))
        else:
            cols.append(text_cell(c).alias(c))
    return cols


def conform_lines(rows: DataFrame, keys: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Decoded sheet rows typed into the line schema, one output row per input row.

    Leniently (the default), cells that do not parse become null.  With
    ``strict``, the first cell that breaks the strict rules stops the job
    with an error naming its file, sheet row and value.
    """
    keys = KEY_COLUMNS if keys is None else keys
    if not strict:
        return rows.select(*keys, *typed_columns(rows))
    where = F.concat_ws(" ", *[F.coalesce(F.col(k).cast("string"), F.lit("?")) for k in keys])
    bad_quantity = F.concat(F.lit("invalid Quantity at "), where, F.lit(": "), F.coalesce(F.col("Quantity"), F.lit("blank")))
    bad_price = F.concat(F.lit("invalid UnitPrice at "), where, F.lit(": "), F.col("UnitPrice"))
    check = F.when(~quantity_ok("Quantity"), F.raise_error(bad_quantity)).when(
        ~price_ok("UnitPrice"), F.raise_error(bad_price)
    )
    # A filter (unlike an unused column) cannot be pruned away, so every row is checked.
    return rows.where(check.isNull()).select(*keys, *typed_columns(rows))


def validate_sheet_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per sheet row: whether its Quantity and its UnitPrice cells pass the strict rules."""
    keys = KEY_COLUMNS if keys is None else keys
    return rows.select(*keys, quantity_ok("Quantity").alias("quantity_ok"), price_ok("UnitPrice").alias("price_ok"))


_BLANK = "({c} IS NULL OR regexp_matches({c}, '^\\s*$'))"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _text_sql(c: str) -> str:
    return f"CASE WHEN {_BLANK.format(c=c)} THEN NULL ELSE {c} END AS {c}"


_QTY_SQL = (
    "CASE WHEN regexp_matches(" + _TRIM.format(c="Quantity") + ", '^[+-]?\\d+(\\.0*)?$') THEN "
    "TRY_CAST(regexp_extract(" + _TRIM.format(c="Quantity") + ", '^([+-]?\\d+)', 1) AS BIGINT) END"
)
_PRICE_SQL = (
    "CASE WHEN regexp_matches(" + _TRIM.format(c="UnitPrice") + ", '^[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?$') THEN "
    "TRY_CAST(" + _TRIM.format(c="UnitPrice") + " AS DOUBLE) END"
)

CONFORM_LINES_SQL = (
    "SELECT source_file, sheet_row, "
    + ", ".join(_text_sql(c) for c in ["InvoiceNo", "StockCode", "Description"])
    + f", {_QTY_SQL} AS Quantity, "
    + _text_sql("InvoiceDate")
    + f", {_PRICE_SQL} AS UnitPrice, "
    + ", ".join(_text_sql(c) for c in ["CustomerID", "Country"])
    + " FROM sheet_rows"
)

_PRICE_OK_SQL = (
    f"({_BLANK.format(c='UnitPrice')} OR lower({_TRIM.format(c='UnitPrice')}) = 'nan' OR {_PRICE_SQL} IS NOT NULL)"
)

VALIDATE_SHEET_ROWS_SQL = (
    f"SELECT source_file, sheet_row, COALESCE({_QTY_SQL} IS NOT NULL, false) AS quantity_ok, "
    f"COALESCE({_PRICE_OK_SQL}, false) AS price_ok FROM sheet_rows"
)

IMPORT_SHEET_ROWS_SQL = (
    "WITH v AS (" + VALIDATE_SHEET_ROWS_SQL + "), bad AS (SELECT DISTINCT source_file FROM v "
    "WHERE NOT (quantity_ok AND price_ok)), c AS (" + CONFORM_LINES_SQL + ") "
    "SELECT " + ", ".join(LINE_COLUMNS) + " FROM c WHERE source_file NOT IN (SELECT source_file FROM bad)"
)

MERGE_SHEET_ROWS_SQL = "SELECT DISTINCT * FROM (" + CONFORM_LINES_SQL + ") t"

__all__ = ["KEY_COLUMNS", "TEXT_COLUMNS", "conform_lines", "typed_columns", "validate_sheet_rows"]
