"""Strict imports: a source file is appended whole or refused whole.

The checks run over every row first; per file, the smallest invalid sheet
row is kept as the reason.  Accepted rows are then the rows of files with no
invalid row, found with a join against the per-file verdicts (one row per
file, which AQE broadcasts when it is small).  Nothing is written before all
files have been checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.cells import price_ok, quantity_ok
from ledgerframe.plans.store import append_lines
from ledgerframe.schema import LINE_COLUMNS
from ledgerframe.sources.sheets import conform_lines, validate_sheet_rows


@dataclass
class ImportResult:
    """What an import appended (``accepted``) and which files it refused, with a reason."""

    accepted: DataFrame
    refused: DataFrame


def quarantine(rows: DataFrame) -> DataFrame:
    """Sheet rows that fail the strict rules, with their file, row number, cells and the failing checks."""
    checked = rows.select("*", quantity_ok("Quantity").alias("quantity_ok"), price_ok("UnitPrice").alias("price_ok"))
    return checked.where(~(F.col("quantity_ok") & F.col("price_ok")))


def file_verdicts(rows: DataFrame) -> DataFrame:
    """Per source file: the first invalid sheet row (null when every row passes)."""
    checks = validate_sheet_rows(rows)
    invalid = ~(F.col("quantity_ok") & F.col("price_ok"))
    return checks.groupBy("source_file").agg(F.min(F.when(invalid, F.col("sheet_row"))).alias("first_invalid_row"))


def plan_sheet_import(rows: DataFrame) -> ImportResult:
    """Split decoded sheet rows into typed rows of accepted files and the refused files."""
    verdicts = file_verdicts(rows)
    good_files = verdicts.where(F.col("first_invalid_row").isNull()).select("source_file")
    accepted = conform_lines(rows).join(good_files, "source_file", "left_semi").select(*LINE_COLUMNS)
    refused = verdicts.where(F.col("first_invalid_row").isNotNull()).withColumn(
        "reason", F.concat(F.lit("invalid Quantity or UnitPrice at sheet row "), F.col("first_invalid_row"))
    )
    return ImportResult(accepted=accepted, refused=refused)


def import_sheet_rows(rows: DataFrame, store_path: str, refused_path: str) -> ImportResult:
    """Strictly import decoded rows: append accepted files to the store, list refused files.

    The refused list is written first, then the accepted rows are appended in
    one write, so every file has been checked before anything reaches the store.
    """
    result = plan_sheet_import(rows)
    result.refused.write.mode("append").parquet(refused_path)
    append_lines(result.accepted, store_path)
    return result
