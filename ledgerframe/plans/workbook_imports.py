"""Imports of uploaded workbooks into the line store.

:func:`import_workbooks` screens, decodes and checks every file before it
writes anything: decoded rows are staged once (which also cuts the lineage,
so no file is decoded twice), per-file verdicts are computed from the staged
rows, the refused files are listed with a reason, and the rows of accepted
files are appended to the store in one write.

:func:`import_new_workbooks` adds a ledger so that a sequence of runs over a
landing folder imports each path at most once, even across stops and
restarts.  Each run writes its accepted rows under its own run folder first
and then commits one ledger entry per file; readers see only rows of runs
whose ledger entry exists, so a file's rows appear all together or not at
all, and a run stopped before its ledger commit is simply redone.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerframe.functions.dates import invoice_time
from ledgerframe.functions.money import line_amount, money_double
from ledgerframe.plans.store import append_lines
from ledgerframe.schema import LINE_COLUMNS, LINE_SCHEMA
from ledgerframe.sources.workbooks import (
    DECODED_SCHEMA,
    decode_workbooks,
    file_markers,
    read_binary_files,
    row_problem,
    scan_workbooks,
    typed_workbook_columns,
)

LEDGER_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("status", StringType(), False),
        StructField("reason", StringType(), True),
        StructField("run_id", StringType(), False),
        StructField("committed_ns", LongType(), False),
    ]
)


@dataclass
class WorkbookImport:
    """Rows accepted by an import and the per-file verdicts (path, status, reason)."""

    accepted: DataFrame
    verdicts: DataFrame


def stage_decoded(files: DataFrame, staging_path: str) -> DataFrame:
    """Decode the screened files once into a staging table and return it, read back."""
    decode_workbooks(files).write.mode("overwrite").parquet(staging_path)
    return files.sparkSession.read.schema(DECODED_SCHEMA).parquet(staging_path)


def file_verdicts(decoded: DataFrame) -> DataFrame:
    """Per file: ``imported``, ``refused`` (with a reason) or ``skipped`` (zero bytes).

    Computed from the staged decoder output alone, so no file's bytes are read twice.
    """
    issue = F.when(row_problem().isNotNull(), F.struct(F.col("sheet_row"), row_problem().alias("why")))
    first_issue = (
        decoded.where(F.col("sheet_row").isNotNull()).groupBy("path").agg(F.min(issue).alias("issue"))
    )
    markers = file_markers(decoded)
    joined = markers.join(first_issue, "path", "left")
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(
        F.col("issue").isNotNull(), F.concat(F.lit("sheet row "), F.col("issue.sheet_row"), F.lit(": "), F.col("issue.why"))
    )
    status = (
        F.when(F.col("empty_file"), F.lit("skipped"))
        .when(reason.isNotNull(), F.lit("refused"))
        .otherwise(F.lit("imported"))
    )
    return joined.select("path", status.alias("status"), F.when(~F.col("empty_file"), reason).alias("reason"))


def accepted_rows(decoded: DataFrame, verdicts: DataFrame, keep_path: bool = False) -> DataFrame:
    """Typed rows of the files whose verdict is ``imported``."""
    good = verdicts.where(F.col("status") == "imported").select("path")
    rows = decoded.where(F.col("sheet_row").isNotNull()).join(good, "path", "left_semi")
    extra = ["path"] if keep_path else []
    return rows.select(*extra, *typed_workbook_columns())


def import_workbooks(files: DataFrame, store_path: str, work_dir: str) -> WorkbookImport:
    """Import every workbook of a listing into the store, refusing bad files whole.

    Writes ``work_dir/decoded`` (staging), ``work_dir/verdicts`` (every file
    with its status and reason) and appends the accepted rows to ``store_path``.
    """
    spark = files.sparkSession
    decoded = stage_decoded(files, f"{work_dir}/decoded")
    verdicts_path = f"{work_dir}/verdicts"
    file_verdicts(decoded).write.mode("overwrite").parquet(verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    accepted = accepted_rows(decoded, verdicts)
    append_lines(accepted, store_path)
    return WorkbookImport(accepted=accepted, verdicts=verdicts)


class WorkbookLedger:
    """A landing-folder importer that remembers which paths it has imported or refused.

    Layout under ``root``: ``ledger/`` (one entry per processed path),
    ``rows/run_id=<id>/`` (accepted rows of each run, with their path) and
    ``work/<id>/`` (staging of each run).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self.rows_path = f"{self.root}/rows"

    def ledger(self) -> DataFrame:
        """Committed ledger entries; empty before the first run."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def pending(self, files: DataFrame) -> DataFrame:
        """Files of the listing whose path has no ledger entry yet.

        Only paths meet the ledger.  The new ones are stored, so Spark knows
        their size and, when they are few, finds their files without shuffling
        any contents.
        """
        stored = f"{self.root}/pending/{uuid.uuid4().hex}"
        files.select("path").join(self.ledger().select("path"), "path", "left_anti").write.parquet(stored)
        new = self.spark.read.schema("path string").parquet(stored)
        return files.join(new, "path", "left_semi")

    def run(self, files: DataFrame) -> str:
        """Import the pending files of ``files``; returns the run id."""
        run_id = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        pending = self.pending(files)
        decoded = stage_decoded(pending, f"{self.root}/work/{run_id}/decoded")
        verdicts_path = f"{self.root}/work/{run_id}/verdicts"
        file_verdicts(decoded).write.mode("overwrite").parquet(verdicts_path)
        verdicts = self.spark.read.parquet(verdicts_path)
        rows = accepted_rows(decoded, verdicts, keep_path=True)
        rows.write.mode("overwrite").parquet(f"{self.rows_path}/run_id={run_id}")
        # The ledger commit makes the run's rows visible; until it lands, they are not.
        # A file that is still empty stays out of the ledger, to be imported once it is complete.
        entries = verdicts.where(F.col("status") != "skipped").select(
            "path", "status", "reason", F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("committed_ns")
        )
        entries.write.mode("append").parquet(self.ledger_path)
        return run_id

    def run_folder(self, folder: str, glob: str | None = None, max_files: int = 100_000) -> str | None:
        """Import new files of a landing folder, reading the bytes of new files only.

        The folder is listed without file contents (Spark's binaryFile source
        reads bytes only when they are selected), the listing is matched
        against the ledger, and only the paths not seen before are read, in
        steps of at most ``max_files`` until none is left.  Returns the id of
        the last run, or None when nothing is new.
        """
        run_id = None
        while True:
            listing = read_binary_files(self.spark, folder, glob).where(F.col("length") > 0).select("path")
            new = listing.join(self.ledger().select("path"), "path", "left_anti")
            # Spark reads paths as patterns, so characters with a meaning there are escaped.
            paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", r["path"]) for r in new.orderBy("path").limit(max_files).collect()]
            if not paths:
                return run_id
            run_id = self.run(self.spark.read.format("binaryFile").load(paths))

    def imported_rows(self) -> DataFrame:
        """Rows of committed imports, each file's rows from the run that committed it."""
        schema = StructType([StructField("path", StringType(), True)] + LINE_SCHEMA.fields).add("run_id", StringType())
        try:
            rows = self.spark.read.schema(schema).parquet(self.rows_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], LINE_SCHEMA)
            raise
        committed = self.ledger().where(F.col("status") == "imported").select("path", "run_id")
        return rows.join(committed, ["path", "run_id"], "left_semi").select(*LINE_COLUMNS)

    def refused(self) -> DataFrame:
        """Refused paths with their reason."""
        return self.ledger().where(F.col("status") == "refused").select("path", "reason")


def upload_delays(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per decoded workbook: its upload time, the newest invoice time inside it and the delay in days.

    Uploads can arrive weeks after the invoices they hold; this measures by
    how much, per file, using the invoice times the sheet rows spell.
    """
    times = (
        scan_workbooks(decoded)
        .groupBy("path")
        .agg(F.max(invoice_time()).cast("timestamp").alias("newest_invoice"), F.count(F.lit(1)).alias("rows"))
    )
    uploads = files.select("path", F.col("modificationTime").alias("uploaded"))
    joined = uploads.join(times, "path", "inner")
    delay = (F.unix_timestamp("uploaded") - F.unix_timestamp("newest_invoice")) / 86400.0
    return joined.select("path", "uploaded", "newest_invoice", "rows", delay.alias("delay_days"))


def import_summary(decoded: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per file of a listing: status, reason, decoded data rows and the money total imported.

    ``Total`` is the exact sum of line amounts of the file's typed rows when
    the file is imported, and null when it is refused or skipped.
    """
    typed = scan_workbooks(decoded).select("path", *typed_workbook_columns())
    amounts = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("Rows"), F.try_sum(line_amount()).alias("__total")
    )
    joined = verdicts.join(amounts, "path", "left")
    total = F.when(F.col("status") == "imported", money_double(F.col("__total")))
    return joined.select(
        "path", "status", "reason", F.coalesce(F.col("Rows"), F.lit(0)).alias("Rows"), total.alias("Total")
    )
