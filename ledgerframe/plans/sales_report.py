"""From uploaded workbooks to the monthly sales report in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import line_amount, money_double
from ledgerframe.operators.history import country_spellings, judge_lines
from ledgerframe.plans.store import read_store
from ledgerframe.plans.workbook_imports import import_workbooks


def monthly_country_sales(checked: DataFrame) -> DataFrame:
    """Invoices, units and money total per month and country over the good lines of ``checked``."""
    good = checked.where(F.col("Reason").isNull())
    number = F.col("InvoiceNo")
    sale = F.when(~number.startswith("C") & ~number.startswith("A"), number)
    return good.groupBy(F.date_format("InvoiceTime", "yyyy-MM").alias("month"), F.col("Usual").alias("Country")).agg(
        F.count_distinct(sale).alias("Invoices"),
        F.sum("Quantity").alias("Quantities"),
        money_double(F.try_sum(line_amount())).alias("Total"),
    )


def uploads_to_sales_report(files: DataFrame, work_dir: str) -> DataFrame:
    """Import all workbooks of a listing, set unusable lines aside and report sales per month and country.

    Writes under ``work_dir``: ``verdicts`` (each file's status; bad files are
    refused whole, with a reason), ``lines`` (the line store), ``quarantine``
    (lines that no report can use, with a reason) and ``report``, which is
    returned.  Equal lines count once, so uploading a file again changes nothing.
    """
    spark = files.sparkSession
    import_workbooks(files, f"{work_dir}/lines", work_dir)
    distinct = read_store(spark, f"{work_dir}/lines").distinct()
    judge_lines(distinct, country_spellings(distinct)).write.parquet(f"{work_dir}/checked")
    checked = spark.read.parquet(f"{work_dir}/checked")
    checked.where(F.col("Reason").isNotNull()).drop("InvoiceTime", "Usual").write.parquet(f"{work_dir}/quarantine")
    monthly_country_sales(checked).write.parquet(f"{work_dir}/report")
    return spark.read.parquet(f"{work_dir}/report")
