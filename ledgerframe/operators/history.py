"""The cleaned sales history that reports can read in place of the stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.dates import INVOICE_TIME_SQL, invoice_time
from ledgerframe.functions.money import line_amount, money_double
from ledgerframe.operators.quality import DEDUPE_LINES_SQL, dedupe_lines
from ledgerframe.session import new_work_dir


def country_spellings(lines: DataFrame) -> DataFrame:
    """For each exact ``Country`` text, the spelling most lines use for the same country (``Usual``).

    Spellings that differ only in case or white space are one country; ties go
    to the smallest text.
    """
    same = F.lower(F.regexp_replace(F.regexp_replace("Country", r"^\s+|\s+$", ""), r"\s+", " "))
    used = lines.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.count("*").alias("n")).withColumn("same", same)
    usual = used.groupBy("same").agg(F.min(F.struct(-F.col("n"), "Country"))["Country"].alias("Usual"))
    return used.join(usual, "same").select("Country", "Usual")


def checked_lines(documents: DataFrame, whole_invoices: bool = False, product_days: bool = False, in_place: bool = False) -> DataFrame:
    """One document per distinct content, with its invoice time, usual country name and ``Reason``.

    ``whole_invoices``, ``product_days`` and ``in_place`` say how lines are dealt, as in :func:`dedupe_lines`;
    ``product_days`` adds the column ``day``.
    """
    spellings = country_spellings(documents)
    if product_days:
        # Judged first, so that neither unusable lines nor texts needed only to judge them are shuffled.
        judged = judge_lines(documents, spellings)
        return dedupe_lines(judged.withColumn("day", F.to_date("InvoiceTime")), product_days=True)
    return judge_lines(dedupe_lines(documents, whole_invoices, in_place=in_place), spellings)


def judge_lines(lines: DataFrame, spellings: DataFrame) -> DataFrame:
    """Lines with their ``InvoiceTime``, usual country name (``Usual``) and ``Reason``.

    ``Reason`` says why a line can't be used in reports; it is null for good lines.
    """
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "country-spellings")
    # Stored first, so that Spark knows how small they are and needn't deal the lines by country.
    spellings.write.parquet(path)
    spellings = spark.read.schema("Country string, Usual string").parquet(path)
    price = F.col("UnitPrice")
    missing = [F.when(F.col(c).isNull(), f"no {c}") for c in ["InvoiceNo", "StockCode", "Quantity", "UnitPrice"]]
    endless = F.when(F.isnan(price) | (F.abs(price) == float("inf")), "UnitPrice is not finite")
    untimed = F.when(F.col("InvoiceTime").isNull(), "InvoiceDate gives no time")
    return (
        lines.join(spellings, "Country", "left")
        .withColumn("InvoiceTime", invoice_time().cast("timestamp"))
        .withColumn("Reason", F.coalesce(*missing, endless, untimed))
    )


def usable_lines(checked: DataFrame, *more: str) -> DataFrame:
    """The sales history: good lines with typed time, exact amount and unified country, and ``more`` of their columns."""
    return checked.where(F.col("Reason").isNull()).select(
        "_id", "InvoiceNo", "StockCode", "Quantity", "InvoiceTime", "UnitPrice",
        money_double(line_amount()).alias("Amount"), "CustomerID", F.col("Usual").alias("Country"), *more,
    )


def unusable_lines(checked: DataFrame) -> DataFrame:
    """The lines left out of the history as they were stored, each with its ``Reason``."""
    return checked.where(F.col("Reason").isNotNull()).drop("InvoiceTime", "Usual")


SALES_HISTORY_SQL = (
    f"WITH d AS (SELECT *, {INVOICE_TIME_SQL} AS t FROM ({DEDUPE_LINES_SQL})), "
    "u AS (SELECT Country, lower(regexp_replace(trim(Country, ' \t\n\r'), '\\s+', ' ', 'g')) AS same, COUNT(*) AS n "
    "FROM invoice_lines WHERE Country IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT Country, FIRST_VALUE(Country) OVER (PARTITION BY same ORDER BY n DESC, Country) AS Usual FROM u) "
    "SELECT _id, InvoiceNo, StockCode, Quantity, t AS InvoiceTime, UnitPrice, "
    "CAST(Quantity * CAST(UnitPrice AS DECIMAL(18,6)) AS DOUBLE) AS Amount, CustomerID, Usual AS Country "
    "FROM d LEFT JOIN s USING (Country) WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Quantity IS NOT NULL "
    "AND isfinite(UnitPrice) AND t IS NOT NULL"
)
