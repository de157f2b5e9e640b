"""Per-line and per-invoice money: amounts, totals, price ratios, summaries, basket sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import line_amount, money_double, price6
from ledgerframe.operators._sql import PRICED_LINES_CTE


def with_amount(lines: DataFrame, name: str = "Amount") -> DataFrame:
    """Add the exact line amount ``Quantity x UnitPrice`` (decimal) as ``name``."""
    return lines.withColumn(name, line_amount())


def line_amounts(lines: DataFrame) -> DataFrame:
    """Money amount of every line, repeated lines included; null when a factor is null."""
    return lines.select("InvoiceNo", "StockCode", money_double(line_amount()).alias("Amount"))


def invoice_sums(lines: DataFrame) -> DataFrame:
    """Per exact ``InvoiceNo``: exact money amount, summed quantity and exact summed unit price.

    One aggregate serves both :func:`invoice_totals` and
    :func:`invoice_price_ratio`; a caller that needs both can compute it once.
    """
    return lines.groupBy("InvoiceNo").agg(
        F.try_sum(line_amount()).alias("__amount"),
        F.sum("Quantity").alias("Quantities"),
        F.try_sum(price6()).alias("__prices"),
    )


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """Invoice money totals from :func:`invoice_sums`."""
    return sums.select("InvoiceNo", money_double(F.col("__amount")).alias("Total"))


def ratios_from_sums(sums: DataFrame) -> DataFrame:
    """Summed prices over summed quantities from :func:`invoice_sums`; null on a zero or null sum."""
    prices = money_double(F.col("__prices"))
    return sums.select(
        "InvoiceNo",
        "Quantities",
        prices.alias("Prices"),
        F.try_divide(prices, F.col("Quantities").cast("double")).alias("Ratio"),
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Unrounded sum of line amounts per exact ``InvoiceNo`` (null is one group)."""
    return lines.groupBy("InvoiceNo").agg(money_double(F.try_sum(line_amount())).alias("Total"))


def invoice_price_ratio(lines: DataFrame) -> DataFrame:
    """Summed unit prices over summed quantities per invoice, as the original report computed it.

    The ratio is not weighted by quantity (see :func:`invoice_average_price`);
    it is null when either sum is null or the quantities cancel to zero.
    """
    sums = lines.groupBy("InvoiceNo").agg(
        F.sum("Quantity").alias("Quantities"),
        F.try_sum(price6()).alias("__prices"),
    )
    return ratios_from_sums(sums)


def invoice_average_price(lines: DataFrame) -> DataFrame:
    """Quantity-weighted average unit price per invoice over its priced lines."""
    sums = lines.groupBy("InvoiceNo").agg(
        F.try_sum(line_amount()).alias("__amount"),
        F.sum(F.when(F.col("UnitPrice").isNotNull(), F.col("Quantity"))).alias("__units"),
    )
    return sums.select(
        "InvoiceNo",
        F.try_divide(money_double(F.col("__amount")), F.col("__units").cast("double")).alias("AveragePrice"),
    )


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, distinct products, units, money total, cancellation flag."""
    summary = lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.countDistinct("StockCode").alias("Products"),
        F.sum("Quantity").alias("Quantities"),
        money_double(F.try_sum(line_amount())).alias("Total"),
    )
    return summary.withColumn(
        "is_cancellation", F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """How many invoices hold each number of distinct products (cancellations included)."""
    per_invoice = (
        lines.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.countDistinct("StockCode").alias("products"))
    )
    return per_invoice.groupBy("products").agg(F.count(F.lit(1)).alias("invoices"))


LINE_AMOUNTS_SQL = PRICED_LINES_CTE + "SELECT InvoiceNo, StockCode, CAST(Amount AS DOUBLE) AS Amount FROM priced"

INVOICE_TOTALS_SQL = (
    PRICED_LINES_CTE + "SELECT InvoiceNo, CAST(SUM(Amount) AS DOUBLE) AS Total FROM priced GROUP BY InvoiceNo"
)

INVOICE_PRICE_RATIO_SQL = (
    PRICED_LINES_CTE
    + "SELECT InvoiceNo, CAST(SUM(Quantity) AS BIGINT) AS Quantities, CAST(SUM(Price) AS DOUBLE) AS Prices, "
    "CAST(SUM(Price) AS DOUBLE) / NULLIF(SUM(Quantity), 0) AS Ratio FROM priced GROUP BY InvoiceNo"
)

INVOICE_AVERAGE_PRICE_SQL = (
    PRICED_LINES_CTE + "SELECT InvoiceNo, CAST(SUM(Amount) AS DOUBLE) "
    "/ NULLIF(SUM(CASE WHEN Price IS NOT NULL THEN Quantity END), 0) AS AveragePrice "
    "FROM priced GROUP BY InvoiceNo"
)

INVOICE_SUMMARY_SQL = (
    PRICED_LINES_CTE + "SELECT InvoiceNo, COUNT(*) AS Lines, COUNT(DISTINCT StockCode) AS Products, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantities, CAST(SUM(Amount) AS DOUBLE) AS Total, "
    "COALESCE(starts_with(InvoiceNo, 'C'), false) AS is_cancellation FROM priced GROUP BY InvoiceNo"
)

BASKET_SIZES_SQL = (
    "SELECT products, COUNT(*) AS invoices FROM (SELECT InvoiceNo, COUNT(DISTINCT StockCode) AS products "
    "FROM invoice_lines WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo) t GROUP BY products"
)


DOCUMENT_SCHEMA = (
    "InvoiceNo string, InvoiceTime timestamp, CustomerID string, Country string, Total double, "
    "Lines array<struct<StockCode: string, Description: string, Quantity: bigint, UnitPrice: double, Amount: double>>"
)


def invoice_documents(history: DataFrame) -> DataFrame:
    """One nested document per invoice: its earliest time, usual customer and country, total and lines.

    ``history`` holds the cleaned sales with their ``Description``.  Lines are
    in the order in which they were stored; ties for customer and country go
    to the smallest text.
    """
    fields = ["StockCode", "Description", "Quantity", "UnitPrice", "Amount"]
    lines = F.array_sort(F.collect_list(F.struct("_id", *fields)))
    return history.groupBy("InvoiceNo").agg(
        F.min("InvoiceTime").alias("InvoiceTime"),
        F.mode("CustomerID", True).alias("CustomerID"),
        F.mode("Country", True).alias("Country"),
        money_double(F.try_sum(line_amount())).alias("Total"),
        F.transform(lines, lambda line: F.struct(*(line[f].alias(f) for f in fields))).alias("Lines"),
    )
