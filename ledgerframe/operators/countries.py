"""Country questions: the country list, one country's products, spend and price bins per country.

One-country operators compare the bare ``Country`` column with a literal so
the filter reaches the Parquet scan (and partition pruning, when the store is
laid out by country).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import line_amount, money_double
from ledgerframe.operators._sql import PRICED_LINES_CTE
from ledgerframe.operators.prices import price_bin, price_bin_bounds


def _in_country(country: str) -> Column:
    return F.col("Country") == F.lit(country)


def country_counts(lines: DataFrame) -> DataFrame:
    """Every exact ``Country`` value with its line count; the null country counts 0."""
    return lines.groupBy("Country").agg(F.count("Country").alias("Lines"))


def country_exists(lines: DataFrame, country: str) -> DataFrame:
    """One row: whether any line has exactly this ``Country`` (case-sensitive, untrimmed).

    The scan stops at the first match: the filter is pushed to the source and
    only one row passes the limit.
    """
    hit = lines.where(_in_country(country)).select(F.lit(1).alias("hit")).limit(1)
    return hit.agg((F.count(F.lit(1)) > 0).alias("Found"))


def country_product_lines(lines: DataFrame, country: str) -> DataFrame:
    """Product code and quantity of every line shipped to ``country``, not aggregated."""
    return lines.where(_in_country(country)).select("StockCode", "Quantity")


def _distribution(lines: DataFrame, by: list[str]) -> DataFrame:
    q = F.col("Quantity")
    return lines.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("Sold"),
        F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("Returned"),
        F.sum(q).alias("Quantities"),
    )


def country_product_distribution(lines: DataFrame, country: str) -> DataFrame:
    """Per product in one country: units sold, units returned (<= 0) and the net.

    These are the stacked bars of the country's product chart: positive
    quantities stack up, negative ones down.
    """
    return _distribution(lines.where(_in_country(country)), ["StockCode"])


def country_product_distribution_all(lines: DataFrame) -> DataFrame:
    """Sold, returned and net units per (Country, StockCode) for every country in one pass."""
    return _distribution(lines, ["Country", "StockCode"])


def country_spend(lines: DataFrame) -> DataFrame:
    """Per country: unrounded money total, distinct invoices and distinct known customers.

    Lines shrink to one row for each invoice and customer before anything is counted.
    """
    invoices = lines.groupBy("Country", "InvoiceNo", "CustomerID").agg(F.try_sum(line_amount()).alias("amount"))
    return invoices.groupBy("Country").agg(
        money_double(F.sum("amount")).alias("Total"),
        F.countDistinct("InvoiceNo").alias("Invoices"),
        F.countDistinct("CustomerID").alias("Customers"),
    )


def country_price_histogram(lines: DataFrame, width: float = 5) -> DataFrame:
    """Net quantity per fixed-width unit-price bin, separately for every country."""
    binned = lines.where(F.col("UnitPrice").isNotNull()).select(
        "Country", price_bin(width).alias("Bin"), "Quantity"
    )
    per = binned.groupBy("Country", "Bin").agg(F.sum("Quantity").alias("Quantities"))
    return per.select("Country", "Bin", *price_bin_bounds(width), "Quantities")


COUNTRY_COUNTS_SQL = "SELECT Country, COUNT(Country) AS Lines FROM invoice_lines GROUP BY Country"

COUNTRY_EXISTS_SQL = "SELECT COUNT(*) > 0 AS Found FROM invoice_lines WHERE Country = 'France'"

COUNTRY_PRODUCT_LINES_SQL = "SELECT StockCode, Quantity FROM invoice_lines WHERE Country = 'France'"

COUNTRY_PRODUCT_DISTRIBUTION_SQL = (
    "SELECT StockCode, CAST(SUM(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Sold, "
    "CAST(SUM(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Returned, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines WHERE Country = 'France' GROUP BY StockCode"
)

COUNTRY_PRODUCT_DISTRIBUTION_ALL_SQL = (
    "SELECT Country, StockCode, CAST(SUM(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Sold, "
    "CAST(SUM(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Returned, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines GROUP BY Country, StockCode"
)

COUNTRY_SPEND_SQL = (
    PRICED_LINES_CTE + "SELECT Country, CAST(SUM(Amount) AS DOUBLE) AS Total, COUNT(DISTINCT InvoiceNo) AS Invoices, "
    "COUNT(DISTINCT CustomerID) AS Customers FROM priced GROUP BY Country"
)

COUNTRY_PRICE_HISTOGRAM_SQL = (
    PRICED_LINES_CTE + "SELECT Country, Bin, CAST(Bin * 5 AS DOUBLE) AS BinStart, CAST((Bin + 1) * 5 AS DOUBLE) AS BinEnd, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM (SELECT Country, CAST(FLOOR(Price / 5) AS BIGINT) AS Bin, "
    "Quantity FROM priced WHERE Price IS NOT NULL) t GROUP BY Country, Bin"
)
