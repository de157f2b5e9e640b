"""Product quantities, customer spend and the best of each, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import line_amount
from ledgerframe.functions.ranking import keep_max, top_k_with_ties
from ledgerframe.operators._sql import PRICED_LINES_CTE


def product_quantities(lines: DataFrame) -> DataFrame:
    """Net quantity per exact ``StockCode`` (null is one group), returns subtracted."""
    return lines.groupBy("StockCode").agg(F.sum("Quantity").alias("Quantities"))


def _spend(lines: DataFrame, by: list[str]) -> DataFrame:
    """Exact spend per group, rounded to 4 places (still decimal) as ``Total``."""
    return lines.groupBy(*by).agg(F.round(F.try_sum(line_amount()), 4).alias("Total"))


def customer_spend(lines: DataFrame) -> DataFrame:
    """Spend per exact ``CustomerID`` rounded to 4 places; unknown customers are one group."""
    return _spend(lines, ["CustomerID"]).select("CustomerID", F.col("Total").cast("double").alias("Total"))


def top_products(lines: DataFrame) -> DataFrame:
    """Every product code tied for the largest net quantity."""
    return keep_max(product_quantities(lines), "Quantities").select("Quantities", "StockCode")


def top_customers(lines: DataFrame, include_unknown: bool = True) -> DataFrame:
    """Customers tied for the largest rounded spend.

    With ``include_unknown`` the lines without a customer compete as one
    customer (null ``CustomerID``); otherwise they are left out.
    """
    if not include_unknown:
        lines = lines.where(F.col("CustomerID").isNotNull())
    spend = _spend(lines, ["CustomerID"])
    return keep_max(spend, "Total").select(F.col("Total").cast("double").alias("Total"), "CustomerID")


def top_k_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by net quantity with rank <= k; ties at the cut kept."""
    ranked = top_k_with_ties(product_quantities(lines), "Quantities", k)
    return ranked.select("StockCode", "Quantities", "rank")


def top_k_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """Known customers ranked by rounded spend with rank <= k; ties at the cut kept."""
    spend = _spend(lines.where(F.col("CustomerID").isNotNull()), ["CustomerID"])
    ranked = top_k_with_ties(spend, "Total", k)
    return ranked.select("CustomerID", F.col("Total").cast("double").alias("Total"), "rank")


def top_products_by_country(lines: DataFrame) -> DataFrame:
    """Per country, every product code tied for the largest net quantity there."""
    per = lines.groupBy("Country", "StockCode").agg(F.sum("Quantity").alias("Quantities"))
    return keep_max(per, "Quantities", by=["Country"]).select("Country", "StockCode", "Quantities")


def top_customers_by_country(lines: DataFrame) -> DataFrame:
    """Per country, the known customers tied for the largest rounded spend there."""
    spend = _spend(lines.where(F.col("CustomerID").isNotNull()), ["Country", "CustomerID"])
    top = keep_max(spend, "Total", by=["Country"])
    return top.select("Country", "CustomerID", F.col("Total").cast("double").alias("Total"))


_SPEND_CTE = PRICED_LINES_CTE + ", spend AS (SELECT CustomerID, ROUND(SUM(Amount), 4) AS Spend FROM priced GROUP BY CustomerID) "

PRODUCT_QUANTITIES_SQL = (
    "SELECT StockCode, CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines GROUP BY StockCode"
)

CUSTOMER_SPEND_SQL = _SPEND_CTE + "SELECT CustomerID, CAST(Spend AS DOUBLE) AS Total FROM spend"

TOP_PRODUCTS_SQL = (
    "SELECT CAST(SUM(Quantity) AS BIGINT) AS Quantities, StockCode FROM invoice_lines GROUP BY StockCode "
    "HAVING SUM(Quantity) = (SELECT MAX(q) FROM (SELECT SUM(Quantity) AS q FROM invoice_lines GROUP BY StockCode) t)"
)

TOP_CUSTOMERS_SQL = (
    _SPEND_CTE + "SELECT CAST(Spend AS DOUBLE) AS Total, CustomerID FROM spend "
    "WHERE Spend = (SELECT MAX(Spend) FROM spend)"
)

TOP_CUSTOMERS_KNOWN_SQL = (
    _SPEND_CTE + "SELECT CAST(Spend AS DOUBLE) AS Total, CustomerID FROM spend WHERE CustomerID IS NOT NULL "
    "AND Spend = (SELECT MAX(Spend) FROM spend WHERE CustomerID IS NOT NULL)"
)

TOP_K_PRODUCTS_SQL = (
    "SELECT StockCode, Quantities, rank FROM (SELECT StockCode, CAST(SUM(Quantity) AS BIGINT) AS Quantities, "
    "CAST(RANK() OVER (ORDER BY SUM(Quantity) DESC) AS BIGINT) AS rank FROM invoice_lines GROUP BY StockCode "
    "HAVING SUM(Quantity) IS NOT NULL) t WHERE rank <= 10"
)

TOP_K_CUSTOMERS_SQL = (
    _SPEND_CTE + "SELECT CustomerID, CAST(Spend AS DOUBLE) AS Total, rank FROM (SELECT CustomerID, Spend, "
    "CAST(RANK() OVER (ORDER BY Spend DESC) AS BIGINT) AS rank FROM spend "
    "WHERE CustomerID IS NOT NULL AND Spend IS NOT NULL) t WHERE rank <= 10"
)

TOP_PRODUCTS_BY_COUNTRY_SQL = (
    "WITH q AS (SELECT Country, StockCode, CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines "
    "GROUP BY Country, StockCode) SELECT Country, StockCode, Quantities FROM q "
    "WHERE Quantities = (SELECT MAX(Quantities) FROM q q2 WHERE q2.Country IS NOT DISTINCT FROM q.Country)"
)

TOP_CUSTOMERS_BY_COUNTRY_SQL = (
    PRICED_LINES_CTE + ", s AS (SELECT Country, CustomerID, ROUND(SUM(Amount), 4) AS Spend FROM priced "
    "WHERE CustomerID IS NOT NULL GROUP BY Country, CustomerID) "
    "SELECT Country, CustomerID, CAST(Spend AS DOUBLE) AS Total FROM s "
    "WHERE Spend = (SELECT MAX(Spend) FROM s s2 WHERE s2.Country IS NOT DISTINCT FROM s.Country)"
)
