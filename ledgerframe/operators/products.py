"""Product questions: revenue, returns, canonical descriptions and reach across countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import line_amount, money_double
from ledgerframe.operators._sql import PRICED_LINES_CTE


def product_revenue(lines: DataFrame) -> DataFrame:
    """Unrounded money total and line count per exact product code; returns reduce revenue."""
    return lines.groupBy("StockCode").agg(
        money_double(F.try_sum(line_amount())).alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Units sold, units returned (<= 0) and ``-Returned / Sold`` per product code."""
    q = F.col("Quantity")
    per = lines.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("Sold"),
        F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("Returned"),
    )
    return per.withColumn(
        "ReturnRate", F.try_divide(-F.col("Returned").cast("double"), F.col("Sold").cast("double"))
    )


def product_descriptions(lines: DataFrame) -> DataFrame:
    """One canonical description per product code and the number of distinct descriptions.

    The canonical one is carried by the most rows; ties go to the smallest
    text in code-point order.  Counting happens per (code, description) first,
    so a code with millions of lines reduces to a handful of rows before the
    choice is made.
    """
    counted = (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    choice = F.when(
        F.col("Description").isNotNull(), F.struct((-F.col("n")).alias("neg_rows"), F.col("Description").alias("d"))
    )
    return counted.groupBy("StockCode").agg(
        F.min(choice)["d"].alias("Description"),
        F.count("Description").alias("Variants"),
    )


def product_country_spread(lines: DataFrame) -> DataFrame:
    """Distinct countries (exact text) and distinct known customers per product code."""
    buyers = lines.select("StockCode", "Country", "CustomerID").distinct()
    return buyers.groupBy("StockCode").agg(
        F.countDistinct("Country").alias("Countries"),
        F.countDistinct("CustomerID").alias("Customers"),
    )


def product_variants(lines: DataFrame) -> DataFrame:
    """Units per variant of the products that come in several.

    A code is five digits, alone or with one variant letter in either case;
    spaces around it don't count.  Only base codes with two variants or more
    (the bare code is one, with an empty letter) are listed.
    """
    code = F.upper(F.trim("StockCode"))
    coded = lines.select(code.alias("code"), "Quantity").where(F.col("code").rlike(r"^[0-9]{5}[A-Z]?\z"))
    base, variant = F.substring("code", 1, 5), F.substring("code", 6, 1)
    units = coded.groupBy(base.alias("BaseCode"), variant.alias("Variant")).agg(F.sum("Quantity").alias("Quantities"))
    several = units.groupBy("BaseCode").agg(F.count("*").alias("n")).where(F.col("n") >= 2).select("BaseCode")
    return units.join(several, "BaseCode", "left_semi")


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Class A, B or C of each product by its part in revenue, for deciding what to keep in stock.

    Products are A while those that earn more make up less than 80% of all
    positive revenue, B below 95%, and C from there on or without revenue.
    """
    revenue = lines.where(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(F.try_sum(line_amount()).alias("exact"))
    # One row for each distinct revenue of the catalogue, which doesn't grow with the lines.
    earned = revenue.where(F.col("exact") > 0).groupBy("exact").agg(F.sum("exact").alias("part"))
    more = Window.orderBy(F.desc("exact")).rowsBetween(Window.unboundedPreceding, -1)
    above = earned.select(F.col("exact").alias("value"), F.coalesce(F.sum("part").over(more), F.lit(0)).alias("above"), F.sum("part").over(Window.partitionBy()).alias("total"))
    part = F.col("above") * 100
    letter = F.when(part < F.col("total") * 80, "A").when(part < F.col("total") * 95, "B").otherwise("C")
    return revenue.join(above, F.col("exact") == F.col("value"), "left").select("StockCode", money_double(F.col("exact")).alias("Revenue"), letter.alias("Class"))


PRODUCT_REVENUE_SQL = (
    PRICED_LINES_CTE + "SELECT StockCode, CAST(SUM(Amount) AS DOUBLE) AS Revenue, COUNT(*) AS Lines "
    "FROM priced GROUP BY StockCode"
)

RETURNS_BY_PRODUCT_SQL = (
    "SELECT StockCode, Sold, Returned, -Returned / NULLIF(Sold, 0) AS ReturnRate FROM ("
    "SELECT StockCode, CAST(SUM(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Sold, "
    "CAST(SUM(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Returned "
    "FROM invoice_lines GROUP BY StockCode) t"
)

PRODUCT_DESCRIPTIONS_SQL = (
    "WITH c AS (SELECT StockCode, Description, COUNT(*) AS n FROM invoice_lines WHERE StockCode IS NOT NULL "
    "GROUP BY StockCode, Description), r AS (SELECT StockCode, Description, ROW_NUMBER() OVER "
    "(PARTITION BY StockCode ORDER BY n DESC, Description) AS rn FROM c WHERE Description IS NOT NULL) "
    "SELECT s.StockCode, r.Description, s.Variants FROM (SELECT StockCode, COUNT(Description) AS Variants "
    "FROM c GROUP BY StockCode) s LEFT JOIN r ON r.StockCode = s.StockCode AND r.rn = 1"
)

PRODUCT_COUNTRY_SPREAD_SQL = (
    "SELECT StockCode, COUNT(DISTINCT Country) AS Countries, COUNT(DISTINCT CustomerID) AS Customers "
    "FROM invoice_lines GROUP BY StockCode"
)
