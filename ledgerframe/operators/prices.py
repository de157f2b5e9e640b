"""Price questions: quantity at each exact price, fixed-width price histograms, price ranges.

Bins are ``[k*w, (k+1)*w)`` with ``k = floor(price / w)`` computed in
decimal, so 0.3 falls in bin 3 at width 0.1 (double division would say 2).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerframe.functions.dates import INVOICE_TIME_SQL, invoice_time
from ledgerframe.functions.money import price6
from ledgerframe.operators._sql import PRICED_LINES_CTE


def _width(width: float | int | str | Decimal) -> Column:
    w = Decimal(str(width))
    if w <= 0:
        raise ValueError("bin width must be positive")
    return F.lit(str(w)).cast(DecimalType(18, 6))


def price_bin(width: float | int | str | Decimal = 5, price: str = "UnitPrice") -> Column:
    """The bin number ``floor(price / width)``, exact in decimal; null for a null price."""
    return F.floor(price6(price) / _width(width)).cast("bigint")


def price_bin_bounds(width: float | int | str | Decimal = 5, bin_col: str = "Bin") -> list[Column]:
    """``BinStart`` and ``BinEnd`` of a bin number column, as doubles."""
    w = _width(width)
    k = F.col(bin_col).cast(DecimalType(20, 0))
    return [(k * w).cast("double").alias("BinStart"), ((k + 1) * w).cast("double").alias("BinEnd")]


def quantity_by_price(lines: DataFrame) -> DataFrame:
    """Net quantity at each exact unit price (null price is one group)."""
    return lines.groupBy("UnitPrice").agg(F.sum("Quantity").alias("Quantities"))


def price_histogram(lines: DataFrame, width: float = 5) -> DataFrame:
    """Number of distinct unit prices per bin, as the price chart plotted them.

    The chart was fed the distinct prices of :func:`quantity_by_price`, so a
    bin's height is how many different prices fall in it, not how many units.
    """
    prices = lines.where(F.col("UnitPrice").isNotNull()).select("UnitPrice").distinct()
    per = prices.groupBy(price_bin(width).alias("Bin")).agg(F.count(F.lit(1)).alias("DistinctPrices"))
    return per.select("Bin", *price_bin_bounds(width), "DistinctPrices")


def price_histogram_weighted(lines: DataFrame, width: float = 5) -> DataFrame:
    """Net quantity sold per price bin; bins over all priced lines conserve their quantity."""
    binned = lines.where(F.col("UnitPrice").isNotNull()).select(price_bin(width).alias("Bin"), "Quantity")
    per = binned.groupBy("Bin").agg(F.sum("Quantity").alias("Quantities"))
    return per.select("Bin", *price_bin_bounds(width), "Quantities")


def product_price_ranges(lines: DataFrame) -> DataFrame:
    """Lowest, highest and number of distinct unit prices per product code."""
    return lines.groupBy("StockCode").agg(
        F.min("UnitPrice").alias("MinPrice"),
        F.max("UnitPrice").alias("MaxPrice"),
        F.countDistinct("UnitPrice").alias("DistinctPrices"),
    )


QUANTITY_BY_PRICE_SQL = (
    "SELECT UnitPrice, CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM invoice_lines GROUP BY UnitPrice"
)

PRICE_HISTOGRAM_SQL = (
    PRICED_LINES_CTE + "SELECT Bin, CAST(Bin * 5 AS DOUBLE) AS BinStart, CAST((Bin + 1) * 5 AS DOUBLE) AS BinEnd, "
    "COUNT(DISTINCT UnitPrice) AS DistinctPrices FROM (SELECT CAST(FLOOR(Price / 5) AS BIGINT) AS Bin, UnitPrice "
    "FROM priced WHERE Price IS NOT NULL) t GROUP BY Bin"
)

PRICE_HISTOGRAM_WEIGHTED_SQL = (
    PRICED_LINES_CTE + "SELECT Bin, CAST(Bin * 5 AS DOUBLE) AS BinStart, CAST((Bin + 1) * 5 AS DOUBLE) AS BinEnd, "
    "CAST(SUM(Quantity) AS BIGINT) AS Quantities FROM (SELECT CAST(FLOOR(Price / 5) AS BIGINT) AS Bin, Quantity "
    "FROM priced WHERE Price IS NOT NULL) t GROUP BY Bin"
)

PRODUCT_PRICE_RANGES_SQL = (
    "SELECT StockCode, MIN(UnitPrice) AS MinPrice, MAX(UnitPrice) AS MaxPrice, "
    "COUNT(DISTINCT UnitPrice) AS DistinctPrices FROM invoice_lines GROUP BY StockCode"
)


def price_changes(lines: DataFrame) -> DataFrame:
    """Days on which a product's usual unit price changed, with the old and new price.

    A product's price on a day is the unit price on most of that day's lines
    (ties to the lower price), over lines with a code, a price and a
    readable invoice time.  Each day is compared with the product's previous
    selling day; one row per change, the change taken at 6 decimal places.  Lines reduce to one row per (code,
    day) before the comparison, so the window per code spans at most one row
    per calendar day of history, however much the product sells.
    """
    priced = lines.where(F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull()).select(
        "StockCode", F.to_date(invoice_time()).alias("day"), "UnitPrice"
    )
    counted = priced.where(F.col("day").isNotNull()).groupBy("StockCode", "day", "UnitPrice").agg(
        F.count(F.lit(1)).alias("__n")
    )
    daily = counted.groupBy("StockCode", "day").agg(
        F.min(F.struct((-F.col("__n")).alias("neg_lines"), F.col("UnitPrice").alias("p")))["p"].alias("price")
    )
    previous = F.lag("price").over(Window.partitionBy("StockCode").orderBy("day"))
    with_previous = daily.withColumn("previous_price", previous)
    changed = with_previous.where(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    return changed.select(
        "StockCode",
        "day",
        "previous_price",
        "price",
        (price6("price") - price6("previous_price")).cast("double").alias("change"),
    )


PRICE_CHANGES_SQL = (
    f"WITH t AS (SELECT StockCode, CAST({INVOICE_TIME_SQL} AS DATE) AS day, UnitPrice FROM invoice_lines "
    "WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL), "
    "c AS (SELECT StockCode, day, UnitPrice, COUNT(*) AS n FROM t WHERE day IS NOT NULL GROUP BY 1, 2, 3), "
    "d AS (SELECT StockCode, day, UnitPrice AS price FROM (SELECT *, ROW_NUMBER() OVER "
    "(PARTITION BY StockCode, day ORDER BY n DESC, UnitPrice) AS rn FROM c) WHERE rn = 1), "
    "l AS (SELECT *, LAG(price) OVER (PARTITION BY StockCode ORDER BY day) AS previous_price FROM d) "
    "SELECT StockCode, day, previous_price, price, CAST(CAST(price AS DECIMAL(18,6)) "
    "- CAST(previous_price AS DECIMAL(18,6)) AS DOUBLE) AS change FROM l "
    "WHERE previous_price IS NOT NULL AND price <> previous_price"
)
