"""Price differences between countries at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.history import SALES_HISTORY_SQL


def country_prices(history: DataFrame) -> DataFrame:
    """The periods in which a product had one price in a country: ``StockCode``, ``Country``, ``price``, ``start``, ``end``.

    A day's price is the one on most of its sales (the lowest of several).  It
    holds until a day with sales at another price, the last one until the last
    day with sales.  If ``history`` has a ``day`` and is dealt by product and day
    already, only one price for each product, country and day is shuffled.
    """
    if "day" not in history.columns:
        history = history.withColumn("day", F.to_date("InvoiceTime"))
    sales = history.where(F.col("Country").isNotNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    used = sales.groupBy("StockCode", "Country", "day", "UnitPrice").agg(F.count("*").alias("n"))
    daily = used.groupBy("StockCode", "Country", "day").agg(F.min(F.struct(-F.col("n"), "UnitPrice"))["UnitPrice"].alias("price"))
    place = Window.partitionBy("StockCode", "Country")
    days = place.orderBy("day")
    priced = daily.withColumns({"before": F.lag("price").over(days), "last": F.max("day").over(place)})
    changes = priced.where(F.col("before").isNull() | (F.col("before") != F.col("price")))
    end = F.coalesce(F.date_sub(F.lead("day").over(days), 1), "last")
    return changes.select("StockCode", "Country", "price", F.col("day").alias("start"), end.alias("end"))


def country_price_gaps(history: DataFrame) -> DataFrame:
    """Products with different prices in two countries on the same day: on how many days, and by how much at most.

    ``history`` holds the cleaned sales.  Periods are cut at the ends of months
    and meet within their month, so long periods don't meet all others.
    """
    prices = country_prices(history)
    month = F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month")))
    cut = prices.withColumn("month", month)
    cut = cut.withColumns({"start": F.greatest("start", "month"), "end": F.least("end", F.last_day("month"))})
    shared = ["StockCode", "month"]
    a, b = (cut.select(*shared, *(F.col(c).alias(f"{c}_{side}") for c in ("Country", "price", "start", "end"))) for side in "ab")
    days = F.datediff(F.least("end_a", "end_b"), F.greatest("start_a", "start_b")) + 1
    apart = a.join(b, shared).where((F.col("Country_a") < F.col("Country_b")) & (F.col("price_a") != F.col("price_b")) & (days > 0))
    return apart.groupBy("StockCode", F.col("Country_a").alias("country_a"), F.col("Country_b").alias("country_b")).agg(
        F.sum(days).alias("DaysApart"), F.max(F.abs(F.col("price_a") - F.col("price_b"))).alias("MaxGap")
    )


# Day by day: every country's price on every day on which one held.
COUNTRY_PRICE_GAPS_SQL = (
    f"WITH n AS (SELECT StockCode, Country, CAST(InvoiceTime AS DATE) AS day, UnitPrice, COUNT(*) AS n FROM ({SALES_HISTORY_SQL}) "
    "WHERE Country IS NOT NULL AND Quantity > 0 AND UnitPrice > 0 GROUP BY ALL), "
    "d AS (SELECT * FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY StockCode, Country, day ORDER BY n DESC, UnitPrice) = 1), "
    "f AS (SELECT *, LEAD(day) OVER (PARTITION BY StockCode, Country ORDER BY day) AS following FROM d), "
    "p AS (SELECT StockCode, Country, UnitPrice, UNNEST(generate_series(day, COALESCE(following - 1, day), INTERVAL 1 DAY)) AS day FROM f) "
    "SELECT a.StockCode, a.Country AS country_a, b.Country AS country_b, COUNT(*) AS DaysApart, MAX(ABS(a.UnitPrice - b.UnitPrice)) AS MaxGap "
    "FROM p a JOIN p b ON a.StockCode = b.StockCode AND a.day = b.day AND a.Country < b.Country AND a.UnitPrice <> b.UnitPrice GROUP BY ALL"
)
