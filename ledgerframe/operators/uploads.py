"""Checks on uploads before their import: repeated lines and mispriced ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import INVOICE_TIME_SQL, invoice_time
from ledgerframe.operators.asof import latest_before
from ledgerframe.operators.history import SALES_HISTORY_SQL
from ledgerframe.schema import LINE_COLUMNS
from ledgerframe.sources.sheets import CONFORM_LINES_SQL


def repeated_uploads(sheet_rows: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of files that share at least ``min_share`` of the distinct lines of the smaller one.

    A file that shares this much also shares one of its rarest lines, whichever
    lines those are.  Only these look for partners, so a line found in every
    file pairs no files by itself; the lines of the pairs found are then counted.
    """
    # To JSON, a missing cell and an empty one differ.
    line = F.sha2(F.to_json(F.struct(*LINE_COLUMNS)), 256)
    held = sheet_rows.select(F.col("source_file").alias("file"), line.alias("line")).distinct()
    sizes = held.groupBy("file").agg(F.count("*").alias("size"))
    spread = held.groupBy("line").agg(F.count("*").alias("files"))
    lines = held.join(spread, "line").join(sizes, "file")
    rarity = F.row_number().over(Window.partitionBy("file").orderBy("files", "line"))
    # The small allowance keeps rounding from leaving out a line.
    searched = F.col("size") - F.ceil(F.col("size") * min_share - 1e-6) + 1
    rare = lines.withColumn("rarity", rarity).where((F.col("rarity") <= searched) & (F.col("files") > 1))
    shared = lines.where(F.col("files") > 1)

    small = rare.select("line", F.col("file").alias("small"), F.col("size").alias("small_size"))
    large = shared.select("line", F.col("file").alias("large"), F.col("size").alias("large_size"))
    ordered = F.struct("small_size", "small") < F.struct("large_size", "large")
    pairs = small.join(large, "line").where(ordered).select("small", "small_size", "large").distinct()
    both = pairs.join(shared.select(F.col("file").alias("small"), "line"), "small").join(
        shared.select(F.col("file").alias("large"), "line"), ["large", "line"]
    )
    counted = both.groupBy("small", "large", "small_size").agg(F.count("*").alias("SharedRows"))
    return counted.select(
        F.least("small", "large").alias("file_a"),
        F.greatest("small", "large").alias("file_b"),
        "SharedRows",
        (F.col("SharedRows") / F.col("small_size")).alias("Share"),
    ).where(F.col("Share") >= min_share)


def upload_price_check(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the price of each uploaded line with the one in force: that of the latest sale of its product by then.

    ``lines`` are typed sheet rows with ``source_file`` and ``sheet_row``,
    ``history`` holds the cleaned sales; if they have a ``day`` and are dealt by
    product and day already, they needn't be dealt again.  Lines without a
    product, a time or an earlier sale have no price in force.  ``Deviation`` is
    0.1 for a price 10% too high.
    """
    sales = history.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    sales = sales.withColumnRenamed("InvoiceTime", "time")
    asked = lines.select("source_file", "sheet_row", "StockCode", "UnitPrice", invoice_time().cast("timestamp").alias("time"))
    return latest_before(asked, sales, "StockCode", ["_id", "UnitPrice"]).select(
        "source_file", "sheet_row", "StockCode", "UnitPrice",
        F.col("found._id").alias("SaleId"), F.col("found.UnitPrice").alias("PriceInForce"),
        (F.col("UnitPrice") / F.col("found.UnitPrice") - 1).alias("Deviation"),
    )


UPLOAD_PRICE_CHECK_SQL = (
    f"WITH s AS (SELECT StockCode, InvoiceTime, MAX(_id) AS _id, ARG_MAX(UnitPrice, _id) AS UnitPrice FROM ({SALES_HISTORY_SQL}) "
    "WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY ALL), "
    f"r AS (SELECT *, {INVOICE_TIME_SQL} AS t FROM ({CONFORM_LINES_SQL})) "
    "SELECT source_file, sheet_row, r.StockCode, r.UnitPrice, s._id AS SaleId, s.UnitPrice AS PriceInForce, "
    "r.UnitPrice / s.UnitPrice - 1 AS Deviation FROM r ASOF LEFT JOIN s ON r.StockCode = s.StockCode AND r.t >= s.InvoiceTime"
)


REPEATED_UPLOADS_SQL = (
    f"WITH h AS (SELECT DISTINCT source_file AS f, {', '.join(LINE_COLUMNS)} FROM sheet_rows), "
    "n AS (SELECT f, COUNT(*) AS n FROM h GROUP BY f), "
    "p AS (SELECT a.f AS file_a, b.f AS file_b, COUNT(*) AS SharedRows FROM h a JOIN h b ON a.f < b.f AND "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in LINE_COLUMNS)
    + " GROUP BY 1, 2) SELECT file_a, file_b, SharedRows, SharedRows / LEAST(x.n, y.n) AS Share "
    "FROM p JOIN n x ON x.f = file_a JOIN n y ON y.f = file_b WHERE SharedRows / LEAST(x.n, y.n) >= 0.5"
)
