"""Cancellations: the sale that each cancellation line reverses."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.dates import INVOICE_TIME_SQL, invoice_time

ORIGIN = "1970-01-01 00:00:00"
_SALE = pa.struct([("age", pa.int64()), ("_id", pa.string()), ("InvoiceNo", pa.string())])
_SALE_TYPE = "struct<age: bigint, _id: string, InvoiceNo: string>"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk sales and returns of each group in time and give every return the latest sale that is large enough.

    Sales hidden by a later one of as many units or more can't be chosen any
    more, so the rest falls in units and is searched by halves.
    """
    group, units, sales = None, [], []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["group"] != group:
                group, units, sales = row["group"], [], []
            if row["returned"] is None:
                while units and units[-1] >= -row["units"]:
                    units.pop()
                    sales.pop()
                units.append(-row["units"])
                sales.append(row["sale"])
            elif at := bisect_right(units, -row["units"]):
                found.append((row["returned"], sales[at - 1]))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), _SALE))], ["_id", "sale"])


def _latest_sales(returned: DataFrame, sales: DataFrame, keys: list[str], exact: bool) -> DataFrame:
    """For each return, the latest earlier sale with equal ``keys`` and enough units, if there is one.

    A large account may buy and return one product millions of times, so its
    sales are dealt by day.  The best sale lies on the day of the return or on
    the latest day before it that sold enough at once; the return is looked up
    in these two days only.
    """
    days = sales.groupBy(*keys, "day").agg(F.max("units").alias("most"))
    sold_days = days.groupBy(*keys).agg(F.collect_list(F.struct("day", "most")).alias("sold_days"))
    enough = F.filter("sold_days", lambda d: (d["day"] < F.col("day")) & (d["most"] >= F.col("needed")))
    both = F.array_compact(F.array("day", F.array_max(enough)["day"]))
    near = returned.join(sold_days, keys).select("_id", "age", "needed", *keys, F.explode(both).alias("day"))
    # Adding zero makes -0.0 and 0.0 one price, as in joins.
    group = F.to_json(F.struct("day", *(F.col(k) + 0.0 if k == "UnitPrice" else F.col(k) for k in keys))).alias("group")
    asked = near.select(group, "age", F.col("_id").alias("returned"), F.col("needed").alias("units"), F.lit(None).cast(_SALE_TYPE).alias("sale"))
    offered = sales.select(group, "age", F.lit(None).cast("string").alias("returned"), "units", F.struct("age", "sale._id", "sale.InvoiceNo").alias("sale"))
    # In time; at equal times returns come first, and the line stored first comes last.
    moves = asked.union(offered).repartition("group").sortWithinPartitions("group", F.desc("age"), F.col("returned").isNull(), F.desc("sale._id"))
    found = moves.mapInArrow(_sweep, f"_id string, sale {_SALE_TYPE}")
    best = F.struct(F.lit(not exact).alias("loose"), F.col("sale.age").alias("age"), F.struct("sale._id", "sale.InvoiceNo").alias("sale"))
    return found.select("_id", best.alias("best"))


def cancellation_matches(documents: DataFrame) -> DataFrame:
    """Each cancellation line with the earlier sale of the same customer and product it most likely reverses.

    The latest sale of exactly the returned units at the same price comes
    first, then the latest sale of at least as many units; ties go to the line
    stored first.  Cancellations without such a sale keep null columns.
    """
    invoice, time = F.col("InvoiceNo"), invoice_time()
    # Seconds back to a fixed moment: the smaller, the later.
    age = F.timestamp_diff("SECOND", time, F.lit(ORIGIN).cast("timestamp_ntz"))
    shared = ["CustomerID", "StockCode"]
    timed = documents.select("_id", "InvoiceNo", *shared, "Quantity", "UnitPrice", age.alias("age"), F.to_date(time).alias("day"))
    cancelled = timed.where(invoice.startswith("C") & (F.col("Quantity") < 0)).withColumn("units", -F.col("Quantity"))
    returned = cancelled.where(F.col("age").isNotNull()).withColumn("needed", F.col("units"))
    sales = (
        timed.where(~invoice.startswith("C") & ~invoice.startswith("A") & (F.col("Quantity") > 0) & F.col("age").isNotNull())
        .join(returned.select(*shared).distinct(), shared, "left_semi")
        .withColumn("units", F.col("Quantity"))
        .withColumn("sale", F.struct("_id", "InvoiceNo"))
    )
    priced = ~F.isnan("UnitPrice")
    exact = _latest_sales(returned.where(priced), sales.where(priced), [*shared, "units", "UnitPrice"], exact=True)
    loose = _latest_sales(returned, sales, shared, exact=False)
    best = exact.unionByName(loose).groupBy("_id").agg(F.min("best").alias("best"))
    return cancelled.join(best, "_id", "left").select(
        "_id",
        "InvoiceNo",
        F.col("best.sale._id").alias("SaleId"),
        F.col("best.sale.InvoiceNo").alias("SaleInvoiceNo"),
        (~F.col("best.loose")).alias("Exact"),
    )


CANCELLATION_MATCHES_SQL = (
    f"WITH l AS (SELECT *, {INVOICE_TIME_SQL} AS t FROM invoice_lines), "
    "c AS (SELECT * FROM l WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0), "
    "s AS (SELECT * FROM l WHERE NOT starts_with(InvoiceNo, 'C') AND NOT starts_with(InvoiceNo, 'A')), "
    "m AS (SELECT c._id, c.InvoiceNo, s._id AS SaleId, s.InvoiceNo AS SaleInvoiceNo, s.t, CASE WHEN s._id IS NOT NULL THEN "
    "COALESCE(s.Quantity = -c.Quantity AND s.UnitPrice = c.UnitPrice AND NOT isnan(s.UnitPrice), false) END AS Exact "
    "FROM c LEFT JOIN s ON c.CustomerID = s.CustomerID AND c.StockCode = s.StockCode AND s.Quantity >= -c.Quantity AND s.t < c.t) "
    "SELECT _id, InvoiceNo, SaleId, SaleInvoiceNo, Exact FROM m "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY _id ORDER BY Exact DESC, t DESC, SaleId) = 1"
)
