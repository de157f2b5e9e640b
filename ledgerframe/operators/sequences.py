"""The orders in which customers take up products."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import work_root

SCHEMA = "Codes array<string>, Customers bigint, Share double"


def usual_sequences(firsts: DataFrame, least: int) -> DataFrame:
    """Each customer's ``sequence`` of the products that at least ``least`` customers bought; those first bought together are one step.

    ``firsts`` has the time ``first`` of each ``CustomerID`` and ``StockCode``.
    """
    usual = firsts.groupBy("StockCode").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("StockCode")
    # Broadcast, as they stay few: if a fifth of the customers must have bought each, they are at most
    # five times the products of an average customer, however many customers there are.
    bought = firsts.join(F.broadcast(usual), "StockCode").repartition("CustomerID")
    together = bought.groupBy("CustomerID", "first").agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
    steps = together.groupBy("CustomerID").agg(F.sort_array(F.collect_list(F.struct("first", "codes"))).alias("steps"))
    return steps.select(F.transform("steps", lambda s: s["codes"]).alias("sequence"))


def purchase_sequences(history: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of the known customers took up in this order.

    A customer takes up a product with their first purchase of it; products
    first bought at the same time have no order.  ``history`` holds the cleaned
    sales.  Only codes that enough customers bought at all are mined, and each
    customer's sequence holds each of them once.
    """
    work_root(history.sparkSession)
    sales = history.where((F.col("Quantity") > 0) & F.col("CustomerID").isNotNull())
    firsts = sales.groupBy("CustomerID", "StockCode").agg(F.min("InvoiceTime").alias("first")).checkpoint()
    customers = firsts.select("CustomerID").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_share)) * customers))
    sequences = usual_sequences(firsts, least).checkpoint()
    buyers = sequences.count()
    if not buyers:
        return history.sparkSession.createDataFrame([], SCHEMA)
    # Half a customer less, so that rounding can't lose a sequence with just enough of them.
    mining = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=1000, sequenceCol="sequence")
    found = mining.findFrequentSequentialPatterns(sequences)
    ordered = found.where((F.size("sequence") > 1) & F.forall("sequence", lambda s: F.size(s) == 1))
    return ordered.select(F.flatten("sequence").alias("Codes"), F.col("freq").alias("Customers"), (F.col("freq") / customers).alias("Share"))
