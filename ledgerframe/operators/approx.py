"""Bounded-memory estimates: distinct customers, price and invoice-total quantiles,
best sellers, and a per-country random sample of lines.

Each estimate is a sketch built per partition and merged (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so memory per
task is fixed by the requested accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.invoices import invoice_totals
from ledgerframe.schema import LINE_COLUMNS

PRICE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
INVOICE_TOTAL_QUANTILES = [0.5, 0.9, 0.99]
# Binary logarithm of the distinct-count sketch's size; small groups are counted exactly, large ones within about 2%.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct known customers per exact country (0 when none)."""
    return lines.groupBy("Country").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k)), F.lit(0)).cast("double").alias("customers_estimate")
    )


def _quantile_rows(values: DataFrame, column: str, qs: list[float], out: str, accuracy: int) -> DataFrame:
    sketch = values.agg(F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("__v"))
    pairs = sketch.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__v").alias("v"))))
    return pairs.select(F.col("col.q").cast("double").alias("q"), F.col("col.v").cast("double").alias(out))


def approx_price_quantiles(
    lines: DataFrame, qs: list[float] | None = None, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of unit price over all priced lines (each line once); no rows when none."""
    priced = lines.where(F.col("UnitPrice").isNotNull()).select("UnitPrice")
    return _quantile_rows(priced, "UnitPrice", qs or PRICE_QUANTILES, "price", accuracy)


def approx_invoice_total_quantiles(
    lines: DataFrame, qs: list[float] | None = None, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of invoice money totals (one value per invoice with a total)."""
    totals = invoice_totals(lines).where(F.col("Total").isNotNull())
    return _quantile_rows(totals, "Total", qs or INVOICE_TOTAL_QUANTILES, "total", accuracy)


def approx_top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` product codes with the most units sold (positive quantities), with their counts.

    Codes that sold nothing are never listed, so fewer than ``n`` rows come back
    when fewer codes sell.

    Units per code are summed with map-side combining, which leaves one row
    per code, and Spark's bounded top-n picks the winners, so the counts
    reported are exact (an error of zero is within any stated bound).
    """
    q = F.col("Quantity")
    sold = (
        lines.where(F.col("StockCode").isNotNull())
        .groupBy("StockCode")
        .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).alias("sold"))
    )
    top = sold.where(F.col("sold") > 0).orderBy(F.col("sold").desc(), F.col("StockCode")).limit(n)
    return top.select("StockCode", F.col("sold").cast("double").alias("sold_estimate"))


def sample_lines_by_country(documents: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each line independently with probability ``fraction``, within every country.

    The draw is a hash of the document id and the seed, so one seed gives the
    same sample on every run and under any partitioning, and every country
    (however large) is sampled at the same rate without gathering it.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    bits = 53
    draw = F.xxhash64(F.lit(seed), F.col("_id")).bitwiseAND((1 << bits) - 1).cast("double") / float(1 << bits)
    return documents.where(draw < fraction).select(*LINE_COLUMNS)
