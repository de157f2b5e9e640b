"""Active customers and typical prices over any range of days, from small daily summaries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch sizes: about 0.8% standard error for customers, 0.4% of rank for prices.
CUSTOMER_BITS = 14
PRICE_ITEMS = 800
_LEVELS = 20
_START = "1970-01-01"


def summarise_days(history: DataFrame) -> DataFrame:
    """One row for each day with sales: ``day``, and sketches of its ``customers`` and ``prices``."""
    sales = history.where(F.col("Quantity") > 0)
    return sales.groupBy(F.to_date("InvoiceTime").alias("day")).agg(
        F.hll_sketch_agg("CustomerID", CUSTOMER_BITS).alias("customers"), F.kll_sketch_agg_double("UnitPrice", PRICE_ITEMS).alias("prices")
    )


def summarise_blocks(days: DataFrame) -> DataFrame:
    """Merge the summaries of days into aligned blocks of 1, 2, 4, ... days: ``level``, ``block``, ``customers``, ``prices``.

    Any range consists of a few whole blocks, two of each length at most.
    """
    number = F.datediff("day", F.lit(_START).cast("date"))
    placed = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))).withColumn("block", F.floor(number / F.pow(F.lit(2), "level")))
    return placed.groupBy("level", "block").agg(F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("prices").alias("prices"))


def blocks_of(first: int, last: int) -> Iterator[tuple[int, int]]:
    """The fewest aligned blocks that cover the days from ``first`` to ``last``, as level and number."""
    while first <= last:
        level = min(_LEVELS, (last - first + 1).bit_length() - 1, (first & -first).bit_length() - 1 if first else _LEVELS)
        yield level, first >> level
        first += 1 << level


def activity(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Customers and the median price in each of ``ranges`` (``day``, its last one, and ``days``, its length).

    Reads summaries only, never the lines.  Ranges without sales are left out.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lasts = batch.column("day").cast(pa.int32()).to_pylist()
            lengths = batch.column("days").to_pylist()
            found = [(i, *b) for i, (last, n) in enumerate(zip(lasts, lengths, strict=True)) for b in blocks_of(last - n + 1, last)]
            at, levels, numbers = (pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("day").take(at), batch.column("days").take(at), levels, numbers], ["day", "days", "level", "block"])

    parts = ranges.select("day", "days").distinct().mapInArrow(split, "day date, days int, level int, block bigint")
    merged = parts.join(blocks, ["level", "block"]).groupBy("day", "days").agg(
        F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("prices").alias("prices")
    )
    customers = F.hll_sketch_estimate("customers").cast("double")
    return merged.select("day", "days", customers.alias("Customers"), F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("MedianPrice"))


def rolling_ranges(days: DataFrame, lengths: list[int]) -> DataFrame:
    """For every day with sales, the ranges of each length that end on it."""
    return days.select("day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
