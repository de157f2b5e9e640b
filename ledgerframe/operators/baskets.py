"""Market-basket analysis: products bought together, frequent itemsets, association rules.

A basket is a sales invoice (number not starting with C or A) with its
distinct product codes.  Frequent itemsets grow from frequent codes, one code at
a time, and are counted on baskets stored as bits.  Support thresholds are applied exactly as
``invoices / baskets >= min_support`` on the counted result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ledgerframe.session import work_root

ITEMSETS_SCHEMA = StructType(
    [
        StructField("items", ArrayType(StringType()), False),
        StructField("invoices", LongType(), False),
        StructField("support", DoubleType(), False),
    ]
)


def sales_baskets(lines: DataFrame) -> DataFrame:
    """One row per sales invoice with the set of its product codes (possibly empty)."""
    inv = F.col("InvoiceNo")
    sales = lines.where(inv.isNotNull() & ~inv.startswith("C") & ~inv.startswith("A"))
    return sales.groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("items"))


def _marked(codes: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of baskets as bits: for each code one row of bits, which tells the baskets that hold it."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column("items")
            code = pc.fill_null(pc.index_in(items.flatten(), pa.array(codes, items.type.value_type)), -1).to_numpy()
            basket = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
            held = np.zeros((len(codes), -(-len(items) // 64) * 64), bool)
            held[code[code >= 0], basket[code >= 0]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])

    return mark


def _held_together(blocks: DataFrame, codes: int, sets: list[tuple[int, ...]]) -> np.ndarray:
    """In how many baskets each set of codes (by number) occurs."""
    wanted = np.array(sets, np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                bits = np.frombuffer(block.as_buffer(), np.uint64).reshape(codes, -1)
                for at in range(0, len(wanted), 1024):
                    first, *others = wanted[at : at + 1024].T
                    together = bits[first]
                    for code in others:
                        together &= bits[code]
                    found[at : at + 1024] += np.bitwise_count(together).sum(1, dtype=np.int64)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["at", "n"])

    total = np.zeros(len(wanted), np.int64)
    added = blocks.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total[added["at"].to_numpy()] = added["n"].to_numpy()
    return total


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of one more code that can be frequent: those without an infrequent part.  ``sets`` are sorted."""
    known, larger = set(sets), []
    for _, alike in groupby(sets, key=lambda s: s[:-1]):
        for a, b in combinations(alike, 2):
            new = (*a, b[-1])
            if all(new[:i] + new[i + 1 :] in known for i in range(len(a) - 1)):
                larger.append(new)
    return larger


def frequent_itemsets(lines: DataFrame, min_support: float = 0.02, num_partitions: int | None = None) -> DataFrame:
    """Every set of codes held together by at least ``min_support`` of the sales invoices.

    Sets grow by one code at a time, and each step counts all that can still be
    frequent in one pass over the baskets.  Only the codes that are frequent by
    themselves are kept there, as bits.  The Spark driver holds the frequent
    sets, whose number depends on ``min_support`` and not on that of the invoices.
    ``num_partitions`` deals the baskets to that many tasks.
    """
    spark = lines.sparkSession
    work_root(spark)
    # Baskets are counted and then marked; checkpointing builds them once.
    baskets = sales_baskets(lines).select("items").checkpoint()
    n = baskets.count()
    sold = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("k"))
    frequent = dict(map(tuple, sold.where(F.col("k") / F.lit(float(max(1, n))) >= min_support).collect()))
    codes = sorted(frequent)
    if not codes:
        return spark.createDataFrame([], ITEMSETS_SCHEMA)
    if num_partitions:
        baskets = baskets.repartition(num_partitions)
    blocks = baskets.mapInArrow(_marked(codes), "bits binary").checkpoint()
    sets, counts = [(i,) for i in range(len(codes))], [frequent[c] for c in codes]
    found = []
    while sets:
        kept = [(s, int(k)) for s, k in zip(sets, counts, strict=True) if k and k / n >= min_support]
        found += [([codes[i] for i in s], k, k / n) for s, k in kept]
        sets = _one_larger([s for s, _ in kept])
        counts = _held_together(blocks, len(codes), sets) if sets else []
    return spark.createDataFrame(found, ITEMSETS_SCHEMA)


def product_pairs(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of codes on at least ``min_support`` of the sales invoices, ``item_a < item_b``.

    A pair can only be frequent if both codes are, so infrequent codes leave
    the baskets first; at most (average basket size / ``min_support``) codes
    remain, whatever the data size.  The pairs left in a basket are counted
    with map-side combining.
    """
    work_root(lines.sparkSession)
    baskets = sales_baskets(lines).checkpoint()
    n = baskets.count()

    def support(count):
        return count / F.lit(float(max(1, n)))

    items = baskets.select("InvoiceNo", F.explode("items").alias("item"))
    frequent = items.groupBy("item").agg(F.count("*").alias("k")).where(support(F.col("k")) >= min_support)
    kept = items.join(frequent, "item", "left_semi").groupBy("InvoiceNo").agg(F.array_sort(F.collect_set("item")).alias("items"))
    first = kept.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("invoices"))
    return counted.withColumn("support", support(F.col("invoices"))).where(F.col("support") >= min_support)


def association_rules(
    lines: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5
) -> DataFrame:
    """Rules A -> c over frequent itemsets, with confidence, lift and support.

    For every frequent set S of two or more codes and every c in S, the rule
    is (S minus c) -> c; its confidence is invoices(S) / invoices(S minus c)
    and its lift is confidence / support({c}).  Antecedents are looked up by
    joining on the sorted code array.
    """
    # Stored once: rules, antecedents and consequents all read the mined sets.
    sets = frequent_itemsets(lines, min_support).checkpoint()
    big = sets.where(F.size("items") >= 2)
    rules = big.select(
        F.col("items").alias("whole"),
        F.col("invoices").alias("whole_invoices"),
        F.col("support"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_sort(F.array_except("whole", F.array("consequent"))))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("invoices").alias("ante_invoices"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("cons_support")
    )
    joined = rules.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("whole_invoices") / F.col("ante_invoices")
    return joined.select(
        "antecedent",
        "consequent",
        confidence.alias("confidence"),
        (confidence / F.col("cons_support")).alias("lift"),
        "support",
    ).where(F.col("confidence") >= min_confidence)


PRODUCT_PAIRS_SQL = (
    "WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE InvoiceNo IS NOT NULL "
    "AND NOT starts_with(InvoiceNo, 'C') AND NOT starts_with(InvoiceNo, 'A')), "
    "n AS (SELECT COUNT(DISTINCT InvoiceNo) AS n FROM b), "
    "p AS (SELECT x.StockCode AS item_a, y.StockCode AS item_b, COUNT(*) AS invoices FROM b x JOIN b y "
    "ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY 1, 2) "
    "SELECT item_a, item_b, invoices, invoices / n.n AS support FROM p, n WHERE invoices / n.n >= 0.01"
)
