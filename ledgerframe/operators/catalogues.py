"""Find the same product in two catalogues by its description, despite word order and misspellings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words below this length must be equal.
SPELT_CHARS = 4


def description_words(description: Column) -> Column:
    """The lower-case words of a description between any white space, sorted."""
    return F.array_sort(F.array_remove(F.split(F.lower(description), r"(?U)\s+"), ""))


def near_spellings(word: Column) -> Column:
    """The word itself and, if long enough, the word without each one of its characters.

    Two words that differ by one added, removed or replaced character share one of these.
    """
    length = F.char_length(word)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, length)))
    return F.when(length < SPELT_CHARS, F.array(word)).otherwise(F.array_distinct(F.concat(F.array(word), shorter)))


def alike(a: str, b: str) -> bool:
    """Whether two words are equal or, being long enough, one character apart."""
    if a == b:
        return True
    if min(len(a), len(b)) < SPELT_CHARS or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def words_pair_up(words: list[str], others: list[str]) -> bool:
    """Whether each word can be given an alike one of the others, none of them twice."""
    taken: dict[int, int] = {}

    def place(word: int, tried: set[int]) -> bool:
        for i, other in enumerate(others):
            if i not in tried and alike(words[word], other):
                tried.add(i)
                if i not in taken or place(taken[i], tried):
                    taken[i] = word
                    return True
        return False

    return len(words) == len(others) and all(place(i, set()) for i in range(len(words)))


def _paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("words").to_pylist(), batch.column("others").to_pylist(), strict=True)
        yield batch.filter(pa.array([words_pair_up(a, b) for a, b in pairs], pa.bool_()))


def matching_descriptions(products: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of products of two catalogues whose descriptions have the same words, but for small misspellings.

    Both tables have ``StockCode`` and ``Description``.  Returns ``ShopCode``,
    ``StockCode``, both descriptions and ``Exact`` (whether no word differs).

    Products with equal words are compared once.  Each description looks for
    partners by its one word that the fewest descriptions of the other catalogue
    hold in some spelling, so common words bring few candidates.
    """
    worded = [t.withColumn("words", description_words(F.col("Description"))).where(F.size("words") > 0) for t in (products, others)]
    left, right = (t.select("words").distinct() for t in worded)
    size = F.size("words").alias("size")
    spelt = right.select(F.col("words").alias("others"), size, F.explode(F.array_distinct("words")).alias("word"))
    spelt = spelt.select("others", "size", F.explode(near_spellings(F.col("word"))).alias("spelling")).distinct()
    holders = spelt.groupBy("size", "spelling").agg(F.count("*").alias("holders"))
    asked = left.select("words", size, F.explode(F.array_distinct("words")).alias("word"))
    asked = asked.select("words", "size", "word", F.explode(near_spellings(F.col("word"))).alias("spelling"))
    counted = asked.join(holders, ["size", "spelling"], "left").groupBy("words", "size", "word").agg(F.coalesce(F.sum("holders"), F.lit(0)).alias("n"))
    rarest = counted.groupBy("words", "size").agg(F.min(F.struct("n", "word"))["word"].alias("word"))
    searched = rarest.select("words", "size", F.explode(near_spellings(F.col("word"))).alias("spelling"))
    candidates = searched.join(spelt, ["size", "spelling"]).select("words", "others").distinct()
    matched = candidates.mapInArrow(_paired, "words array<string>, others array<string>")
    shop = worded[0].select("words", F.col("StockCode").alias("ShopCode"), F.col("Description").alias("ShopDescription"))
    stock = worded[1].select(F.col("words").alias("others"), "StockCode", "Description")
    return matched.join(shop, "words").join(stock, "others").select(
        "ShopCode", "StockCode", "ShopDescription", "Description", (F.col("words") == F.col("others")).alias("Exact")
    )
