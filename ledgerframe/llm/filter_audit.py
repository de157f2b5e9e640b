"""Audit how document filters interact: what each of them removes in every order they could run in.

A document that fails some filters survives every subset of filters without
them.  The 32 subsets of five filters are the bits of one word, so a document's
whole fate is a 32-bit number.  Counting how often each bit is set gives the
survivors of every subset, and with them every figure of all 120 orders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import text_bytes
from ledgerframe.session import new_work_dir

#: A: few words; B: few different words; C: many capitals; D: symbols; E: copy of an earlier document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_ALL = (1 << len(FILTERS)) - 1
_SYMBOLS = re.compile(rb"[#$%&*|]")
#: Bit s of entry f: whether a document that fails the filters f survives the filters s.
SURVIVAL = np.array([sum(1 << s for s in range(_ALL + 1) if not s & f) for f in range(_ALL + 1)], np.uint32)
KINDS = ("all", "good", "toxic")
_STEPS = [
    ("".join(order), step + 1, sum(1 << FILTERS.index(f) for f in order[:step]), 1 << FILTERS.index(order[step]))
    for order in permutations(FILTERS) for step in range(len(FILTERS))
]
_EFFECTS = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 2 * len(text.decode())) << 2
        | (_SYMBOLS.search(text) is not None) << 3
    )


def document_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """Judge every whole text by all five filters: ``doc_id``, ``part``, ``fails`` (bits in the order of ``FILTERS``).

    Copies are found by 128-bit hashes of the texts; the smallest ``doc_id``
    with a text isn't one, nor are further rows of that id.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"), pa.array(map(failed_filters, texts), pa.int32()),
                pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary()),
            ], ["doc_id", "part", "fails", "digest"])

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    path, repeated = new_work_dir(spark, "filter-failures"), new_work_dir(spark, "filter-repeated-texts")
    rows.mapInArrow(judge, "doc_id bigint, part string, fails int, digest binary").write.parquet(path)
    judged = spark.read.schema("doc_id bigint, part string, fails int, digest binary").parquet(path)
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # Stored apart, so that the join reads two plain shuffles and can split a text that very many documents hold.
    firsts.select("digest", "first_id").write.parquet(repeated)
    firsts = spark.read.schema("digest binary, first_id bigint").parquet(repeated)
    copy = F.when(F.col("doc_id") > F.col("first_id"), _COPY).otherwise(0)
    return judged.join(firsts.hint("merge"), "digest", "left").select("doc_id", "part", (F.col("fails") + copy).alias("fails"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of equal weight into one of the same
    weight and one of twice the weight, for all bits at once, until at most two
    words of each weight are left to count.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(failures: DataFrame) -> DataFrame:
    """Documents that survive each subset of filters: ``part``, ``survivors`` (32 counts for each of ``KINDS``, in one array).

    ``failures`` has ``part``, ``fails``, ``good`` and ``toxic``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            where = parts.indices.to_numpy()
            words = SURVIVAL[batch.column("fails").to_numpy()]
            chosen = [np.full(len(words), True), *(batch.column(k).to_numpy(zero_copy_only=False) for k in KINDS[1:])]
            order = np.argsort(where, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(where[order])) + 1) if len(order) else []
            counts = [np.concatenate([bit_counts(words[g[of_kind[g]]]) for of_kind in chosen]) for g in groups]
            for g, found in zip(groups, counts, strict=True):
                names = pa.array([parts.dictionary[where[g[0]]].as_py()] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)], ["part", "at", "n"])

    counted = failures.select("part", "fails", *KINDS[1:]).mapInArrow(count, "part string, at int, n bigint")
    summed = counted.groupBy("part", "at").agg(F.sum("n").alias("n"))
    return summed.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "n"))), lambda x: x["n"]).alias("survivors"))


def order_effects(survivors: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from the survivors of all subsets."""
    before, filters = (np.array([s[i] for s in _STEPS]) for i in (2, 3))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("survivors").to_pylist(), strict=True):
                every, good, toxic = np.array(found, np.int64).reshape(len(KINDS), -1)
                removed, good_lost, toxic_lost = (n[before] - n[before | filters] for n in (every, good, toxic))
                over_orders = np.zeros(_ALL + 1, np.int64)
                np.add.at(over_orders, filters, removed)
                effects = [
                    every[before | filters], removed, every[0] - every[filters] - removed,
                    every[_ALL ^ filters] - every[_ALL], good_lost, toxic_lost, over_orders[filters],
                ]
                keys = [pa.array([part] * len(_STEPS)), pa.array([s[0] for s in _STEPS]), pa.array([s[1] for s in _STEPS], pa.int32())]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, effects)], ["part", "filter_order", "step", *_EFFECTS])

    return survivors.mapInArrow(expand, "part string, filter_order string, step int, " + ", ".join(f"{e} bigint" for e in _EFFECTS))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Apply the five filters to whole texts in all 120 orders and report every step, for each value of ``part``.

    A fails below 200 words; B if under half of the words are different; C if
    over 2% of the characters are capitals A-Z; D on any of ``#$%&*|``; E if a
    smaller ``doc_id`` has the same text.  ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Returns ``part``, ``filter_order``, ``step``
    (from 1) and the numbers of documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (fail its filter, but were removed before),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed here, with quality 1 and toxic 1), and ``shapley``: the filter's
    removals added up over all orders.

    A null text counts as empty and a null part as an empty name.  Repeated rows
    count each.  Documents without a label are neither good nor toxic; several
    labels of a document count as one, which is 1 if any is.  An empty table
    gives no rows.
    """
    flags = {kind: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(kind) for kind, c in (("good", "quality"), ("toxic", "toxic"))}
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(*flags.values())
    # The labels grow with the texts, so they meet by a shuffle at every size.
    judged = document_failures(docs, part).join(known.hint("merge"), "doc_id", "left")
    return order_effects(subset_survivors(judged.fillna(False, list(flags))))
