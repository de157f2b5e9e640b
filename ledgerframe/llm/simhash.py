"""Near-duplicate documents by SimHash fingerprints, linked through a vantage-point tree.

A fingerprint has 64 bits; similar texts differ in few of them.  To find all
fingerprints within a small distance of each other, a vantage-point tree
splits them by their distance to chosen fingerprints.  By the triangle
inequality, partners of a fingerprint can lie across a boundary only if it is
near the boundary itself, so it is sent to just those shards as well.  Each
shard then links its members exactly.

The tree's shape comes from a bounded sample, which affects only how evenly
the work is dealt: every fingerprint is placed, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.components import connected_components
from ledgerframe.llm.texts import text_bytes
from ledgerframe.session import new_work_dir

#: Large shards have few boundaries to copy fingerprints across: 10 million random ones make under 4 copies each.
SHARD_SIZE = 1 << 18
SAMPLE_SIZE = 200_000
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text: each bit as in most of its shingles' XXH64 hashes; 0 without words.

    A-Z is lower-cased; words are runs without ASCII white space; shingles are
    joined by single spaces and count as often as they occur.  A text of fewer
    words is one shingle.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(words)]
    ends = ends[min(shingle_words, len(ends)) - 1 :]
    counts, total = np.zeros(64, np.int64), len(ends)
    for i in range(0, total, 1 << 18):
        part = [xxhash.xxh64_intdigest(words[a:b], 42) for a, b in zip(starts[i : i + (1 << 18)], ends[i : i + (1 << 18)])]
        columns = np.array(part, np.uint64).view(np.uint8).reshape(-1, 8) + _COLUMN
        counts += (np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF).ravel()
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed integer) of every whole text; null counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


@dataclass
class VantageTree:
    """Inner nodes as (vantage fingerprint, radius, near child, far child); a child below 0 is shard ``~child``."""

    reach: int
    nodes: list[tuple[int, int, int, int]] = field(default_factory=list)
    shards: int = 0

    @classmethod
    def over(cls, sample: np.ndarray, share: float, reach: int) -> VantageTree:
        """Split a sample until each shard holds about ``share`` of it, or can't be split to any use."""
        tree = cls(reach)
        tree._grow(sample, max(1.0, share * len(sample)), np.random.default_rng(1))
        return tree

    def _grow(self, sample: np.ndarray, size: float, random: np.random.Generator) -> int:
        best = None
        for vantage in random.choice(sample, min(8, len(sample)), replace=False) if len(sample) > size else []:
            apart = np.bitwise_count(sample ^ vantage).astype(np.int64)
            radius = int(np.median(apart))
            radius -= int((apart <= radius).all())
            largest = max((apart <= radius).sum(), (apart > radius - self.reach).sum())
            if best is None or largest < best[0]:
                best = largest, vantage, radius, apart
        if best is None or best[0] > 0.9 * len(sample):
            self.shards += 1
            return ~(self.shards - 1)
        _, vantage, radius, apart = best
        self.nodes.append(())
        here = len(self.nodes) - 1
        near = self._grow(sample[apart <= radius], size, random)
        far = self._grow(sample[apart > radius], size, random)
        self.nodes[here] = int(vantage), radius, near, far
        return here

    def place(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, shard) of every fingerprint's own shard and of the shards where a partner may lie.

        Of two partners on either side of a boundary only the near one crosses
        it, which is enough for them to meet.
        """
        rows, shards = [], []
        todo = [(0 if self.nodes else ~0, np.arange(len(prints)), np.ones(len(prints), np.bool_))]
        while todo:
            node, at, home = todo.pop()
            if not len(at):
                continue
            if node < 0:
                rows.append(at)
                shards.append(np.full(len(at), ~node))
                continue
            vantage, radius, near, far = self.nodes[node]
            apart = np.bitwise_count(prints[at] ^ np.uint64(vantage)).astype(np.int64)
            inside = apart <= radius
            to_near = np.where(home, inside, apart - self.reach <= radius)
            to_far = apart + self.reach > radius
            todo.append((near, at[to_near], home[to_near]))
            todo.append((far, at[to_far], (home & ~inside)[to_far]))
        return np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*shards, np.zeros(0, np.int64)]).astype(np.int64)


def link_shard(prints: np.ndarray, reach: int) -> np.ndarray:
    """For distinct fingerprints, the position of the smallest one that each is connected to.

    Two fingerprints differ in at most ``reach`` bits (an even number) exactly
    if changing half as many bits of each can make them equal.  So fingerprints
    are linked through equal variants, in time in proportion to their number
    even if all are alike.
    """
    flips = [0, *(sum(1 << b for b in c) for k in range(1, reach // 2 + 1) for c in combinations(range(64), k))]
    flips = np.array(flips, np.uint64)
    prints = np.sort(prints)
    root = np.arange(len(prints))
    passes = 1 + len(prints) * len(flips) // (1 << 22)  # the variants are taken in parts of bounded size
    for i in range(passes):
        variants, owners = [], []
        for rows in np.array_split(np.arange(len(prints)), passes):
            some = prints[rows, None] ^ flips
            mine = (some * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(passes) == i
            variants.append(some[mine])
            owners.append(np.broadcast_to(rows[:, None], some.shape)[mine])
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        equal = np.flatnonzero(np.diff(variant[order]) == 0)
        a, b = owner[order[equal]], owner[order[equal + 1]]
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            a, b, low, high = a[open_], b[open_], low[open_], high[open_]
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``max_distance`` differing bits.

    ``max_distance`` is 0, 2 or 4.  Returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group, for every
    row of ``docs``.  Texts without words have fingerprint zero and are linked
    like any others.  A null ``doc_id`` is kept but never names a group with others.
    """
    if max_distance not in (0, 2, 4):
        raise ValueError("max_distance must be 0, 2 or 4")
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = spark.read.schema("doc_id bigint, fingerprint bigint").parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    count = distinct.count()
    sample = distinct.select("fingerprint").sample(min(1.0, SAMPLE_SIZE / max(1, count)), seed=1)
    sample = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = VantageTree.over(sample, SHARD_SIZE / max(1, count), max_distance)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("fingerprint").to_numpy()
            rows, shards = tree.place(found.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(found[rows])], ["shard", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        found = np.sort(shard.column("fingerprint").to_numpy().view(np.uint64))
        root = link_shard(found, max_distance)
        linked = np.flatnonzero(root != np.arange(len(found)))
        return pa.table({"a": found[linked].view(np.int64), "b": found[root[linked]].view(np.int64)})

    placed = distinct.select("fingerprint").mapInArrow(place, "shard bigint, fingerprint bigint")
    roots = connected_components(placed.groupBy("shard").applyInArrow(link, "a bigint, b bigint"))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    grouped = grouped.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest ``doc_id``.

    Returns the columns of ``docs``.  Rows without a ``doc_id`` are kept; rows
    that share one are one document.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    others = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
