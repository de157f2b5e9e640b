"""Find benchmark items that leaked into documents.

A document leaks an item if one of its windows, as long as the item, shares
enough five-word shingles with it.  Windows are laid where the document shares
any shingle with an item, since no other can be similar.  Each is
fingerprinted (SimHash) and looked up in a multi-index over the items'
fingerprints: if two of them differ in few bits, one of four 16-bit blocks
differs in a quarter as many at most.  What the index finds is compared exactly.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.texts import shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of windows that are 0.8 similar differ in 10 bits on average; 19 leaves out one in thousands.
MAX_DISTANCE = 19
ITEMS_PER_PASS = 50_000
_TO_SPACE = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def passage_shingles(text: bytes) -> np.ndarray:
    """Hashes of the five-word shingles of a text; case and ASCII punctuation don't count."""
    words, _, _ = word_hashes(text.lower().translate(_TO_SPACE))
    return shingle_hashes(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else words[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash of a run of shingles: each bit as in most of them."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles), bitorder="little").view(np.uint64)[0])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs of shingles, each weighted by how often it occurs."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / max(1, (a | b).total())


class HammingIndex:
    """All fingerprints within a distance, through tables of their 16-bit blocks."""

    def __init__(self, prints: np.ndarray, distance: int):
        self.prints, self.distance = prints, distance
        flips = [sum(1 << b for b in c) for k in range(distance // 4 + 1) for c in combinations(range(16), k)]
        self.flips = np.array(flips, np.int64)
        self.tables = []
        for block in range(4):
            values = self._block(prints, block)
            order = np.argsort(values, kind="stable")
            self.tables.append((order, np.searchsorted(values[order], np.arange((1 << 16) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, value: int) -> np.ndarray:
        """Positions of the fingerprints that differ from ``value`` in at most ``distance`` bits."""
        found = []
        for block, (order, first) in enumerate(self.tables):
            probes = (value >> 16 * block & 0xFFFF) ^ self.flips
            for v in probes[first[probes + 1] > first[probes]].tolist():
                found.append(order[first[v] : first[v + 1]])
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return found[np.bitwise_count(self.prints[found] ^ np.uint64(value)) <= self.distance]


class Items:
    """Benchmark items, ready to be looked for in documents."""

    def __init__(self, texts: list[bytes]):
        self.shingles = [passage_shingles(t) for t in texts]
        self.index = HammingIndex(np.array([fingerprint(s) if len(s) else 0 for s in self.shingles], np.uint64), MAX_DISTANCE)
        every = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.item = np.repeat(np.arange(len(texts)), [len(s) for s in self.shingles])[order]
        self.place = np.concatenate([*(np.arange(len(s)) for s in self.shingles), np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << 22, np.bool_)
        self.maybe[(self.keys >> np.uint64(42)).astype(np.int64)] = True

    def windows(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(start, length) in shingles of all windows that lie over a shared shingle as the item does."""
        at = np.flatnonzero(self.maybe[(shingles >> np.uint64(42)).astype(np.int64)])
        first, last = (np.searchsorted(self.keys, shingles[at], side) for side in ("left", "right"))
        found = set()
        for p, a, b in zip(at.tolist(), first.tolist(), last.tolist(), strict=True):
            for item, place in zip(self.item[a:b].tolist(), self.place[a:b].tolist(), strict=True):
                size = min(len(self.shingles[item]), len(shingles))
                found.add((min(max(0, p - place), len(shingles) - size), size))
        return found

    def leaks(self, text: bytes) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item that the text leaks."""
        shingles = passage_shingles(text)
        best: dict[int, tuple[float, int]] = {}
        judged: dict[bytes, list[tuple[int, float]]] = {}
        for start, size in self.windows(shingles):
            window = shingles[start : start + size]
            # Repetitive texts have many equal windows.
            key = window.tobytes()
            if key not in judged:
                near = self.index.near(fingerprint(window)).tolist()
                judged[key] = [(i, a) for i in near if (a := similarity(window, self.shingles[i])) >= SIMILARITY]
            for item, alike in judged[key]:
                best[item] = max(best.get(item, (0.0, 0)), (alike, -start))
        return [(item, -start, alike) for item, (alike, start) in sorted(best.items())]


@lru_cache(maxsize=1)
def prepared_items(texts: tuple[bytes, ...]) -> Items:
    """The items of one pass, prepared once in each Python worker."""
    return Items(list(texts))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the benchmark items found in each document.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``,
    ``item_id``, ``first_word`` (where the best window starts, in words) and
    ``similarity``, one row for each document and item.  Items of fewer than
    five words say too little and are never found; null texts hold nothing.
    Items are taken in passes of about 50,000, so each worker's index is bounded.
    """
    kind = benchmark.schema["item_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("item_id", kind),
        T.StructField("first_word", T.LongType()), T.StructField("similarity", T.DoubleType()),
    ])
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    passes = 1 + items.count() // ITEMS_PER_PASS
    found = None
    for i in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        part = _find(docs, [r[0] for r in some], [r[1].encode() for r in some], schema)
        found = part if found is None else found.union(part)
    return found


def _find(docs: DataFrame, names: list, texts: list[bytes], schema: T.StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tuple(texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = prepared_items(shared.value)
        for batch in batches:
            found = [(d, *leak) for d, t in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), strict=True) for leak in items.leaks(t)]
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], ["doc_id", "item", "first_word", "similarity"])

    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(search, "doc_id bigint, item bigint, first_word bigint, similarity double")
    known = docs.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], T.StructType([T.StructField("item", T.LongType()), schema["item_id"]]))
    return found.join(known, "item").select("doc_id", "item_id", "first_word", "similarity")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Returns the columns of ``docs``.  Rows without a ``doc_id`` are kept.
    """
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
