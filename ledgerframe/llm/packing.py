"""Pack documents into training sequences of fixed length with little padding.

Documents longer than a window are first cut into full windows.  What remains
is placed best fit, longest piece first: a segment tree over the possible
remaining capacities finds the open window that a piece fills most tightly.
Pieces are dealt at random to groups of a few thousand that are packed apart,
so no task sees more than its share, and each group is large enough to leave
next to no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import cached_ids, text_bytes
from ledgerframe.session import new_work_dir

PIECES_PER_GROUP = 4096
PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class OpenWindows:
    """Windows with room left, found by the least capacity that still suffices.

    The leaves of a binary tree stand for the capacities 0 to ``size``; a node
    is set while any window below it is open.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        node = capacity + self.leaves
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, capacity) with the least capacity of ``length`` or more."""
        node = length + self.leaves
        if not self.open[node]:
            while node % 2 or not self.open[node + 1]:  # larger capacities lie below right siblings
                node //= 2
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.open[2 * node])
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            self.open[node] = 0
            while node > 1 and not (self.open[node] or self.open[node ^ 1]):
                node //= 2
                self.open[node] = 0
        return window, capacity


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece; no piece is longer than ``size``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, count = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, count = (count, size), count + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            rooms.add(found[0], found[1] - length)
    return window, offset


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Token pieces of at most ``size`` ids: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""
    end = np.uint32(end_id).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = cached_ids(tokenizer).encode
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for at in range(0, total, size):
                    piece = ids[4 * at : 4 * (at + size)]
                    rows.append((name, at, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows) if rows else [[]] * 5
            names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(pieces, PIECE_COLUMNS)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Place all ids of all documents, each followed by ``end_id``, into sequences of ``size`` ids.

    Returns one row per piece: the piece columns of :func:`cut_documents`, then
    ``sequence_id`` and ``offset`` (where the piece starts in its sequence).
    Pieces lie in a sequence without gaps; only its end may need padding.  A
    null text counts as empty: its document is the end id alone.  Repeated rows
    are packed as often as they occur.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-pieces")
    cut_documents(docs, tokenizer, end_id, size).write.parquet(path)
    pieces = spark.read.schema(PIECE_COLUMNS).parquet(path)
    groups = max(1, pieces.count() // PIECES_PER_GROUP)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        window, offset = best_fit_decreasing(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["part"] * (1 << 32) + window, offset=offset).drop(columns="part")

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(pack, f"{PIECE_COLUMNS}, sequence_id bigint, offset bigint")
