"""Token-id files: whole documents as compressed, checksummed blocks of ids in ``doc_id`` order.

A data set is a folder of Parquet files.  Each row is a *segment*: the ids of
some whole documents, one after the other, in independently coded blocks (see
:mod:`ledgerframe.llm.range_coder`), with the documents' ids and lengths beside
them.  ``shard`` numbers the written files in order; ``first`` counts the ids of
a shard before the segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from ledgerframe.llm.texts import cached_ids, text_bytes

SEGMENT_SCHEMA = "shard int, first bigint, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, blocks array<binary>"
_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.binary())),
])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order to ``path``.

    A null text counts as empty, so its document holds the end id alone.  A
    null ``doc_id`` comes first; equal ones stay together in any order.  Other
    columns are ignored.  ``tokenizer`` is a lower-casing word-level BPE file
    that every worker can read.
    """
    end = np.uint32(end_id).tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = cached_ids(tokenizer).encode, TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks = [encode_block(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            row = {"shard": shard, "first": first, "doc_ids": names, "lengths": [len(p) // 4 for p in parts], "n_ids": len(ids), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], _SEGMENT)

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch), strict=True):
                ids = encode(text) + end
                if names and held + len(ids) > 4 * BLOCK_IDS:
                    yield packed()
                    first, names, parts, held = first + held // 4, [], [], 0
                names.append(name)
                parts.append(ids)
                held += len(ids)
        if names:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a data set, decoded from its blocks.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of its ids as little-endian 32-bit integers).  A
    damaged block stops the read with an error.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = b"".join(decode_block(b).tobytes() for b in row["blocks"])
                ends = 4 * np.cumsum(np.array(row["lengths"], np.int64))
                starts = ends - 4 * np.array(row["lengths"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before"] + row["first"] + starts // 4, pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each written file: the only part that meets in one task and is broadcast.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    placed = segments.join(F.broadcast(before), "shard").select("before", "first", "doc_ids", "lengths", "blocks")
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
