"""WARC archives and a fixity audit that finds damaged records by comparing hash trees.

Each archive file has a tree over its records in order of offset: a leaf
hashes the records that start in one range of offsets, and each level above
hashes the ranges of 64 neighbours.  Two replicas are compared from the roots
down.  Only the branches that differ are followed, so a sound replica costs
one comparison for each file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF_BYTES = 1 << 16
FAN_OUT_BITS = 6
LEVELS = 3  # one range of the top level covers 256 MiB

_END = b"\r\n\r\n"
_VERSION = b"WARC/1.1\r\n"
_LENGTH, _PAGE = (re.compile(rb"\r\n" + name + rb": (\d{1,18})\r\n") for name in (b"Content-Length", b"WARC-Page-ID"))
_BATCH_BYTES = 4 << 20


def warc_records(pages: DataFrame, files: int, date: str) -> DataFrame:
    """Write pages as WARC response records, dealt over ``files`` archives.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``file``,
    ``offset``, ``page_id`` and ``record`` (the record's bytes).  ``date`` is the
    time of capture to state, such as ``2025-01-31T00:00:00Z``.  Records lie in
    order of ``page_id`` without gaps.  A null page is an empty body, a null
    ``url`` an empty target.  The extension field ``WARC-Page-ID`` states the
    page.  Choose ``files`` so that one archive fits into a task.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), body)
    name = F.sha2(F.concat_ws("\n", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "url", "html"), 256)
    record = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:sha256:"), name, F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"), F.lit("\r\nWARC-Page-ID: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"),
    ).cast("binary")
    placed = pages.select(F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(files)).cast("int").alias("file"), "page_id", record.alias("record"))
    # One partition for each archive, so that tasks stay small however many pages there are.
    placed = placed.repartitionById(files, F.col("file"))
    order = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(order), F.lit(0))
    return placed.select("file", offset.alias("offset"), "page_id", "record")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files below ``path``: archive 7 is the one file in the folder ``file=7``.

    Each archive must lie in one partition, as :func:`warc_records` and
    :func:`read_archives` return it; so nothing is shuffled here.

    Spark's text writer ends every record with the two empty lines that the
    format asks for, so the last four bytes of each ``record`` are left to it.
    It also names the files, which therefore end in ``.txt.gz``.
    """
    block = F.substring("record", F.lit(1), F.octet_length("record") - len(_END)).cast("string")
    ordered = records.sortWithinPartitions("file", "offset")
    ordered.select("file", block.alias("value")).write.partitionBy("file").text(path, compression="gzip", lineSep=_END.decode())


def unpacked(content: bytes) -> bytes:
    """The records of a WARC file, packed by gzip as a whole, one by one or not at all; of a damaged gzip file those before the damage."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    parts, packed = [], zlib.decompressobj(31)
    try:
        for at in range(0, len(content), 1 << 16):
            rest = content[at : at + (1 << 16)]
            while rest:
                parts.append(packed.decompress(rest))
                rest = packed.unused_data
                if packed.eof:
                    packed = zlib.decompressobj(31)
    except zlib.error:
        pass
    return b"".join(parts)


def split_archive(content: bytes) -> Iterator[tuple[int, int]]:
    """Where each record of a WARC file starts and ends.

    Records are told apart by their stated lengths.  Where a damaged header
    states none that holds, all bytes up to the next header count as one record.
    """
    at = 0
    while at < len(content):
        head = content.find(_END, at)
        stated = _LENGTH.search(content, at, head + 2) if head >= 0 and content.startswith(_VERSION, at) else None
        end = head + 2 * len(_END) + int(stated[1]) if stated else 0
        if not stated or content[end - len(_END) : end] != _END:
            following = content.find(_END + _VERSION, at)
            end = len(content) if following < 0 else following + len(_END)
        yield at, end
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files that :func:`write_archives` wrote below ``path``.

    Returns ``file``, ``offset``, ``page_id`` and ``record``.  ``page_id`` is null
    where the header states none or is damaged.  No files give no rows.
    """
    def batch(file: int, found: list[tuple[int, int | None, bytes]]) -> pa.RecordBatch:
        offsets, pages, records = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array([file] * len(found), pa.int32()), pa.array(offsets, pa.int64()), pa.array(pages, pa.int64()), pa.array(records, pa.binary())],
            ["file", "offset", "page_id", "record"],
        )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file, content in zip(files.column("file").to_pylist(), files.column("content"), strict=True):
                content, found, held = unpacked(content.as_py()), [], 0
                for start, end in split_archive(content):
                    page = _PAGE.search(content, start, max(start, content.find(_END, start, end) + 2))
                    found.append((start, int(page[1]) if page else None, content[start:end]))
                    held += end - start
                    if held >= _BATCH_BYTES:
                        yield batch(file, found)
                        found, held = [], 0
                if found:
                    yield batch(file, found)

    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    numbered = stored.select(F.regexp_extract("path", r"file=(\d+)/[^/]*$", 1).cast("int").alias("file"), "content")
    return numbered.mapInArrow(records, "file int, offset bigint, page_id bigint, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length`` and SHA-256 ``hash`` of every record."""
    return records.select("file", "offset", F.octet_length("record").cast("bigint").alias("length"), F.sha2("record", 256).alias("hash"))


def _digest(*parts: Column) -> Column:
    """One hash over the parts of all rows of a group, in their order."""
    rows = F.array_sort(F.collect_list(F.struct(*parts)))
    return F.sha2(F.to_json(rows).cast("binary"), 256).alias("hash")


def hash_tree(hashes: DataFrame) -> DataFrame:
    """All nodes of the trees over :func:`record_hashes`: ``file``, ``level``, ``range`` and ``hash``; level 0 has the leaves."""
    leaves = hashes.groupBy("file", F.floor(F.col("offset") / LEAF_BYTES).alias("range"))
    level = leaves.agg(_digest(F.col("offset"), F.col("length"), F.col("hash"))).select("file", F.lit(0).alias("level"), "range", "hash").checkpoint()
    tree = level
    for height in range(1, LEVELS):
        above = level.groupBy("file", F.shiftright("range", FAN_OUT_BITS).alias("range")).agg(_digest(F.col("range"), F.col("hash")))
        level = above.select("file", F.lit(height).alias("level"), "range", "hash").checkpoint()
        tree = tree.union(level)
    return tree


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Find the records in which two replicas of the same archives differ.

    Both have ``file``, ``offset`` and ``record``.  Returns ``file``,
    ``offset``, ``length`` and ``hash`` in the first replica and
    ``other_length`` and ``other_hash`` in the second; a record that one of them
    lacks is null there.  Equal replicas give no rows.
    """
    sides = [record_hashes(r).checkpoint() for r in (one, other)]
    trees = [hash_tree(s) for s in sides]
    suspects = None
    for height in reversed(range(LEVELS)):
        left, right = (t.where(F.col("level") == height).select("file", "range", F.col("hash").alias(n)) for t, n in zip(trees, ("a", "b"), strict=True))
        if suspects is not None:
            below = [F.col("file") == F.col("in_file"), F.shiftright("range", FAN_OUT_BITS) == F.col("in_range")]
            parents = suspects.withColumnsRenamed({"file": "in_file", "range": "in_range"})
            left, right = left.join(parents, below, "left_semi"), right.join(parents, below, "left_semi")
        suspects = left.join(right, ["file", "range"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "range").checkpoint()
    within = [s.withColumn("range", F.floor(F.col("offset") / LEAF_BYTES)).join(suspects, ["file", "range"], "left_semi").drop("range") for s in sides]
    renamed = within[1].withColumnsRenamed({"length": "other_length", "hash": "other_hash"})
    return within[0].join(renamed, ["file", "offset"], "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))
