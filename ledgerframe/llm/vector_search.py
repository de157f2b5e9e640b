"""Exact nearest neighbours by inner product, in three phases with one threshold for all lists.

The components are dealt into lists, each of which ranks all vectors by its own
share of the score.  First, every shard of vectors gives the best of each list
with their full scores; the k-th best of these is a safe cutoff.  A vector
whose share stays below the cutoff's equal part in every list can't reach it.
So in the second phase only entries with one sufficient share are collected,
and in the third their full scores decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.vectors import is_usable, matrix, vector_length
from ledgerframe.session import new_work_dir

SCALE = 1024
LISTS = 2
#: Vectors and queries that one task compares at a time.
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
_STEP = 256


def whole_components(column: pa.ChunkedArray, length: int) -> np.ndarray:
    """Each component as floor(1024 * x)."""
    return np.floor(SCALE * matrix(column, length))


def _shares(queries: pa.Table, rows: pa.Table, length: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """The shares of all scores in every list, for some queries at a time; a query's own row scores lowest."""
    q, x = whole_components(queries["vector"], length), whole_components(rows["vector"], length)
    # Doubles hold whole numbers up to 2^53 exactly; beyond, slower integers do.
    kind = np.float64 if np.abs(q).max() * np.abs(x).max() * length < 2**53 else np.int64
    q, x = q.astype(kind), x.astype(kind)
    lowest = -np.inf if kind is np.float64 else -(1 << 61)
    place = {row: i for i, row in enumerate(rows["row"].to_pylist())}
    own = [place.get(row) for row in queries["row"].to_pylist()]
    for start in range(0, len(q), _STEP):
        some = slice(start, min(start + _STEP, len(q)))
        shares = [q[some, i::LISTS] @ x[:, i::LISTS].T for i in range(LISTS)]
        for i, at in enumerate(own[some]):
            if at is not None:
                for share in shares:
                    share[i, at] = lowest
        yield some, shares


def _local_lists(queries: pa.Table, rows: pa.Table, k: int, length: int) -> pa.Table:
    """Phase one: the best k full scores among the entries that lead one of the shard's lists."""
    found = [pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
    if len(queries) and len(rows):
        ids = queries["row"].to_numpy()
        for some, shares in _shares(queries, rows, length):
            most = min(k, len(rows))
            leading = np.sort(np.hstack([np.argpartition(-s, most - 1)[:, :most] for s in shares]))
            scores = sum(np.take_along_axis(s, leading, 1) for s in shares)
            usable = scores > -(1 << 61)
            usable[:, 1:] &= leading[:, 1:] != leading[:, :-1]
            order = np.lexsort((-scores, ~usable))[:, :k]
            chosen = np.take_along_axis(usable, order, 1)
            best = np.take_along_axis(scores, order, 1)[chosen].astype(np.int64)
            found.append(pa.table({"query": np.repeat(ids[some], chosen.sum(1)), "score": best}))
    return pa.concat_tables(found)


def _resolved(queries: pa.Table, rows: pa.Table, k: int, length: int) -> pa.Table:
    """Phases two and three: full scores of all entries with a sufficient share, at most k of a shard for each query."""
    found = [pa.table({name: pa.array([], pa.int64()) for name in ("query", "query_id", "row", "vec_id", "score")})]
    if len(queries) and len(rows):
        cutoffs = queries["cutoff"].fill_null(-(1 << 60)).to_numpy()
        ids, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
        row_ids, vec_ids = rows["row"].to_numpy(), rows["vec_id"].to_numpy()
        for some, shares in _shares(queries, rows, length):
            cutoff = cutoffs[some]
            q, x = np.nonzero(np.logical_or.reduce([LISTS * s >= cutoff[:, None] for s in shares]))
            scores = sum(s[q, x] for s in shares)
            enough = scores >= cutoff[q]
            q, x, scores = q[enough], x[enough], scores[enough].astype(np.int64)
            order = np.lexsort((row_ids[x], vec_ids[x], -scores, q))
            q, x, scores = q[order], x[order], scores[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, x, scores = q[first], x[first], scores[first]
            at = q + some.start
            found.append(pa.table({"query": ids[at], "query_id": query_ids[at], "row": row_ids[x], "vec_id": vec_ids[x], "score": scores}))
    return pa.concat_tables(found)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, among all rows but its own.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which rows
    are queries.  Components count as floor(1024 * x), so scores are whole and
    ties exact; they must stay below 2^59.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Rows without an id, and vectors that are null, empty or hold anything but
    finite numbers take no part.  Shorter vectors count as filled up with zeros.
    Repeated rows are queries and candidates of their own.  An empty table gives
    no rows.
    """
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "search-vectors")
    usable = vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding")))
    chosen = usable.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    # Stored, so that the row numbers stay the same in both phases.
    chosen.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    length = vector_length(rows, "vector")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asked // BLOCK_ROWS))
    spread = F.xxhash64("row")
    shard, block = F.pmod(spread, F.lit(shards)), F.pmod(spread, F.lit(blocks))

    def in_cells(table: DataFrame, own: Column, others: int, factor: int, other_factor: int) -> DataFrame:
        """Send each row to every cell of its own shard or block."""
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = table.select("*", own.alias("own"), other.alias("other"))
        placed = placed.withColumn("cell", F.col("own") * factor + F.col("other") * other_factor).drop("own", "other")
        return placed.repartition(shards * blocks, "cell")

    # Read anew, as Spark can't tell the columns of two parts of one table apart.
    candidates = in_cells(spark.read.parquet(path).select("row", "vec_id", "vector"), shard, blocks, blocks, 1)
    queries = rows.where("is_query").select("row", "vec_id", "vector")

    def compare(queries: DataFrame, step, schema: str) -> DataFrame:
        cells = in_cells(queries, block, shards, 1, blocks).groupBy("cell").cogroup(candidates.groupBy("cell"))
        return cells.applyInArrow(partial(step, k=k, length=length), schema)

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    gathered = compare(queries, _local_lists, "query bigint, score bigint")
    cutoffs = gathered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).where(F.col("rank") == k)
    cutoffs = cutoffs.select(F.col("query").alias("row"), F.col("score").alias("cutoff"))
    schema = "query bigint, query_id bigint, row bigint, vec_id bigint, score bigint"
    resolved = compare(queries.join(cutoffs, "row", "left"), _resolved, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    ranked = resolved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

