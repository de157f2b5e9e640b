"""Whiten embeddings: uncorrelated components of variance one, the strongest first.

Spark adds up one small covariance matrix over all vectors; its size depends on
their length alone.  The components are its eigenvectors, which every task
then applies to its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.eigenpairs import largest_eigenpairs
from ledgerframe.llm.vectors import is_usable, matrix, vector_length

SCALE, OFFSET = 64, 1_000_000


def whole_entries(column: pa.Array, length: int) -> np.ndarray:
    """Each entry as the whole number floor(64 * c) + 1,000,000."""
    return np.floor(SCALE * matrix(column, length)).astype(np.int64) + OFFSET


def _added_up(vectors: DataFrame, measure: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray:
    """The sum of an array measured on every batch of vectors; each task sends one array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch.column("vector"))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    added = vectors.select("vector").mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(added.collect())])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project every vector on the strongest principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``.  Entries count as whole
    numbers x = floor(64 * c) + 1,000,000.  Returns one row for each vector and
    component: ``vec_id``, ``component`` (from 1), ``n`` (vectors in all),
    ``deviation`` (squared distance from the mean, times n squared; exact while
    it fits in 64 bits), ``whitened``, ``explained`` (the component's part of
    the variance) and ``identity_error`` (how far the covariance of all results
    is from the identity, at most).

    Vectors that are null, empty or hold anything but finite numbers are
    dropped.  Shorter vectors count as filled up with zeros, repeated rows count
    each, and rows without an id keep their null.  Directions without variance
    aren't components, so equal vectors, like an empty table, give no rows.
    """
    rows = vectors.where(is_usable(F.col("embedding"))).select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"))
    length = vector_length(rows, "vector")

    def count_and_sums(column: pa.Array) -> np.ndarray:
        return np.append(len(column), whole_entries(column, length).sum(0))

    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    found = _added_up(rows, count_and_sums, "bigint") if length else []
    if not len(found):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(found[0]), found[1:]
    # Whole parts of the means come off first, so that nothing is lost to rounding.
    whole = sums // n
    part = (sums - n * whole) / n

    def centred(column: pa.Array) -> np.ndarray:
        return whole_entries(column, length) - whole - part

    def products(rows: np.ndarray) -> np.ndarray:
        return (rows.T @ rows).ravel()

    covariance = _added_up(rows, lambda column: products(centred(column)), "double").reshape(length, length) / n
    values, directions = largest_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    directions = directions / np.sqrt(values)
    explained = values / np.trace(covariance)
    result = _added_up(rows, lambda column: products(centred(column) @ directions), "double").reshape(len(values), -1) / n
    identity_error = float(np.abs(result - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            column = batch.column("vector")
            deviation = ((n * whole_entries(column, length) - sums) ** 2).sum(1)
            every = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(every)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(every), n)), pa.array(deviation[every]), pa.array((centred(column) @ directions).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(every), identity_error)),
            ], schema_names)

    schema_names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(project, schema)
