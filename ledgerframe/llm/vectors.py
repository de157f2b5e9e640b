"""Helpers shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def vector_length(vectors: DataFrame, column: str) -> int:
    """The number of components of the longest vector; 0 without rows."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if len(values) == len(sizes) * length:
        return values.reshape(-1, length)
    filled = np.zeros((len(sizes), length))
    filled[np.arange(length) < sizes[:, None]] = values
    return filled
