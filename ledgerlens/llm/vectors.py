"""Read embedding columns as matrices inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for a vector with components that are all present and finite."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def vector_length(df: DataFrame, vector: str) -> int:
    """The one length of all vectors of ``df``, 0 for an empty table. Raises if
    lengths differ, as distances between such vectors are not defined."""
    low, high = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if low != high:
        raise ValueError(f"vectors have from {low} to {high} components")
    return low or 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row of the matrix per vector of the column."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
