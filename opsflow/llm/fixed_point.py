"""Vectors in fixed point: whole numbers, whose sums and products come out the same on any cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers. False for null, empty, or null, NaN and infinite entries."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def to_fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """floor(scale * x) + offset of every entry x."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * float(scale)) + F.lit(offset).cast("long"))


def keep_main_length(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most frequent length (of equally frequent ones the greatest), and that length; 0 without rows."""
    counts = rows.groupBy(F.size(vector_col).alias("length")).count()
    top = counts.orderBy(F.desc("count"), F.desc("length")).first()
    length = top["length"] if top else 0
    return rows.where(F.size(vector_col) == length), length


def to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of vectors as the rows of a matrix of doubles."""
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, length)
