"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN component; otherwise false or null."""
    return forall(vector, lambda value: F.abs(value) < math.inf)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors without nulls to a float64 matrix, one row per vector."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // len(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows. Scaling by the largest magnitude first avoids overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
