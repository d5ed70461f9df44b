"""Dense vector helpers for array columns and executor-side NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, x) -> total + x)"
    )


def is_finite_nonzero(vector_col: str) -> Column:
    """Check that all array elements are finite numbers and at least one is nonzero."""
    all_finite = f"forall({vector_col}, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return expr(f"{all_finite} AND exists({vector_col}, x -> x != 0)")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
