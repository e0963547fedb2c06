"""Integer quantisation of embeddings, so that sums and products are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from shelfmatch.functions.vectors import is_finite

# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null or non-finite elements. Never returns null."""
    return coalesce(forall(vector, lambda x: is_finite(x.cast("double"))), lit(False))


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each element by ``scale`` and floor it, keeping the result as a double.

    Returns null if the vector is null or has a null or non-finite element.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    floored = transform(
        scaled,
        lambda x: when(F.abs(x) < _DOUBLE_INTEGRAL_THRESHOLD, floor(x)).otherwise(x),
    )
    return when(is_finite_vector(vector), floored)


def quantize_to_longs(vector: Column, scale: float) -> Column:
    """Like :func:`quantize`, but return longs. Out-of-range elements are clamped to the long range."""
    floored = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(vector), floored)


def padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
