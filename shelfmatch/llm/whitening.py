"""PCA whitening of embeddings: uncorrelated, unit-variance coordinates along the principal axes.

Spark deduplicates the vectors and aggregates their sums and centred products. Only the covariance
matrix, whose size is the dimension squared, is collected to the driver, where ``feast``
decomposes it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    lit,
    posexplode,
    size,
)
from pyspark.sql.types import IntegralType

from shelfmatch.functions.matrices import to_vectors
from shelfmatch.llm.documents import restore_input_columns, nest_input_columns
from shelfmatch.llm.feast import Eigenpairs, leading_eigenpairs
from shelfmatch.llm.integer_vectors import is_finite_vector, padded_matrix
from shelfmatch.operators.summation import sum_partitions
from shelfmatch.sources.settings import read_settings, write_settings
from shelfmatch.sources.workspace import materialize

# A double-precision covariance matrix resolves eigenvalues down to this fraction of its norm.
# Smaller ones need further passes over the residuals (deflation), until only rounding error is left.
_RESOLVED_VARIANCE_RATIO = 1e-6
_NOISE_VARIANCE_RATIO = 1e-22
_LOW_BITS_MASK = (1 << 32) - 1


class Centre(NamedTuple):
    """The mean of ``n`` vectors, represented as ``whole + remainders / n``.

    It is exact for integer vectors. For floating-point vectors, ``whole`` is the approximate mean
    and ``remainders`` is the sum of the residuals, so a large offset does not lose precision.
    """

    n: int
    whole: np.ndarray
    remainders: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, dim: int) -> "Centre":
        """Compute the mean of the ``vector`` column of a materialized DataFrame."""
        n = vectors.count()
        if _element_type(vectors) == "double":
            approx_mean = _sum_vectors(vectors, np.zeros(dim)) / max(n, 1)
            return cls(n, approx_mean, _sum_vectors(vectors, approx_mean))
        exploded_df = vectors.select(posexplode("vector"))
        sums = (
            exploded_df.groupBy("pos")
            .agg(F.sum(col("col").cast("decimal(28, 0)")))
            .collect()
        )
        mean_parts = np.array(
            [divmod(int(total), n) for _, total in sorted(sums)], np.int64
        )
        return cls(n, *mean_parts.reshape(-1, 2).T)

    def subtracted_from(self, vectors: pa.Array) -> np.ndarray:
        """Centre the vectors. Integers are subtracted in 32-bit halves to preserve precision."""
        rows = padded_matrix(vectors, len(self.whole))
        if not self._is_exact_for(rows):
            return rows - self.whole - self.remainders / max(self.n, 1)
        high = (rows >> 32) - (self.whole >> 32)
        low = (rows & _LOW_BITS_MASK) - (self.whole & _LOW_BITS_MASK)
        return high * 2.0**32 + low - self.remainders / max(self.n, 1)

    def deviations(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's squared distance from the mean, times ``n**2``.

        Integer results are exact, or null if they overflow a long.
        """
        rows = padded_matrix(vectors, len(self.whole))
        approx = np.square(self.n * self.subtracted_from(vectors)).sum(axis=1)
        if not self._is_exact_for(rows):
            return pa.array(approx)
        exact = np.square(self.n * (rows - self.whole) - self.remainders).sum(axis=1)
        return pa.array(exact, mask=(approx > 1.5 * 2**63) | (exact < 0))

    def _is_exact_for(self, rows: np.ndarray) -> bool:
        return rows.dtype == self.whole.dtype == np.int64


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    ``trace`` is the total variance. ``identity_error`` is the maximum absolute difference between
    the identity matrix and the measured covariance of the whitened training vectors.
    """

    centre: Centre
    components: Eigenpairs
    trace: float
    identity_error: float

    @classmethod
    def fit(cls, vectors: DataFrame, num_components: int) -> "Whitening":
        """Fit the top ``num_components`` principal components of the distinct ``vector`` values.

        Elements may be integers or floats. Null vectors and vectors with null or non-finite
        elements are dropped, duplicates count once, and shorter vectors are zero-padded.
        Zero-variance directions cannot be whitened, so rank-deficient input gives fewer
        components, and empty input gives none. Repeated eigenvalues get arbitrary orthogonal axes.
        The largest-magnitude element of each axis is positive.
        """
        if num_components < 1:
            raise ValueError("count must be positive")
        distinct_df, dim = _distinct_vectors(vectors)
        centre = Centre.of(distinct_df, dim)
        covariance = _covariance(distinct_df, centre, lambda rows: rows, dim)
        trace = float(covariance.trace())
        components = Eigenpairs.none(dim)
        while covariance.trace() > _NOISE_VARIANCE_RATIO * trace:
            new_components = leading_eigenpairs(
                covariance,
                num_components - len(components.values),
                _RESOLVED_VARIANCE_RATIO,
            )
            components = _clean_eigenpairs(
                components.followed_by(new_components),
                _NOISE_VARIANCE_RATIO * trace / dim,
            )
            if len(components.values) == min(num_components, dim):
                break
            axes = components.vectors
            covariance = _covariance(
                distinct_df, centre, lambda x: x - x @ axes @ axes.T, dim
            )

        projection = components.vectors / np.sqrt(components.values)
        output_dim = len(components.values)
        whitened_covariance = _covariance(
            distinct_df, centre, lambda rows: rows @ projection, output_dim
        )
        return cls(
            centre,
            components,
            trace,
            float(np.abs(whitened_covariance - np.eye(output_dim)).max(initial=0)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Read a whitening transform written by :meth:`save`."""
        settings = read_settings(spark, path)
        centre = Centre(settings["n"], *np.array(settings["mean"], settings["entries"]))
        eigenvalues = np.array(settings["values"])
        axes = np.reshape(settings["axes"], (len(centre.whole), len(eigenvalues)))
        return cls(
            centre,
            Eigenpairs(eigenvalues, axes),
            settings["trace"],
            settings["identity_error"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the transform to a new directory at full precision, so results are reproducible."""
        settings = {
            "n": self.centre.n,
            "mean": [self.centre.whole.tolist(), self.centre.remainders.tolist()],
            "entries": self.centre.whole.dtype.name,
            "values": self.components.values.tolist(),
            "axes": self.components.vectors.tolist(),
            "trace": self.trace,
            "identity_error": self.identity_error,
        }
        write_settings(spark, path, settings)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.components.values / self.trace).tolist()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Keep rows with a finite ``vector`` and add ``whitened`` and ``deviation``; no shuffle.

        ``whitened`` has one coordinate per component. ``deviation`` is the squared distance from
        the mean times ``n**2``. If both the input and training vectors are integers, it is an exact
        long, or null on overflow; otherwise it is a double. Duplicate rows are preserved, and
        elements beyond the fitted dimension are ignored.
        """
        centre = self.centre
        projection = self.components.vectors / np.sqrt(self.components.values)
        element_type = (
            _element_type(vectors) if centre.whole.dtype == np.int64 else "double"
        )

        @arrow_udf(f"struct<whitened: array<double>, deviation: {element_type}>")
        def whiten(rows: pa.Array) -> pa.Array:
            # Unlike matmul, einsum gives identical results for identical rows in any batch.
            coordinates = np.einsum(
                "ij,kj->ik", centre.subtracted_from(rows), projection.T.copy()
            )
            fields = [to_vectors(coordinates), centre.deviations(rows)]
            return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        vector = col("vector").cast(f"array<{element_type}>")
        nested_df = nest_input_columns(
            vectors.where(is_finite_vector(vector)), found=whiten(vector)
        )
        return restore_input_columns(
            nested_df, {name: col("found")[name] for name in ("whitened", "deviation")}
        )


def _element_type(vectors: DataFrame) -> str:
    element_type = vectors.select("vector").schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Zero-pad, deduplicate and materialize the valid vectors; return them and their dimension."""
    vector = col("vector").cast(f"array<{_element_type(vectors)}>")
    valid_df = vectors.where(is_finite_vector(vector))
    dim = valid_df.agg(F.max(size(vector))).first()[0] or 0
    padded = concat(vector, array_repeat(lit(0), dim - size(vector)))
    return materialize(valid_df.select(padded.alias("vector")).distinct()), dim


def _sum_vectors(vectors: DataFrame, offset: np.ndarray) -> np.ndarray:
    """Sum the materialized vectors after subtracting ``offset`` from each."""

    def aggregate_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            padded_matrix(batch["vector"], len(offset)) - offset
            for batch in record_batches
        )
        return sum((block.sum(axis=0) for block in blocks), np.zeros(len(offset)))

    return sum_partitions(vectors, aggregate_partition, len(offset))


def _covariance(
    vectors: DataFrame,
    centre: Centre,
    linear_map: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Centre the materialized vectors, apply ``linear_map`` and return the covariance matrix."""

    def sum_outer_products(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            linear_map(centre.subtracted_from(batch["vector"]))
            for batch in record_batches
        )
        return sum(
            (block.T @ block for block in blocks), np.zeros((output_dim, output_dim))
        )

    return sum_partitions(vectors, sum_outer_products, output_dim**2).reshape(
        output_dim, output_dim
    ) / max(centre.n, 1)


def _clean_eigenpairs(eigenpairs: Eigenpairs, noise_floor: float) -> Eigenpairs:
    """Keep eigenpairs above the noise floor, orthonormalize the axes and normalize their signs."""
    is_above_noise = eigenpairs.values > noise_floor
    axes = np.linalg.qr(eigenpairs.vectors[:, is_above_noise]).Q
    largest_elements = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
    return Eigenpairs(
        eigenpairs.values[is_above_noise], axes * np.sign(largest_elements)
    )
