"""Truncated SVD of a sparse matrix that is too large to collect in either dimension.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011) with a warm start:

1. Compress the columns into a fixed-width sketch. Those with the largest norms get a dedicated
   column and the rest are hashed into shared buckets. The sketch's small Gram matrix yields an
   approximation of the leading left singular vectors.
2. Multiply those by the transposed full matrix to get a basis vector for every original column.
   The basis is a distributed table.
3. Project the matrix onto the basis and solve a small eigenproblem to get the exact singular
   vectors within its span. Repeat steps 2 and 3 until the singular values converge.

This takes about four passes, whereas ARPACK, used by ``RowMatrix.computeSVD``, takes several
hundred and holds all singular vectors in one process.
"""

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, struct

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions import matrices
from shelfmatch.functions.matrices import SparseRows, SymmetricMatrixPacker
from shelfmatch.functions.memory import SLICE_ROWS, releasing, sliced_udf
from shelfmatch.operators.hubs import HubVectors
from shelfmatch.operators.sparse_blocks import SparseBlocks
from shelfmatch.operators.summation import sum_partitions
from shelfmatch.operators.vector_table import VectorTable
from shelfmatch.sources.workspace import RollingCheckpoint, materialize

SKETCH_WIDTH = 2048
NOISE_THRESHOLD = 1e-4

_CHUNK_ROWS = 1 << 16
_CHUNK_ENTRIES = 1 << 21
_BATCH_COLUMNS = 1 << 12
_MIN_DENSE_LENGTH = 96
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

LeftVectors = Callable[[pa.StructArray], np.ndarray]


class SvdAccuracy(NamedTuple):
    """Oversampling and convergence settings.

    ``spare`` is the oversampling ratio; the extra components help the last requested ones converge
    faster. Iteration stops once the relative increase is at most ``gain`` for every singular value
    and at most ``leading_gain`` for the first ten. A fit that has not converged after
    ``iterations`` iterations stops with a warning.
    """

    spare: float
    gain: float
    leading_gain: float
    iterations: int = 30


SINGULAR_VALUE_ACCURACY = SvdAccuracy(spare=0.7, gain=0.004, leading_gain=0.001)
# Features only need the subspace, which converges faster than the individual singular values.
FEATURE_ACCURACY = SvdAccuracy(spare=0.15, gain=0.04, leading_gain=0.04)


@dataclass(frozen=True)
class TruncatedSvd:
    """The leading singular values and right singular vectors (``basis`` times ``rotation``).

    Values below :data:`NOISE_THRESHOLD` times the largest are dropped. ``deviations`` are the
    population standard deviations of the projected training rows.
    """

    basis: VectorTable
    rotation: np.ndarray
    singular_values: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        components: int,
        accuracy: SvdAccuracy = SINGULAR_VALUE_ACCURACY,
        budget: int | None = None,
    ) -> "TruncatedSvd":
        """Fit on materialized rows with a unique ``key`` and sparse ``entries``, without centring.

        ``budget`` is the broadcast budget of the basis, a :class:`VectorTable`. All other
        intermediate tables are released.
        """
        operand_checkpoint = RollingCheckpoint(materialize)
        svd, _ = cls._iterate(
            _InBlocks(rows, key), components, accuracy, budget, operand_checkpoint
        )
        operand_checkpoint.release(rows.sparkSession)
        return svd

    @classmethod
    def fit_around_hubs(
        cls, rows: DataFrame, components: int, accuracy: SvdAccuracy, budget: int
    ) -> tuple["TruncatedSvd", DataFrame]:
        """Like :meth:`fit`, but use :class:`HubVectors`; the key must be a long named ``row``.

        Also returns the rows, with their ``entries`` prepared for :meth:`projector`.
        """
        matrix = _HubMatrix(rows, budget)
        return cls._iterate(
            matrix, components, accuracy, budget, RollingCheckpoint(materialize)
        )

    @classmethod
    def _iterate(
        cls,
        matrix: "_InBlocks | _AroundHubs",
        components: int,
        accuracy: SvdAccuracy,
        budget: int | None,
        operand_checkpoint: RollingCheckpoint,
    ) -> tuple["TruncatedSvd", DataFrame]:
        if components < 1:
            raise ValueError("components must be at least 1")
        left, width = _init_from_sketch(
            matrix.rows, 16 + int(components * (1 + accuracy.spare))
        )
        basis_checkpoint = RollingCheckpoint(materialize)
        operands = None
        basis = None
        for _ in range(accuracy.iterations):
            vectors = matrix.basis(basis_checkpoint, operands, left, width)
            if basis:
                basis.release()
                operand_checkpoint.release(vectors.sparkSession)
            basis = VectorTable(vectors, width, "usage", budget)
            estimates, axes = _principal_axes(_gram_matrix(basis.vectors, width))
            orthonormal = axes / estimates

            operands = matrix.operands(operand_checkpoint, basis)
            count, sums, cross_products = _moments(operands.select("entries"), basis)
            values, axes = _principal_axes(orthonormal.T @ cross_products @ orthonormal)
            rotation = orthonormal @ axes

            rank = int(
                np.sum(values[:components] >= NOISE_THRESHOLD * values.max(initial=0))
            )
            gains = 1 - estimates[:rank] / values[:rank]
            if np.all(gains <= accuracy.gain) and np.all(
                gains[:10] <= accuracy.leading_gain
            ):
                break
            to_left = (rotation / values).astype(np.float32)
            left = _with_rotation(basis.multiplier(np.float32), to_left)
            width = len(values)
        else:
            message = f"singular values still rose by up to {gains.max():.2%} in the last step"
            warnings.warn(message, ConvergenceWarning, stacklevel=3)

        values = values[:rank]
        rotation = rotation[:, :rank]
        means = sums @ rotation / max(count, 1)
        mean_sq = values**2 / max(count, 1)
        variances = np.where(
            mean_sq - means**2 > 1e-10 * mean_sq, mean_sq - means**2, 0.0
        )
        rotation = rotation * np.where(means < 0, -1, 1)
        return cls(basis, rotation, values, np.sqrt(variances)), operands

    @property
    def rank(self) -> int:
        """The number of components, which may be lower than requested."""
        return len(self.singular_values)

    def projector(self) -> Callable[[pa.StructArray], np.ndarray]:
        """Return an executor-side function that projects rows prepared by ``basis.supply``."""
        # Round shuffled products as in the fit, so that ``deviations`` matches the projected rows.
        return _with_rotation(
            self.basis.multiplier(tail_dtype=np.float32), self.rotation
        )

    def directions(self) -> DataFrame:
        """Return ``index``, ``usage`` and the loadings ``vector`` of every column in use."""
        rotation = self.rotation

        @sliced_udf("array<float>")
        def rotate(vectors: pa.Array) -> pa.Array:
            rotated = matrices.to_matrix(vectors, len(rotation)) @ rotation
            return matrices.to_vectors(rotated.astype(np.float32))

        return self.basis.vectors.select(
            "index", "usage", rotate("vector").alias("vector")
        )


class _InBlocks(NamedTuple):
    """The two matrix products of an iteration, for a block layout that co-locates rare columns."""

    rows: DataFrame
    key: Sequence[str]

    def basis(
        self,
        checkpoint: RollingCheckpoint,
        operands: DataFrame | None,
        left: LeftVectors,
        width: int,
    ) -> DataFrame:
        """Multiply the transposed matrix by the left vectors and checkpoint the result."""
        if operands is None:
            return checkpoint.advance(_initial_basis, self.rows, self.key, left, width)
        return checkpoint.advance(_transposed_product, operands, left, width)

    def operands(self, checkpoint: RollingCheckpoint, basis: VectorTable) -> DataFrame:
        """Prepare the rows for multiplication by the basis."""
        if basis.is_broadcast:
            return basis.supply(self.rows, self.key).select("entries")
        return checkpoint.advance(_compact_operands, basis, self.rows, self.key)


class _HubMatrix(NamedTuple):
    """Like :class:`_InBlocks`, for a matrix with hubs. Shuffles weights instead of vectors."""

    rows: DataFrame
    budget: int

    def basis(
        self,
        checkpoint: RollingCheckpoint,
        operands: DataFrame | None,
        left: LeftVectors,
        width: int,
    ) -> DataFrame:
        """Multiply the transposed matrix by the left vectors and checkpoint the result."""
        operands = (_as_operands(self.rows) if operands is None else operands).select(
            "entries"
        )
        hubs = HubVectors(operands, left, width, self.budget)
        vectors = checkpoint.advance(_transposed_product, operands, left, width, hubs)
        hubs.release()
        return vectors

    def operands(self, checkpoint: RollingCheckpoint, basis: VectorTable) -> DataFrame:
        """Prepare the rows for multiplication by the basis."""
        if basis.is_broadcast:
            return _as_operands(self.rows)
        return checkpoint.advance(self._with_tails, basis)

    def _with_tails(self, basis: VectorTable) -> DataFrame:
        width = basis.width

        def get_vectors(columns: pa.StructArray) -> np.ndarray:
            return matrices.to_matrix(columns.field("vector"), width, np.float32)

        # Rare columns occur in the same few rows, so pre-aggregate their vectors before shuffling.
        columns = basis.tail_columns(self.rows).selectExpr(
            "struct(entries, vector) AS entries"
        )
        tails = _transposed_product(columns, get_vectors, width).selectExpr(
            "index row", "vector"
        )
        tail = expr(f"coalesce(vector, array_repeat(float(0), {width})) AS tail")
        return _as_operands(
            self.rows.join(tails.hint("merge"), "row", "left"), tail
        ).drop("vector")


def _as_operands(rows: DataFrame, *fields: Column) -> DataFrame:
    return rows.withColumn("entries", struct("entries", "row", *fields))


def _init_from_sketch(rows: DataFrame, width: int) -> tuple[LeftVectors, int]:
    """Return a function computing up to ``width`` orthonormal left vectors, and their count."""
    sq_norms = (
        rows.select(inline("entries"))
        .groupBy("index")
        .agg(expr("sum(weight * weight) m"))
    )
    by_norm = sq_norms.orderBy(F.round("m", 6).desc(), "index").select("index")
    top_cols = np.sort(np.array(by_norm.take(SKETCH_WIDTH * 3 // 4), np.int64).ravel())
    size = len(top_cols) + SKETCH_WIDTH // 4

    def sketch(entries: pa.Array) -> SparseRows:
        sparse = SparseRows.from_arrow(entries)
        positions, is_top = matrices.locate(top_cols, sparse.indices)
        hashes = ((sparse.indices.astype(np.uint64) * _HASH_MULTIPLIER) >> 33).astype(
            np.int64
        )
        buckets = len(top_cols) + (hashes >> 1) % (size - len(top_cols))
        signs = np.where(is_top | (hashes & 1 == 0), 1.0, -1.0)
        return SparseRows(
            sparse.lengths, np.where(is_top, positions, buckets), sparse.weights * signs
        )

    def sketch_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((size, size))
        for batch in batches:
            _add_gram(gram, sketch(batch["entries"]))
        return SymmetricMatrixPacker(size).pack(gram)

    packer = SymmetricMatrixPacker(size)
    gram = packer.unpack(
        sum_partitions(rows.select("entries"), sketch_gram, len(packer))
    )

    # Each hash bucket sums many low-norm columns. Damp it so it does not dominate the top columns.
    sketch_sq_norms = np.diag(gram)
    damping = np.ones(size)
    if len(top_cols):
        median = np.median(sketch_sq_norms[: len(top_cols)])
        damping[len(top_cols) :] = np.sqrt(
            median / np.maximum(sketch_sq_norms[len(top_cols) :], median)
        )
    gram *= np.outer(damping, damping)

    subspace = np.random.default_rng(0).standard_normal((size, min(size, width)))
    for _ in range(4):
        subspace = np.linalg.qr(gram @ (gram @ subspace)).Q
    values, axes = _principal_axes(subspace.T @ gram @ subspace)
    to_left = (damping[:, None] * subspace @ axes / values).astype(np.float32)
    return lambda operands: sketch(operands.field("entries")).times(
        to_left, np.float32
    ), len(values)


def _add_gram(gram: np.ndarray, rows: SparseRows) -> None:
    """Update ``gram`` in place: sparse outer products for short rows, dense for long ones."""
    size = len(gram)
    is_long = rows.lengths >= _MIN_DENSE_LENGTH
    dense_positions = np.cumsum(is_long) - 1
    dense = np.zeros((int(is_long.sum()), size))
    for row_numbers, indices, weights in rows.tiles(_MIN_DENSE_LENGTH):
        if is_long[row_numbers[0]]:
            np.add.at(dense, (dense_positions[row_numbers, None], indices), weights)
        else:
            flat_indices = indices[:, :, None] * size + indices[:, None, :]
            products = weights[:, :, None] * weights[:, None, :]
            np.add.at(gram.reshape(-1), flat_indices.ravel(), products.ravel())
    if len(dense):
        gram += dense.T @ dense


def _initial_basis(
    rows: DataFrame, key: Sequence[str], left: LeftVectors, width: int
) -> DataFrame:
    ordered = SparseBlocks.measure(rows, key).in_order()
    return _transposed_product(
        ordered.select(struct("entries").alias("entries")), left, width
    )


def _compact_operands(
    basis: VectorTable, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build operands for checkpointing, casting tail products to float32 to match the basis."""
    tail = col("entries.tail").cast("array<float>")
    return basis.supply(rows, key).select(
        col("entries").withField("tail", tail).alias("entries")
    )


def _with_left_vectors(
    batches: Iterator[pa.RecordBatch], left: LeftVectors, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with their left vectors. Each chunk overwrites the vector buffer."""
    vectors = np.empty((_CHUNK_ROWS, width), np.float32)
    buffered = []
    n_rows = 0
    n_entries = 0

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(buffered)
        buffered.clear()
        return rows, vectors[: len(rows)]

    for batch in batches:
        pending = batch["entries"]
        while len(pending):
            operands, pending = (
                pending[: _CHUNK_ROWS - n_rows],
                pending[_CHUNK_ROWS - n_rows :],
            )
            _write_products(vectors[n_rows : n_rows + len(operands)], left, operands)
            # Copy the fields, since views would keep the whole batch and its products in memory.
            names = [name for name in ("entries", "row") if name in operands.type.names]
            copies = [pa.concat_arrays([operands.field(name)]) for name in names]
            buffered.append(pa.record_batch(copies, names))
            n_rows = n_rows + len(operands)
            n_entries = n_entries + len(copies[0].values)
            if n_rows == _CHUNK_ROWS or n_entries >= _CHUNK_ENTRIES:
                yield flush()
                n_rows = n_entries = 0
    if n_rows:
        yield flush()


def _transposed_product(
    operands: DataFrame, left: LeftVectors, width: int, hubs: HubVectors | None = None
) -> DataFrame:
    """Compute the weighted sum of the rows' left vectors for each matrix column."""

    @releasing
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, vectors in _with_left_vectors(batches, left, width):
            indices, columns = SparseRows.from_arrow(rows["entries"]).transposed()
            for col_slice, block in columns.slices(_BATCH_COLUMNS):
                block_indices = indices[col_slice]
                if hubs:
                    is_packed, packed = hubs.pack(block, rows["row"].to_numpy())
                    yield make_batch(
                        block_indices[is_packed], block.lengths[is_packed], packed
                    )
                    block_indices = block_indices[~is_packed]
                    block = block.where(~is_packed)
                sums = matrices.to_blobs(block.times(vectors, np.float32))
                yield make_batch(block_indices, block.lengths, sums)

    @releasing
    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column of a batch may continue in the next one, so carry its sum over.
        indices = usage = np.zeros(0, np.int64)
        sums = np.zeros((0, width), np.float32)
        for batch in batches:
            sorted_indices = np.append(indices, batch["index"].to_numpy())
            indices, starts, counts = np.unique(
                sorted_indices, return_index=True, return_counts=True
            )
            usage = np.add.reduceat(np.append(usage, batch["usage"].to_numpy()), starts)
            blobs = batch["vector"]
            batch_sums = (
                hubs.unpack(blobs) if hubs else matrices.from_blobs(blobs, width)
            )
            partial_sums = np.vstack([sums, batch_sums])
            group_matrix = SparseRows(
                counts, np.arange(len(partial_sums)), np.ones(len(partial_sums))
            )
            sums = group_matrix.times(partial_sums, np.float32)
            yield make_batch(indices[:-1], usage[:-1], matrices.to_vectors(sums[:-1]))
            indices = indices[-1:]
            usage = usage[-1:]
            sums = sums[-1:]
        yield make_batch(indices, usage, matrices.to_vectors(sums))

    def make_batch(
        indices: np.ndarray, usage: np.ndarray, vectors: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch({"index": indices, "usage": usage, "vector": vectors})

    partial = operands.mapInArrow(
        compute_partial_sums, "index bigint, usage bigint, vector binary"
    )
    by_column = partial.repartition("index").sortWithinPartitions("index")
    return by_column.mapInArrow(
        merge_sums, "index bigint, usage bigint, vector array<float>"
    )


def _gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    def aggregate(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (matrices.to_matrix(batch["vector"], width) for batch in batches)
        return sum((block.T @ block for block in blocks), np.zeros((width, width)))

    return sum_partitions(vectors.select("vector"), aggregate, width**2).reshape(
        width, width
    )


def _moments(
    operands: DataFrame, basis: VectorTable
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, sums and cross products of the rows projected onto the basis."""
    multiply = basis.multiplier()
    size = basis.width + 1

    def cross_products(rows: pa.StructArray) -> np.ndarray:
        block = np.ones((len(rows), size))
        _write_products(block[:, 1:], multiply, rows)
        return block.T @ block

    def aggregate(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (cross_products(batch["entries"]) for batch in batches),
            np.zeros((size, size)),
        )

    moments = sum_partitions(operands, aggregate, size**2).reshape(size, size)
    return moments[0, 0], moments[0, 1:], moments[1:, 1:]


def _write_products(
    target: np.ndarray, multiply: LeftVectors, operands: pa.StructArray
) -> None:
    """Write the products to ``target`` in slices, to limit memory used by intermediate copies."""
    for offset in range(0, len(operands), SLICE_ROWS):
        target[offset : offset + SLICE_ROWS] = multiply(
            operands.slice(offset, SLICE_ROWS)
        )


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute descending singular values and right vectors from a Gram matrix, dropping noise."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    indices = np.flatnonzero(
        eigvals > (NOISE_THRESHOLD / 10) ** 2 * eigvals.max(initial=0)
    )[::-1]
    return np.sqrt(eigvals[indices]), eigvecs[:, indices]


def _with_rotation(multiply: LeftVectors, rotation: np.ndarray) -> LeftVectors:
    return lambda operands: multiply(operands) @ rotation
