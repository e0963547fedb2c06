"""Conversions between Arrow batches and numpy matrices for executor-side linear algebra."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TILE_VALUES = 1 << 17
_GATHER_BATCH_ENTRIES = 1 << 13


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Stack non-null vectors of length ``width`` as matrix rows. ``dtype=None`` avoids a copy."""
    values = _combine_chunks(vectors).flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to an Arrow list."""
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes, which Spark transfers without decoding the values."""
    data = np.ascontiguousarray(matrix, np.float32)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.shape[1] * data.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(data), buffers)


def from_blobs(blobs: pa.Array, width: int) -> np.ndarray:
    """Deserialize the output of :func:`to_blobs` into a matrix."""
    return np.frombuffer(b"".join(blobs.to_pylist()), np.float32).reshape(
        len(blobs), width
    )


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the log-softmax along the last axis."""
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def locate(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in ``sorted_keys`` and whether it is present."""
    positions = np.searchsorted(sorted_keys, values)
    found = positions < len(sorted_keys)
    found[found] = sorted_keys[positions[found]] == values[found]
    return positions, found


class SymmetricMatrixPacker:
    """Packs fixed-size symmetric matrices as lower triangles, halving the size of task results."""

    def __init__(self, size: int):
        self.size = size
        self._lower = np.tri(size, dtype=bool)

    def __len__(self) -> int:
        return self.size * (self.size + 1) // 2

    def pack(self, matrix: np.ndarray) -> np.ndarray:
        """Return the lower triangle as a flat array."""
        return matrix[self._lower]

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Rebuild the full symmetric matrix."""
        matrix = np.empty((self.size, self.size))
        matrix[self._lower] = matrix.T[self._lower] = packed
        return matrix


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``size`` rows. The last may be shorter."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= size:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending:
        yield pending


class SparseRows(NamedTuple):
    """A batch of sparse rows in a CSR-like layout: row lengths plus flat indices and weights."""

    lengths: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, entries: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Build sparse rows from a column of type ``array<struct<index, weight>>``."""
        entries = _combine_chunks(entries)
        flat = entries.flatten()
        return cls(
            entries.value_lengths().fill_null(0).to_numpy(),
            flat.field("index").to_numpy(),
            flat.field("weight").to_numpy(),
        )

    def tiles(
        self, values_per_entry: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row numbers, indices and weights for cache-sized tiles of equal-length rows."""
        offsets = np.cumsum(self.lengths) - self.lengths
        by_length = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[by_length], return_index=True)
        for length, rows in zip(
            lengths.tolist(), np.split(by_length, group_starts[1:])
        ):
            if length == 0:
                continue
            rows_per_tile = max(1, _TILE_VALUES // max(1, length * values_per_entry))
            for start in range(0, len(rows), rows_per_tile):
                tile = rows[start : start + rows_per_tile]
                positions = offsets[tile, None] + np.arange(length)
                yield tile, self.indices[positions], self.weights[positions]

    def slices(self, batch_size: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield ``(row slice, batch)`` for consecutive batches of ``batch_size`` rows."""
        offsets = np.append(0, np.cumsum(self.lengths))
        for start in range(0, len(self.lengths), batch_size):
            rows = slice(start, min(start + batch_size, len(self.lengths)))
            entries = slice(offsets[rows.start], offsets[rows.stop])
            yield rows, SparseRows(
                self.lengths[rows], self.indices[entries], self.weights[entries]
            )

    def times(self, matrix: np.ndarray, dtype=np.float64) -> np.ndarray:
        """Multiply by a dense matrix whose rows correspond to the sparse column indices."""
        product = np.zeros((len(self.lengths), matrix.shape[1]), dtype)
        for rows, indices, weights in self.tiles(matrix.shape[1]):
            # Gather in batches: a very long row, such as a frequent term's column, would otherwise
            # copy the whole matrix.
            for start in range(0, indices.shape[1], _GATHER_BATCH_ENTRIES):
                batch = slice(start, start + _GATHER_BATCH_ENTRIES)
                partial_sums = (
                    weights[:, None, batch].astype(dtype) @ matrix[indices[:, batch]]
                )
                product[rows] = (
                    partial_sums[:, 0] + product[rows] if start else partial_sums[:, 0]
                )
        return product

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter rows by a boolean mask."""
        entry_mask = np.repeat(mask, self.lengths)
        return SparseRows(
            self.lengths[mask], self.indices[entry_mask], self.weights[entry_mask]
        )

    def restricted_to(self, sorted_indices: np.ndarray) -> "SparseRows":
        """Keep only the columns in ``sorted_indices``, reindexed by their position in it."""
        positions, found = locate(sorted_indices, self.indices)
        lengths = np.bincount(self.row_numbers()[found], minlength=len(self.lengths))
        return SparseRows(lengths, positions[found], self.weights[found])

    def transposed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the sorted indices of the non-empty columns, and those columns as sparse rows."""
        order = np.argsort(self.indices, kind="stable")
        columns, lengths = np.unique(self.indices, return_counts=True)
        return columns, SparseRows(
            lengths, self.row_numbers()[order], self.weights[order]
        )


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
