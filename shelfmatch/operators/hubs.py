"""Hubs: the few rows of a sparse matrix that hold most of its entries, such as frequent words.

Most entries of a rare column fall in hub rows. With the hub vectors broadcast, the column's
weighted sum can be shuffled as a few weights and reconstructed after the shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.matrices import SparseRows, from_blobs, locate, to_vectors
from shelfmatch.functions.memory import sliced_udf
from shelfmatch.operators.vector_table import as_matrix

MIN_HUB_LENGTH = 16

_LINK_DTYPE = np.dtype([("place", np.int32), ("weight", np.float32)])


class HubVectors:
    """Broadcasts the left vectors of the rows with the most entries, up to ``budget`` bytes.

    The ``entries`` column of ``operands`` must be a struct with ``entries`` and a unique ``row``.
    """

    def __init__(
        self,
        operands: DataFrame,
        left_vector_fn: Callable[[pa.StructArray], np.ndarray],
        width: int,
        budget: int,
    ):
        self.width = width
        length = F.size("entries.entries")
        capacity = budget // (4 * width + 8)
        min_length = float("inf")
        for size, count in sorted(operands.groupBy(length).count().collect())[::-1]:
            capacity -= count
            if capacity < 0 or size < MIN_HUB_LENGTH:
                break
            min_length = size

        @sliced_udf("array<float>")
        def left_vector(batch: pa.Array) -> pa.Array:
            return to_vectors(left_vector_fn(batch).astype(np.float32))

        hubs_df = operands.where(length >= min_length).select(
            "entries.row", left_vector("entries")
        )
        hub_matrix = as_matrix(hubs_df.toDF("index", "vector").toArrow(), width)
        self._head = operands.sparkSession.sparkContext.broadcast(hub_matrix)

    def release(self) -> None:
        """Destroy the broadcast matrix. Call only when no pending computation depends on it."""
        self._head.destroy()

    def pack(
        self, columns: SparseRows, row_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Serialize the columns that reference only hubs and take fewer bytes than a dense sum.

        Return a boolean mask of the packed columns and their binary encodings.
        """
        hub_indices, is_hub = locate(self._head.value[0], row_ids[columns.indices])
        is_packed = columns.lengths * _LINK_DTYPE.itemsize < 4 * self.width
        is_packed[columns.row_numbers()[~is_hub]] = False
        packed = columns._replace(indices=hub_indices).where(is_packed)
        entries = np.empty(len(packed.indices), _LINK_DTYPE)
        entries["place"], entries["weight"] = packed.indices, packed.weights
        offsets = np.append(0, np.cumsum(packed.lengths) * _LINK_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        return is_packed, pa.Array.from_buffers(
            pa.binary(), len(packed.lengths), buffers
        )

    def unpack(self, blobs: pa.Array) -> np.ndarray:
        """Decode a mix of packed columns and serialized dense sums into a matrix of sums."""
        sizes = pc.binary_length(blobs).to_numpy()
        is_packed = sizes < 4 * self.width
        entries = np.frombuffer(
            b"".join(blobs.filter(is_packed).to_pylist()), _LINK_DTYPE
        )
        packed = SparseRows(
            is_packed * sizes // _LINK_DTYPE.itemsize,
            entries["place"],
            entries["weight"],
        )
        sums = packed.times(self._head.value[1], np.float32)
        sums[~is_packed] = from_blobs(blobs.filter(~is_packed), self.width)
        return sums
