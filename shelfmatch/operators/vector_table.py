"""Multiply sparse rows by a table of dense vectors, such as word vectors or SVD loadings."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, inline
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfmatch.functions.matrices import SparseRows, locate, to_matrix, to_vectors
from shelfmatch.functions.memory import releasing
from shelfmatch.operators.lookup import LookupTable, vector_budget
from shelfmatch.operators.sparse_blocks import SparseBlocks, indices_of
from shelfmatch.sources.workspace import ensure_materialized

_BATCH_ROWS = 1 << 11


class VectorTable:
    """A table of ``index`` and ``vector`` whose most used vectors are broadcast as one matrix.

    For vectors beyond the broadcast ``budget`` (the tail), the sparse rows are partitioned into
    blocks of bounded size. Each vector is shuffled once to every block that uses it and streamed
    through the multiplication.
    """

    def __init__(
        self,
        vectors: DataFrame,
        width: int,
        usage: str | DataFrame,
        budget: int | None = None,
    ):
        self.vectors = vectors
        self.width = width
        if budget is None:
            budget = vector_budget(vectors.sparkSession)
        self._lookup = LookupTable.measure(vectors, "index", usage, budget)
        head = as_matrix(self._lookup.head.select("index", "vector").toArrow(), width)
        self._head = vectors.sparkSession.sparkContext.broadcast(head)

    @property
    def is_broadcast(self) -> bool:
        """Whether every vector is broadcast, so that :meth:`supply` needs no shuffle."""
        return self._lookup.tail is None

    def release(self) -> None:
        """Destroy the broadcast matrix. Call only when no pending computation depends on it."""
        self._head.destroy()

    def supply(
        self, df: DataFrame, key: Sequence[str], columns: Sequence[str] = ("entries",)
    ) -> DataFrame:
        """Convert sparse vector columns to operands for :meth:`multiplier`.

        An operand is a struct of the ``entries`` and, if needed, their product with the ``tail``.
        """
        if self.is_broadcast:
            return df.withColumns(
                {name: expr(f"struct({name} entries)") for name in columns}
            )
        operands = {
            name: expr(f"struct({name} entries, _{name}_tail tail)") for name in columns
        }
        with_products = self._with_tail_products(ensure_materialized(df), key, columns)
        return with_products.withColumns(operands).select(*df.columns)

    def multiplier(
        self, dtype=np.float64, tail_dtype=None
    ) -> Callable[[pa.StructArray], np.ndarray]:
        """Return an executor-side function that computes each operand's weighted sum of vectors.

        Unknown indices contribute zero.
        """
        head, width = self._head, self.width

        def multiply(operands: pa.StructArray) -> np.ndarray:
            product = _product(operands.field("entries"), *head.value, dtype)
            if "tail" in operands.type.names:
                product += to_matrix(operands.field("tail"), width, tail_dtype or dtype)
            return product

        return multiply

    def tail_columns(self, df: DataFrame) -> DataFrame:
        """Return each non-broadcast ``vector`` with ``entries`` for every ``row`` that uses it."""
        cells = df.select("row", inline("entries"))
        hot_keys = self._lookup.head.select("index")
        entries = expr(
            "sort_array(collect_list(struct(row AS index, weight))) AS entries"
        )
        columns = (
            cells.join(broadcast(hot_keys), "index", "left_anti")
            .groupBy("index")
            .agg(entries)
        )
        return columns.join(self._lookup.tail.hint("merge"), "index")

    def _with_tail_products(
        self, df: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        width = self.width
        blocks = SparseBlocks.measure(df, key, columns)
        block_rows = blocks.numbered()
        lookup_keys = block_rows.select(
            "_block", explode(indices_of(columns)).alias("index")
        )
        block_vectors = self._lookup.join_tail(lookup_keys, distinct=True)
        block_vectors = block_vectors.selectExpr(
            "_block", "index AS _index", "vector AS _vector"
        )
        # The sparse rows have a null index, so they sort before their block's vectors.
        combined = block_rows.unionByName(block_vectors, allowMissingColumns=True)
        combined = blocks.arrange(combined, "_index", *key).drop("_block")
        tail_fields = [
            StructField(f"_{name}_tail", ArrayType(DoubleType())) for name in columns
        ]
        return combined.mapInArrow(
            releasing(lambda batches: _multiply_block(batches, columns, width)),
            StructType([*combined.drop("_index", "_vector").schema, *tail_fields]),
        ).coalesce(blocks.tasks)


class _RunningProduct:
    """Accumulates the product of sparse rows with vectors batched in ascending index order."""

    def __init__(self, entries: pa.ChunkedArray, width: int):
        sparse = SparseRows.from_arrow(entries)
        order = np.argsort(sparse.indices, kind="stable")
        self.rows = sparse.row_numbers()[order]
        self.indices = sparse.indices[order]
        self.weights = sparse.weights[order]
        self.total = np.zeros((len(entries), width))

    def add(self, indices: np.ndarray, matrix: np.ndarray) -> None:
        """Add the contribution of one batch of vectors to the running total."""
        start = np.searchsorted(self.indices, indices[0])
        stop = np.searchsorted(self.indices, indices[-1], "right")
        hits = start + np.flatnonzero(locate(indices, self.indices[start:stop])[1])
        hits = hits[np.argsort(self.rows[hits], kind="stable")]
        row_numbers, lengths = np.unique(self.rows[hits], return_counts=True)
        matched = SparseRows(
            lengths, locate(indices, self.indices[hits])[0], self.weights[hits]
        )
        for row_slice, sparse in matched.slices(_BATCH_ROWS):
            self.total[row_numbers[row_slice]] += sparse.times(matrix)


def _multiply_block(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a block's rows, stream its vectors, then yield the rows with a product per column."""
    buffered, products = [], []

    def get_or_create_products() -> list[_RunningProduct]:
        block = pa.Table.from_batches(buffered)
        return products or [_RunningProduct(block[name], width) for name in columns]

    for batch in batches:
        n_rows = batch["_index"].null_count
        if n_rows:
            buffered.append(batch[:n_rows].drop_columns(["_index", "_vector"]))
        if vectors := batch[n_rows:]:
            products, matrix = get_or_create_products(), to_matrix(
                vectors["_vector"], width, np.float32
            )
            for product in products:
                product.add(vectors["_index"].to_numpy(), matrix)
    if not buffered:
        return
    products, offset = get_or_create_products(), 0
    for batch in pa.Table.from_batches(buffered).to_batches(_BATCH_ROWS):
        for name, product in zip(columns, products):
            tail = to_vectors(product.total[offset : offset + len(batch)])
            batch = batch.append_column(f"_{name}_tail", tail)
        offset += len(batch)
        yield batch


def as_matrix(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices and a matrix with the corresponding vectors as rows."""
    indices = vectors["index"].to_numpy()
    order = np.argsort(indices)
    return indices[order], to_matrix(vectors["vector"], width, np.float32)[order]


def _product(
    entries: pa.Array, indices: np.ndarray, matrix: np.ndarray, dtype=np.float64
) -> np.ndarray:
    return SparseRows.from_arrow(entries).restricted_to(indices).times(matrix, dtype)
