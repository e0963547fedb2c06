"""Giving back the memory of finished tasks.

Spark keeps its Python workers, several for each core, and their allocators keep what a task has
freed. Idle workers would thus each stay as large as the largest task that they ever ran.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_ROWS = 1 << 10

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return to the system what Arrow has freed and, where the C library can, what numpy has."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(work: BatchTransform) -> BatchTransform:
    """A function for ``mapInArrow`` that does the work and then calls :func:`release_memory`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def sliced_udf(kind: str) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Like ``arrow_udf``, for work on single rows whose matrices far outweigh its batches.

    The work gets :data:`SLICE_ROWS` rows at a time, and what it frees is given back.
    """

    def decorate(work: Callable[..., pa.Array]) -> Callable[..., Column]:
        def run(*columns: pa.Array) -> pa.Array:
            tops = range(0, max(len(columns[0]), 1), SLICE_ROWS)
            slices = (
                [column.slice(top, SLICE_ROWS) for column in columns] for top in tops
            )
            result = pa.concat_arrays([work(*some) for some in slices])
            release_memory()
            return result

        run.__name__ = work.__name__
        return arrow_udf(run, kind)

    return decorate
