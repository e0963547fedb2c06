"""Sum fixed-size numeric statistics across all partitions of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from shelfmatch.functions.memory import release_memory, releasing
from shelfmatch.sources.workspace import release_shuffles

SEGMENT_VALUES = 1 << 18
FAN_IN = 32
COLLECT_BYTES = 32 << 20

_SEGMENT_SCHEMA = "part int, start bigint, data binary"


def sum_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the length-``size`` arrays that ``summarize`` returns per partition of materialized rows.

    With many partitions the executors tree-aggregate them segment by segment, which bounds the data
    received by any task or the driver. Values are added in partition order, so the result is
    deterministic.
    """

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        values = np.asarray(summarize(batches), np.float64).ravel()
        for start in range(0, size, SEGMENT_VALUES):
            segment = values[start : start + SEGMENT_VALUES]
            if segment.any():
                yield _make_segment_batch(part, start, segment)

    def sum_segments(segments: pa.Table) -> pa.Table:
        order = np.argsort(segments["part"].to_numpy(), kind="stable").tolist()
        total = sum(np.frombuffer(segments["data"][idx].as_buffer()) for idx in order)
        part = segments["part"][order[0]].as_py()
        start = segments["start"][0].as_py()
        release_memory()
        return pa.Table.from_batches(
            [_make_segment_batch(part // FAN_IN, start, total)]
        )

    n_partitions = rows.rdd.getNumPartitions()
    segments = leaf_segments = rows.mapInArrow(
        releasing(emit_segments), _SEGMENT_SCHEMA
    )
    while n_partitions > 1 and n_partitions * size * 8 > COLLECT_BYTES:
        parent_id = floor(col("part") / FAN_IN)
        segments = segments.groupBy(parent_id, "start").applyInArrow(
            sum_segments, _SEGMENT_SCHEMA
        )
        n_partitions = -(-n_partitions // FAN_IN)

    collected = segments.toArrow()
    if segments is not leaf_segments:
        release_shuffles(segments)
    total = np.zeros(size)
    for idx in np.argsort(collected["part"].to_numpy(), kind="stable").tolist():
        start = collected["start"][idx].as_py()
        total[start : start + SEGMENT_VALUES] += np.frombuffer(
            collected["data"][idx].as_buffer()
        )
    return total


def _make_segment_batch(part: int, start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "start": [start],
            "data": [values.tobytes()],
        }
    )
