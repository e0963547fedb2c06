"""Distributed suffix array construction with the difference cover modulo 3 (DC3) algorithm.

Triples at positions not divisible by 3 are sorted and given lexicographic names. The names form a
string two thirds as long, whose suffixes are ranked recursively. Any two suffixes reach sampled
positions at a common offset of at most two symbols, so all suffixes can be merged (Kulla and
Sanders, "Scalable parallel suffix array construction").

Only the order of the windows matters, so the comparison depth shrinks to a third at each level and
the recursion is shallow. For the same reason, no window needs symbols from another block.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfmatch.llm import batches
from shelfmatch.llm.repeats.sample_sort import (
    MAX_RANGES,
    RANGE_RECORDS,
    Block,
    Order,
    Records,
    from_bytes,
    to_bytes,
)
from shelfmatch.sources.workspace import materialize

BLOCK_BYTES = 1 << 19

_DIRECT_DEPTH = 10
_BLOCKS_PER_TASK = 1 << 16
_ORIGIN_BYTES = (8, 8, 4)
_SIGN_BIT = np.int64(-(2**63))
_BLOCKS_SCHEMA = "block long, text binary, regions binary"
_WINDOWS_SCHEMA = "id long, digest long, start int, end int"

# Offsets from a position to the next sampled positions, indexed by position modulo 3.
_STEPS = ((1, 2), (0, 1), (0, 2))


def find_duplicate_windows(
    regions: DataFrame,
    length: int,
    block_bytes: int = BLOCK_BYTES,
    range_records: int = RANGE_RECORDS,
) -> DataFrame:
    """Return ``id``, ``digest``, ``start`` and ``end`` of windows that duplicate an earlier one."""

    def read_symbols(block: Block) -> np.ndarray:
        return np.frombuffer(block["text"], np.uint8)[:, None]

    def get_window_starts(block: Block) -> np.ndarray:
        sizes = _unpack_regions(block)[-1]
        return batches.ragged_range(
            batches.lengths_to_offsets(sizes)[:-1], sizes - length + 1
        )

    blocks = materialize(
        regions.mapInArrow(lambda rows: _pack_blocks(rows, block_bytes), _BLOCKS_SCHEMA)
    )
    total_bytes = regions.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    string = Records(
        blocks,
        read_symbols,
        Order.plain(1),
        max(range_records, total_bytes // MAX_RANGES),
    )
    suffixes = build_suffix_records(string, get_window_starts, length)
    read_suffixes = suffixes.read
    order = suffixes.order

    def read_with_origin(block: Block) -> np.ndarray:
        ids, digests, starts, sizes = _unpack_regions(block)
        num_windows = sizes - length + 1
        keys = [np.repeat(key ^ _SIGN_BIT, num_windows) for key in (ids, digests)]
        origin = map(
            to_bytes, [*keys, batches.ragged_range(starts, num_windows)], _ORIGIN_BYTES
        )
        return np.hstack([read_suffixes(block), *origin])

    suffix_array = replace(
        suffixes, read=read_with_origin, order=order.tagged(sum(_ORIGIN_BYTES))
    )
    splitters = suffix_array.splitters()
    broadcast_splitters = batches.share(regions.sparkSession, splitters)

    def compare_neighbours(range_id: int, records: np.ndarray) -> pa.Table:
        # The predecessor of a range's first suffix is the range's lower splitter.
        records = np.vstack([broadcast_splitters.value[:range_id][-1:], records])
        origins = records[order.equals_previous(records), order.width :]
        ids, digests, start = map(
            from_bytes, np.hsplit(origins, np.cumsum(_ORIGIN_BYTES)[:-1])
        )
        bounds = {
            "start": start.astype(np.int32),
            "end": (start + length).astype(np.int32),
        }
        return pa.table({"id": ids ^ _SIGN_BIT, "digest": digests ^ _SIGN_BIT} | bounds)

    return suffix_array.map_ranges(splitters, compare_neighbours, _WINDOWS_SCHEMA)


def build_suffix_records(
    string: Records, get_positions: Callable[[Block], np.ndarray], depth: int
) -> Records:
    """Build a sort key for each requested position that orders it by its next ``depth`` symbols."""
    read_symbols = string.read
    width = string.order.width
    if depth <= _DIRECT_DEPTH:
        return replace(
            string,
            read=lambda block: _prefix_bytes(
                read_symbols(block), get_positions(block), depth
            ),
            order=Order.plain(depth * width),
        )

    def read_sampled_triples(block: Block) -> np.ndarray:
        symbols = read_symbols(block)
        return _prefix_bytes(
            np.pad(symbols, ((0, 2), (0, 0))), _sample_positions(len(symbols)), 3
        )

    def get_required_samples(block: Block) -> np.ndarray:
        is_required = np.zeros(len(read_symbols(block)), bool)
        is_required[get_positions(block)[:, None] + np.arange(3)] = True
        return np.flatnonzero(is_required[_sample_positions(len(is_required))])

    # A three-byte triple is as compact as any name and already compares correctly: skip the sort.
    triples = replace(string, read=read_sampled_triples, order=Order.plain(3 * width))
    reduced_depth = (depth - 2) // 3
    reduced = triples.named() if width > 1 else triples
    ranks = build_suffix_records(reduced, get_required_samples, reduced_depth).named()
    read_ranks = ranks.read
    rank_width = ranks.order.width
    tail_length = depth - 3 * reduced_depth

    def build_merge_records(block: Block) -> np.ndarray:
        symbols = read_symbols(block)
        positions = get_positions(block)
        rank_at = np.zeros((len(symbols), rank_width), np.uint8)
        rank_at[_sample_positions(len(symbols))[get_required_samples(block)]] = (
            read_ranks(block)
        )
        residues = (positions % 3).astype(np.uint8)
        sampled = rank_at[positions[:, None] + np.array(_STEPS)[residues]].reshape(
            len(positions), -1
        )
        tail = _prefix_bytes(symbols, positions + depth - tail_length, tail_length)
        return np.hstack(
            [residues[:, None], _prefix_bytes(symbols, positions, 2), sampled, tail]
        )

    return replace(
        ranks,
        read=build_merge_records,
        order=_merge_order(width, rank_width, tail_length),
    )


def _merge_order(width: int, rank_width: int, tail_length: int) -> Order:
    """Build the ordering for records of a residue, two symbols, two ranks and an unranked tail."""
    ranks_start = 1 + 2 * width
    tail = range(
        ranks_start + 2 * rank_width, ranks_start + 2 * rank_width + tail_length * width
    )

    def get_key_columns(left: tuple[int, int], right: tuple[int, int]) -> list[int]:
        step = min(set(left) & set(right))
        rank_offset = ranks_start + left.index(step) * rank_width
        return [
            *range(1, 1 + step * width),
            *range(rank_offset, rank_offset + rank_width),
            *tail,
        ]

    return Order(
        tail.stop,
        [[get_key_columns(left, right) for right in _STEPS] for left in _STEPS],
    )


def _sample_positions(size: int) -> np.ndarray:
    return np.r_[1:size:3, 2:size:3]


def _prefix_bytes(symbols: np.ndarray, positions: np.ndarray, count: int) -> np.ndarray:
    """Return the bytes of the ``count`` symbols starting at each position."""
    width = symbols.shape[1]
    return np.lib.stride_tricks.sliding_window_view(symbols.ravel(), count * width)[
        positions * width
    ]


def _pack_blocks(
    batch_iter: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk]
        for batch in batch_iter
        for chunk in batches.text_batch_slices(batch["text"], block_bytes)
    )
    for block_id, rows in enumerate(
        chunks, TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    ):
        data, offsets = batches.raw_bytes(rows["text"])
        regions = np.stack(
            [rows["id"], rows["digest"], rows["start"], np.diff(offsets)]
        )
        block = {
            "block": block_id,
            "text": data.tobytes(),
            "regions": regions.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block])


def _unpack_regions(block: Block) -> np.ndarray:
    """Return the ids, digests, start offsets and sizes of a block's regions."""
    return np.frombuffer(block["regions"], np.int64).reshape(4, -1)
