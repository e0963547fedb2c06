"""Find candidate text regions whose windows may be duplicated elsewhere in the corpus.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings. Identical
windows have the same anchor, and adjacent windows usually share one. A window whose anchor occurs
only once is therefore unique. Hash collisions can only add candidates, never drop them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmatch.llm import batches

REGIONS_SCHEMA = "id long, digest long, start int, size int, text binary, home long, is_common boolean"

COMMON_ANCHOR_THRESHOLD = 32
SECTION_WINDOWS = 1 << 14

_SLAB_BYTES = 1 << 16
_RUNS_SCHEMA = (
    "id long, digest long, start int, end int, anchor long, recurs boolean, salt int"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_regions(
    texts: DataFrame, length: int, common_threshold: int = COMMON_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return regions of the keyed texts that cover each window with a non-unique anchor once.

    All windows with the same anchor get the same shard key (``home``), a section of one of the
    texts containing it, so a duplicated passage is shuffled as one region. Regions whose anchors
    occur more than ``common_threshold`` times are flagged ``is_common``; their shard key is only a
    hint, and they may be split freely.
    """
    # Salts depend on a row's batch, so sort to keep task retries deterministic.
    runs = texts.sortWithinPartitions("id", "digest").mapInArrow(
        lambda batch_iter: (
            _build_anchor_run_batch(batch, length, common_threshold)
            for batch in batch_iter
        ),
        _RUNS_SCHEMA,
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    section = xxhash64("id", "digest", floor(col("start") / SECTION_WINDOWS))
    is_common = (col("uses") > common_threshold) | (col("salt") != 0)
    shard_key = when(is_common, col("anchor")).otherwise(col("section"))
    run = struct("start", "end", "home", "is_common")
    candidate_runs = (
        runs.withColumns(
            {
                "uses": count("*").over(by_anchor),
                "section": F.min(section).over(by_anchor),
            }
        )
        .where((col("uses") > 1) | col("recurs") | is_common)
        .withColumns({"home": shard_key, "is_common": is_common})
        .groupBy("id", "digest")
        .agg(sort_array(collect_set(run)).alias("runs"))
    )
    return (
        texts.dropDuplicates(["id", "digest"])
        .join(candidate_runs, ["id", "digest"])
        .mapInArrow(
            lambda batch_iter: _extract_regions(batch_iter, length), REGIONS_SCHEMA
        )
    )


def machine_words(data: np.ndarray, max_bytes: int) -> np.ndarray:
    """View the bytes at each offset as the widest 1, 2, 4 or 8-byte integer within ``max_bytes``."""
    size = 1 << min(max_bytes.bit_length() - 1, 3)
    return np.ndarray(max(len(data) - size + 1, 0), f"u{size}", data, strides=(1,))


def _build_anchor_run_batch(
    batch: pa.RecordBatch, length: int, common_threshold: int
) -> pa.RecordBatch:
    """Build a batch's anchor runs, salting occurrences beyond those that prove an anchor common."""
    chunks = batches.text_batch_slices(batch["text"], _SLAB_BYTES)
    chunk_runs = [
        _find_anchor_runs(batch["text"][chunk], chunk.start, length) for chunk in chunks
    ]
    row, start, end, anchor, recurs = map(np.concatenate, zip(*chunk_runs))
    order = np.argsort(anchor)
    excess = order[common_threshold + 1 :]
    excess = excess[anchor[excess] == anchor[order[: len(excess)]]]
    salt = np.zeros(len(anchor), np.int32)
    salt[excess] = excess + 1
    keys = {"id": batch["id"].take(row), "digest": batch["digest"].take(row)}
    bounds = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    return pa.record_batch(
        keys | bounds | {"anchor": anchor, "recurs": recurs, "salt": salt}
    )


def _find_anchor_runs(
    texts: pa.Array, first_row: int, length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of same-anchor windows: row, start, end, anchor and whether it recurs in the run."""
    data, offsets = batches.raw_bytes(texts)
    anchor_bytes = max(2 * length // 5, 1)
    words = machine_words(np.pad(data, (0, length)), anchor_bytes)
    hashes = _sliding_window_reduce(
        words * _HASH_MULTIPLIER,
        words.itemsize,
        anchor_bytes,
        lambda a, b: a * _HASH_MULTIPLIER ^ b,
    )
    anchors = _sliding_window_reduce(hashes, 1, length - anchor_bytes + 1, np.minimum)

    num_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    num_sections = -(-num_windows // SECTION_WINDOWS)
    section_starts = (
        batches.ragged_range(np.zeros_like(num_sections), num_sections)
        * SECTION_WINDOWS
    )
    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[np.repeat(offsets[:-1], num_sections) + section_starts] = True
    is_boundary[offsets[:-1] + num_windows] = True
    boundaries = np.flatnonzero(is_boundary)

    # An anchor that is still the minimum after sliding out of the window must occur again.
    recurrences = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_boundary[1:]
    )
    recurs = np.zeros(len(boundaries), bool)
    recurs[np.searchsorted(boundaries, recurrences, "right") - 1] = True

    row = np.searchsorted(offsets[:-1], boundaries, "right") - 1
    runs = np.flatnonzero(boundaries - offsets[row] < num_windows[row])
    row = row[runs]
    start = boundaries[runs]
    end = boundaries[runs + 1]
    anchor = anchors[start].view(np.int64)
    return (
        row + first_row,
        start - offsets[row],
        end - offsets[row],
        anchor,
        recurs[runs],
    )


def _sliding_window_reduce(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``target_span`` positions by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _extract_regions(
    batch_iter: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge each text's runs that share a destination, and extract the bytes of their windows."""
    for rows in (
        batch[chunk]
        for batch in batch_iter
        for chunk in batches.text_batch_slices(batch["text"])
    ):
        row = batches.segment_ids(rows["runs"].value_lengths().to_numpy())
        start, end, shard_key, is_common = (
            field.to_numpy(zero_copy_only=False)
            for field in rows["runs"].flatten().flatten()
        )
        # Merging across a short gap saves bytes, but its windows are not worth emitting from a shard.
        has_gap = start - np.roll(end, 1) >= np.where(is_common, 1, length)
        destination = np.where(is_common, 0, shard_key)
        first_runs = batches.run_starts(
            row, start // SECTION_WINDOWS, is_common, destination, np.cumsum(has_gap)
        )
        row, start = row[first_runs], start[first_runs]
        sizes = np.maximum.reduceat(end, first_runs) - start + length - 1
        data, offsets = batches.raw_bytes(rows["text"])
        yield pa.record_batch(
            {
                "id": rows["id"].take(row),
                "digest": rows["digest"].take(row),
                "start": start,
                "size": sizes,
                "text": batches.extract_byte_ranges(data, offsets[row] + start, sizes),
                "home": np.minimum.reduceat(shard_key, first_runs),
                "is_common": is_common[first_runs],
            }
        )
