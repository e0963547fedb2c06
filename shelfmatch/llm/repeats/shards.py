"""Find repeats within shards of regions, building each shard's suffix array in a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, shiftrightunsigned, xxhash64

from shelfmatch.functions.draws import uniform
from shelfmatch.llm import batches
from shelfmatch.llm.repeats.regions import machine_words
from shelfmatch.sources.workspace import get_shuffle_partitions

SHARD_BYTES = 1 << 19

_SPAN_SCHEMA = "id long, digest long, start int, end int, text binary"
_MAX_STRING_LENGTH = 3 << 20
_SAMPLES_PER_RANGE = 100
_REGION_KEY_COLUMNS = ("id", "digest", "start")


def find_repeats_in_shards(
    regions: DataFrame, length: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return duplicate and unresolved byte spans ``[start, end)`` of the stored regions.

    If ``text`` is null, every window in the span is a duplicate. Otherwise its windows are first
    occurrences within their shard, but may also occur in another shard. Windows that are not
    returned are not duplicates.
    """

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, split_keys in _pack_shards(record_batches, shard_bytes):
            yield from _classify_spans(Windows.of(shard, length), split_keys)

    return (
        repartition_by_size(regions)
        .sortWithinPartitions("home", *_REGION_KEY_COLUMNS)
        .mapInArrow(process_partition, _SPAN_SCHEMA)
    )


def repartition_by_size(regions: DataFrame) -> DataFrame:
    """Range-partition stored regions so that partitions hold roughly equal numbers of bytes.

    Only common ``home`` keys are salted and can span partitions. Region sizes vary a hundredfold,
    so the sample that determines the partition boundaries is weighted by size.
    """
    salt = shiftrightunsigned(xxhash64(*_REGION_KEY_COLUMNS), 32) * col(
        "is_common"
    ).cast("long")
    salted_key = col("home").bitwiseXOR(salt)
    total_bytes = regions.agg(F.sum("size")).first()[0] or 1
    samples_per_byte = (
        _SAMPLES_PER_RANGE * get_shuffle_partitions(regions.sparkSession) / total_bytes
    )
    sampled_df = regions.where(
        uniform(lit("borders"), *_REGION_KEY_COLUMNS) < samples_per_byte * col("size")
    )
    sampled_keys = np.sort(sampled_df.select(salted_key).toArrow().column(0).to_numpy())
    chunks = np.array_split(sampled_keys, get_shuffle_partitions(regions.sparkSession))
    boundaries = np.array([chunk[0] for chunk in chunks[1:] if len(chunk)], np.int64)

    @arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(), "right"), pa.int32()
        )

    assigned_df = regions.withColumn("range", get_range_id(salted_key))
    return assigned_df.repartitionById(len(boundaries) + 1, "range").drop("range")


class Windows(NamedTuple):
    """Regions in corpus order, with their concatenated bytes and a mask of window starts."""

    regions: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    is_start: np.ndarray
    length: int

    @classmethod
    def of(cls, regions: pa.RecordBatch, length: int) -> "Windows":
        """Sort and concatenate the regions. No window position may belong to two regions."""
        regions = regions.sort_by(
            [(name, "ascending") for name in ("id", "digest", "start")]
        )
        data, offsets = batches.raw_bytes(regions["text"])
        is_start = np.zeros(len(data), bool)
        is_start[batches.ragged_range(offsets[:-1], np.diff(offsets) - length + 1)] = (
            True
        )
        return cls(regions, data, offsets, is_start, length)

    def are_first(self) -> np.ndarray:
        """Return a mask of the positions where each distinct window first occurs."""
        order = suffix_array(self.data.astype(np.int64) + 1)
        order = order[self.is_start[order]]
        words = machine_words(self.data, self.length)
        last_offset = self.length - words.itemsize
        match_indices = np.arange(1, len(order))
        prev_starts = order[:-1]
        starts = order[1:]
        for offset in (last_offset, *range(0, last_offset, words.itemsize)):
            if not (
                is_equal := words[offset:][prev_starts] == words[offset:][starts]
            ).all():
                match_indices = match_indices[is_equal]
                prev_starts = prev_starts[is_equal]
                starts = starts[is_equal]
        is_first = np.zeros(len(self.data), bool)
        is_first[
            np.minimum.reduceat(order, np.delete(np.arange(len(order)), match_indices))
        ] = True
        return is_first

    def stretches(self, mask: np.ndarray, with_text: bool) -> pa.RecordBatch:
        """Return the byte span of each run of selected windows, as offsets in its document."""
        positions = np.flatnonzero(mask)
        region_ids = batches.segment_ids(
            np.diff(np.searchsorted(positions, self.offsets))
        )
        run_starts = batches.run_starts(
            region_ids, positions - np.arange(len(positions))
        )
        sizes = np.diff(run_starts, append=len(positions)) + self.length - 1
        positions = positions[run_starts]
        region_ids = region_ids[run_starts]
        start = (
            self.regions["start"].to_numpy()[region_ids]
            + positions
            - self.offsets[region_ids]
        )
        null_texts = pa.nulls(len(positions), pa.binary())
        return pa.record_batch(
            {
                "id": self.regions["id"].take(region_ids),
                "digest": self.regions["digest"].take(region_ids),
                "start": start.astype(np.int32),
                "end": (start + sizes).astype(np.int32),
                "text": (
                    batches.extract_byte_ranges(self.data, positions, sizes)
                    if with_text
                    else null_texts
                ),
            }
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers below two million.

    Implements the DC3 algorithm of Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array
    construction", with whole-array sorts in place of the radix passes.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    if size >= _MAX_STRING_LENGTH:
        raise ValueError(
            "the names of so long a string do not fit three to a machine word"
        )
    base = int(symbols.max()) + 1
    text = np.pad(symbols, (0, 3))
    pairs = text[:-1] * base + text[1:]

    # Sort the triples at the sample positions. The first half may end in a padding triple.
    sample_positions = np.r_[1 : size + 1 : 3, 2:size:3]
    triples = (pairs[:-1] * base + text[2:])[sample_positions]
    order = _argsort(triples)
    names = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if names[-1] < len(sample_positions):
        reduced = np.empty_like(names)
        reduced[order] = names
        order = suffix_array(reduced)
    sorted_sample = sample_positions[order[int(size % 3 == 1) :]]
    rank = np.zeros(size + 2, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Comparing a non-sample suffix with a sample suffix takes one or two symbols plus a rank.
    symbol_keys = text[:size] * size + rank[1:-1]
    pair_keys = pairs[:size] * size + rank[2:]
    sorted_nonsample = 3 * _argsort(symbol_keys[::3])
    merge_positions = np.arange(len(sorted_sample))
    is_mod1 = sorted_sample % 3 == 1
    for indices, keys in (
        (np.flatnonzero(is_mod1), symbol_keys),
        (np.flatnonzero(~is_mod1), pair_keys),
    ):
        merge_positions[indices] += np.searchsorted(
            keys[sorted_nonsample], keys[sorted_sample[indices]]
        )
    merged = np.full(size, -1)
    merged[merge_positions] = sorted_sample
    merged[np.flatnonzero(merged < 0)] = sorted_nonsample
    return merged


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort, packing key and index into one word if they fit, which is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - index_bits):
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _pack_shards(
    record_batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Pack regions sorted by ``home`` into shards.

    Yields each shard with those of its ``home`` keys whose regions do not fit in a single shard.
    """
    pending, split_keys = [], []
    for batch in record_batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows["home"].to_numpy()
        offsets = batches.raw_bytes(rows["text"])[1]
        start = 0
        while (
            end := start + next(batches.batch_slices(offsets[start:], shard_bytes)).stop
        ) < len(rows):
            overflow_keys = [keys[end]] if keys[end] == keys[start] else []
            if not overflow_keys:
                end = int(np.searchsorted(keys, keys[end]))
            yield rows[start:end], split_keys + overflow_keys
            start, split_keys = end, overflow_keys
        pending = [rows[start:]]
    yield from ((rows, split_keys) for rows in pending)


def _classify_spans(
    windows: Windows, split_keys: list[int]
) -> Iterator[pa.RecordBatch]:
    regions = windows.regions
    is_first = windows.are_first()
    is_split = pc.is_in(regions["home"], pa.array(split_keys, pa.int64()))
    is_unresolved = pc.or_(regions["is_common"], is_split).to_numpy(
        zero_copy_only=False
    )
    yield windows.stretches(windows.is_start & ~is_first, with_text=False)
    yield windows.stretches(
        is_first & np.repeat(is_unresolved, np.diff(windows.offsets)), with_text=True
    )
