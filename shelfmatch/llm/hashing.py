"""Vectorised 64-bit hashing and a size-bounded Bloom filter that can be broadcast to tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from shelfmatch.llm import batches

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_HASHES_PER_SLOT = 6
_SEGMENT_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each output bit depends on all input bits."""
    values = (values ^ values >> 30) * _FIRST_MULTIPLIER
    values = (values ^ values >> 27) * _SECOND_MULTIPLIER
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * _FIRST_MULTIPLIER + second)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a uint64 hash of the bytes of each string or binary value."""
    data, offsets = batches.raw_bytes(values)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumsum(mix64((positions << 8 | data).view(np.uint64)))
    return np.diff(np.append(np.uint64(0), prefix_sums)[offsets])


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each hash sets three bits of a single 64-bit slot."""

    slots: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int, max_bytes: int) -> "BloomFilter":
        """Build a filter from a column of ``n_hashes`` longs.

        Segments are built on the executors, so the hashes are never collected to the driver.
        """
        target_bits = (n_hashes // _HASHES_PER_SLOT).bit_length()
        index_bits = max(min(target_bits, (max_bytes // 8).bit_length() - 1), 1)
        segment_size = 1 << min(index_bits, _SEGMENT_BITS)

        def build_segment(group: pa.Table) -> pa.Table:
            segment = np.zeros(segment_size, np.int64)
            segment[group["slot"].to_numpy() % segment_size] = group["mask"].to_numpy()
            return pa.table({"start": group["start"][:1], "data": [segment.tobytes()]})

        hash_col = col(hashes.columns[0])
        masks = [
            call_function("shiftleft", lit(1).cast("long"), bit)
            for bit in _bit_positions(hash_col)
        ]
        segments = (
            hashes.groupBy(shiftrightunsigned(hash_col, 64 - index_bits).alias("slot"))
            .agg(bit_or(masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2])).alias("mask"))
            .withColumn("start", col("slot") - col("slot") % segment_size)
            .groupBy("start")
            .applyInArrow(build_segment, "start long, data binary")
        )
        slots = np.zeros(1 << index_bits, np.uint64)
        for start, data in segments.collect():
            slots[start : start + segment_size] = np.frombuffer(data, np.uint64)
        return cls(slots)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each uint64 hash for membership. False positives are possible; false negatives are not."""
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        slot_indices = (hashes >> (65 - len(self.slots).bit_length())).view(np.int64)
        return self.slots[slot_indices] & masks == masks


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
