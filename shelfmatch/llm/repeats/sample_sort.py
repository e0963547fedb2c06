"""Distributed sample sort for short records whose ordering has no single sort key.

Records are rows of a byte matrix, generated from the rows (*blocks*) of a stored table. Sampled
splitters partition them into ranges of similar size. Spark shuffles each range to one task in
packed chunks, and the task sorts it. Every record ends in a unique tie-breaking tag, so equal
records can spread over many ranges.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from shelfmatch.llm import batches
from shelfmatch.sources.workspace import materialize, repartition_by_key

RANGE_RECORDS = 1 << 18

# Limits the size of the collected sample and of the broadcast splitters.
MAX_RANGES = 1 << 17

Block = dict
BlockMapper = Callable[[Block], np.ndarray]

_SAMPLES_PER_RANGE = 16
_RANGE_HEADROOM = 32
_BLOCK_BYTES, _PLACE_BYTES = 5, 3
_PIECES_SCHEMA = "target long, piece binary"


@dataclass(frozen=True)
class Order:
    """Sort order for records of ``width`` bytes.

    ``columns[a][b]`` lists the byte positions that form the key of a record of kind a when it is
    compared with one of kind b. If there are several kinds, the first byte stores the kind.
    """

    width: int
    columns: Sequence[Sequence[Sequence[int]]]

    @classmethod
    def plain(cls, width: int) -> "Order":
        """Return the bytewise lexicographic order."""
        return cls(width, [[range(width)]])

    def tagged(self, size: int) -> "Order":
        """Return this order extended with a tie-breaking suffix of ``size`` bytes."""
        tag = range(self.width, self.width + size)
        return Order(
            tag.stop,
            [[[*key_columns, *tag] for key_columns in row] for row in self.columns],
        )

    def kinds(self, records: np.ndarray) -> np.ndarray:
        """Return the kind of each record."""
        return (
            records[:, 0] if len(self.columns) > 1 else np.zeros(len(records), np.uint8)
        )

    def pairings(self) -> Iterator[tuple[int, int]]:
        """Iterate over all ordered pairs of record kinds."""
        return product(range(len(self.columns)), repeat=2)

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        """Return the keys for comparing records of ``kind`` with records of ``other_kind``."""
        key_columns = self.columns[kind][other_kind]
        return records.take(key_columns, axis=1).view(f"S{len(key_columns)}").ravel()

    def sort(self, records: np.ndarray) -> np.ndarray:
        """Sort the records of each kind, then merge the sorted runs. Records must be distinct."""
        kinds = self.kinds(records)
        groups = [records[kinds == kind] for kind in range(len(self.columns))]
        runs = np.concatenate(
            [
                group[np.argsort(self.keys(group, kind, kind))]
                for kind, group in enumerate(groups)
            ]
        )
        if len(groups) == 1:
            return runs
        merged = np.empty_like(runs)
        merged[SortedRecordIndex(self, runs).count_below(runs)] = runs
        return merged

    def equals_previous(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of the records that compare equal to the preceding record."""
        kinds = self.kinds(records)
        is_equal = np.zeros(len(records), bool)
        for a, b in self.pairings():
            rows = np.flatnonzero((kinds[:-1] == a) & (kinds[1:] == b))
            is_equal[rows + 1] = self.keys(records[rows], a, b) == self.keys(
                records[rows + 1], b, a
            )
        return is_equal


class SortedRecordIndex:
    """Binary search index over records that are in ascending order within each kind."""

    def __init__(self, order: Order, records: np.ndarray):
        kinds, self._order = order.kinds(records), order
        self._keys = {
            (a, b): order.keys(records[kinds == b], b, a) for a, b in order.pairings()
        }

    def count_below(self, records: np.ndarray, or_equal: bool = False) -> np.ndarray:
        """Count the indexed records smaller than each record, including ties if ``or_equal``."""
        kinds = self._order.kinds(records)
        counts = np.zeros(len(records), np.int64)
        for (kind, other_kind), sorted_keys in self._keys.items():
            rows = np.flatnonzero(kinds == kind)
            keys = self._order.keys(records[rows], kind, other_kind)
            counts[rows] += np.searchsorted(
                sorted_keys, keys, "right" if or_equal else "left"
            )
        return counts


@dataclass(frozen=True)
class Records:
    """Distributed records, generated by applying ``read`` to each block, and their sort order."""

    blocks: DataFrame
    read: BlockMapper
    order: Order
    range_records: int = RANGE_RECORDS

    def splitters(self) -> np.ndarray:
        """Return the inclusive upper bound of each range but the last. Records must be distinct."""
        read = self.read
        sample_rate = min(_SAMPLES_PER_RANGE / self.range_records, 1.0)

        def sample_records(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(record_batches):
                records = read(block)
                is_sampled = (
                    np.random.default_rng(block["block"]).random(len(records))
                    < sample_rate
                )
                yield pa.record_batch({"piece": [records[is_sampled].tobytes()]})

        chunks = (
            self.blocks.mapInArrow(sample_records, "piece binary")
            .toArrow()["piece"]
            .to_pylist()
        )
        sample = self.order.sort(_concat_records(chunks, self.order.width))
        return sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def map_ranges(
        self,
        splitters: np.ndarray,
        func: Callable[[int, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Range-partition the records and apply ``func`` to each range's id and sorted records."""
        read, order = self.read, self.order
        splitter_index = batches.share(
            self.blocks.sparkSession, SortedRecordIndex(order, splitters)
        )

        def assign_ranges(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in map(read, _iter_blocks(record_batches)):
                yield from _pieces(
                    records, splitter_index.value.count_below(records)
                ).to_batches()

        def sort_range(chunks: pa.Table) -> pa.Table:
            records = _concat_records(chunks["piece"].to_pylist(), order.width)
            return func(chunks["target"][0].as_py(), order.sort(records))

        return (
            self.blocks.mapInArrow(assign_ranges, _PIECES_SCHEMA)
            .withColumn("target", col("target").cast("int"))
            .repartitionById(len(splitters) + 1, "target")
            .groupBy("target")
            .applyInArrow(sort_range, schema)
        )

    def named(self) -> "Records":
        """Replace each record with its lexicographic name, a short order-preserving key."""
        read = self.read
        order = self.order
        names_column = f"names_{len(self.blocks.columns)}"

        def read_with_addresses(block: Block) -> np.ndarray:
            records = read(block)
            addresses = np.arange(len(records)) + (block["block"] << 8 * _PLACE_BYTES)
            return np.hstack(
                [records, to_bytes(addresses, _BLOCK_BYTES + _PLACE_BYTES)]
            )

        tagged = replace(
            self,
            read=read_with_addresses,
            order=order.tagged(_BLOCK_BYTES + _PLACE_BYTES),
        )
        splitters = tagged.splitters()
        splitter_index = batches.share(
            self.blocks.sparkSession, SortedRecordIndex(order, splitters)
        )
        rank_bytes = _byte_width(
            _RANGE_HEADROOM * max(self.range_records, _SAMPLES_PER_RANGE)
        )
        name_bytes = _byte_width(2 * len(splitters)) + rank_bytes

        def pack_names_by_block(range_id: int, records: np.ndarray) -> pa.Table:
            block_ids, positions = np.hsplit(records[:, order.width :], [_BLOCK_BYTES])
            names = _lexicographic_names(
                order, range_id, records, splitter_index.value, 8 * rank_bytes
            )
            return _pieces(
                np.hstack([positions, to_bytes(names, name_bytes)]),
                from_bytes(block_ids),
            )

        def read_names(block: Block) -> np.ndarray:
            name_records = _concat_records(
                block[names_column], _PLACE_BYTES + name_bytes
            )
            names = np.empty((len(name_records), name_bytes), np.uint8)
            names[from_bytes(name_records[:, :_PLACE_BYTES])] = name_records[
                :, _PLACE_BYTES:
            ]
            return names

        names_df = (
            tagged.map_ranges(splitters, pack_names_by_block, _PIECES_SCHEMA)
            .groupBy(col("target").alias("block"))
            .agg(collect_list("piece").alias(names_column))
        )
        blocks = materialize(
            repartition_by_key(self.blocks, "block").join(names_df, "block")
        )
        return replace(
            self, blocks=blocks, read=read_names, order=Order.plain(name_bytes)
        )


def to_bytes(numbers: np.ndarray, size: int) -> np.ndarray:
    """Encode the ``size`` low-order bytes of each integer in big-endian order."""
    return numbers.astype(">i8").view(np.uint8).reshape(-1, 8)[:, 8 - size :]


def from_bytes(matrix: np.ndarray) -> np.ndarray:
    """Decode each row as a big-endian integer. This is the inverse of :func:`to_bytes`."""
    return (
        np.pad(matrix, ((0, 0), (8 - matrix.shape[1], 0)))
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def _byte_width(max_value: int) -> int:
    return -(-max_value.bit_length() // 8)


def _lexicographic_names(
    order: Order,
    range_id: int,
    records: np.ndarray,
    splitter_index: SortedRecordIndex,
    rank_bits: int,
) -> np.ndarray:
    """Build names from ``2 * range_id`` (high bits) and the dense rank in the range (low bits).

    Only the smallest and largest values in a range can also occur in another range. Such a value
    equals a splitter, so it is named by its position among the splitters, which gives it the same
    name in every range.
    """
    ranks = np.cumsum(~order.equals_previous(records))
    names = ((2 * range_id) << rank_bits) + ranks
    endpoints = records[[0, -1]]
    n_below = splitter_index.count_below(endpoints)
    n_at_or_below = splitter_index.count_below(endpoints, or_equal=True)
    for rank, low, high in zip(ranks[[0, -1]], n_below, n_at_or_below):
        if low < high:
            names[ranks == rank] = (low + high) << rank_bits
    return names


def _iter_blocks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in record_batches:
        for row in range(len(batch)):
            yield from batch[row : row + 1].to_pylist()


def _pieces(records: np.ndarray, targets: np.ndarray) -> pa.Table:
    """Return one row per target, with its records packed into a single binary value."""
    order = np.argsort(targets, kind="stable")
    run_starts = batches.run_starts(targets[order])
    packed = batches.to_binaries(
        records[order], np.append(run_starts, len(order)) * records.shape[1]
    )
    return pa.table({"target": targets[order[run_starts]], "piece": packed})


def _concat_records(chunks: Sequence[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, width)
