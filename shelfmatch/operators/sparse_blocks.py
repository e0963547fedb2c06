"""Partition sparse rows into bounded-size blocks, co-locating rows with the same leading indices.

Multiplying by a table of vectors shuffles one vector per distinct (block, index) pair. Rows with
the same leading indices, such as the results of one query, tend to share their rare indices too,
so those appear in few blocks. The layout affects only shuffle volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, greatest, lit, size, xxhash64

from shelfmatch.functions.draws import random_int
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.sources.workspace import materialize, choose_partition_count

BLOCK_ENTRIES = 1 << 20

# A row's dense product uses as much task memory as this many sparse entries.
_ENTRIES_PER_PRODUCT = 26
_LEADING_INDICES = 3
_PIECES_PER_BLOCK = 16
_BLOCKS_PER_TASK = 2


@dataclass(frozen=True)
class SparseBlocks:
    """Block layout for materialized rows with a unique ``key`` and sparse ``columns``.

    ``load`` is their estimated total size in entries; ``fewest`` is the minimum partition count.
    """

    rows: DataFrame
    key: Sequence[str]
    columns: Sequence[str]
    load: int
    fewest: int

    @classmethod
    def measure(
        cls, rows: DataFrame, key: Sequence[str], columns: Sequence[str] = ("entries",)
    ) -> "SparseBlocks":
        """Size the blocks in one pass over the rows."""
        n_rows, total_cost = rows.agg(
            F.count("*"), F.sum(_estimate_row_cost(columns))
        ).first()
        return cls(
            rows,
            key,
            columns,
            total_cost or 0,
            choose_partition_count(rows.sparkSession, n_rows),
        )

    @property
    def count(self) -> int:
        """The number of blocks."""
        return max(self.fewest, 1 + self.load // BLOCK_ENTRIES)

    @property
    def tasks(self) -> int:
        """The number of tasks that process the blocks."""
        return max(self.fewest, -(-self.count // _BLOCKS_PER_TASK))

    def numbered(self) -> DataFrame:
        """Add a ``_block`` id to each row, salting skewed index prefixes across multiple blocks."""
        prefix_hash = xxhash64(F.slice(indices_of(self.columns), 1, _LEADING_INDICES))
        df = self.rows.withColumn("_lead", prefix_hash)
        n_salts = ceil(
            F.sum(_estimate_row_cost(self.columns)) * _PIECES_PER_BLOCK / BLOCK_ENTRIES
        )
        hot_keys = (
            df.groupBy("_lead").agg(n_salts.alias("_pieces")).where("_pieces > 1")
        )
        df = LookupTable.measure(materialize(hot_keys), "_lead", "_pieces").join(
            df, "left"
        )
        block_id = random_int(
            self.count, "_lead", random_int(col("_pieces"), *self.key)
        )
        return df.select(*self.rows.columns, block_id.cast("int").alias("_block"))

    def arrange(self, numbered: DataFrame, *order: str) -> DataFrame:
        """Repartition into one sorted partition per ``_block``."""
        return numbered.repartitionById(self.count, "_block").sortWithinPartitions(
            *order
        )

    def in_order(self) -> DataFrame:
        """Return the rows clustered by block, or unchanged if they fit in a single block."""
        if self.load <= BLOCK_ENTRIES:
            return self.rows
        return self.arrange(self.numbered(), *self.key).coalesce(self.tasks)


def indices_of(columns: Sequence[str]) -> Column:
    """Concatenate the indices of a row's sparse columns, in column order."""
    return concat(*[col(name)["index"] for name in columns])


def _estimate_row_cost(columns: Sequence[str]) -> Column:
    return greatest(size(indices_of(columns)), lit(0)) + _ENTRIES_PER_PRODUCT * len(
        columns
    )
