"""Hamming-distance search over 64-bit fingerprints, using pivot distance tables.

Each fingerprint is represented by its distances to fixed pivot fingerprints. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on
their Hamming distance. Pairs whose bound exceeds the radius are pruned, and the rest are verified.

A single global table would still compare a constant fraction of all pairs. Fingerprints are
therefore assigned to overlapping cells, such that any two within the radius share a cell, and each
cell gets its own table.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmatch.llm.components import union_components
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.sources.workspace import repartition_by_key, store

BITS = 64
PIVOTS = 32
CELL_ROWS = 256
SLICE_ROWS = 2_048

_LINKS = "a_id long, a_fingerprint long, b_id long, b_fingerprint long"


def spanning_links(
    points: DataFrame,
    radius: int,
    num_pivots: int = PIVOTS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    ``points`` is a materialized table of ``id`` and distinct ``fingerprint``, and each endpoint is
    a struct of those columns. A task emits at most one edge per point, never all pairs. The
    remaining arguments affect only how the work is divided, not the result.
    """
    masks = [_to_signed(mask) for mask in build_cell_masks(radius, points.count())]
    cell = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    cells = points.withColumn("mask", explode(lit(masks).cast("array<long>"))).select(
        "id", "fingerprint", cell.alias("cell")
    )
    pivots = np.random.default_rng(0).integers(0, 2**BITS, num_pivots, np.uint64)

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            ids = batch["id"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            tiles = batch["tile"].to_numpy()
            a, b = link_within_tiles(
                tiles, fingerprints.view(np.uint64), pivots, radius
            )
            a_columns = {"a_id": ids[a], "a_fingerprint": fingerprints[a]}
            yield pa.record_batch(
                a_columns | {"b_id": ids[b], "b_fingerprint": fingerprints[b]}
            )

    tiled = repartition_by_key(
        _assign_tiles(cells, slice_rows), "tile"
    ).sortWithinPartitions("tile")
    return tiled.mapInArrow(find_links, _LINKS).selectExpr(
        *[
            f"struct({side}_id AS id, {side}_fingerprint AS fingerprint) AS {side}"
            for side in "ab"
        ]
    )


def build_cell_masks(
    radius: int, num_points: int, cell_rows: int = CELL_ROWS
) -> list[int]:
    """Build bit masks such that any ``radius`` bits are all cleared by at least one mask.

    The bits are split into blocks, and each mask clears ``radius`` blocks. More blocks give more
    and wider masks, so this uses the fewest that keep cells within ``cell_rows`` rows for
    uniformly distributed points.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    required_bits = math.log2(max(num_points / cell_rows, 1))
    blocks = radius + 1
    while blocks < BITS and BITS * (blocks - radius) / blocks < required_bits:
        blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first, BITS, blocks)) for first in range(blocks)
    ]
    return [sum(selected) for selected in combinations(block_masks, blocks - radius)]


def link_within_tiles(
    tiles: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs spanning the components formed by same-tile pairs within ``radius``."""
    _, rows, nodes = np.unique(fingerprints, return_index=True, return_inverse=True)
    dists = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((dists[:, 0], tiles))
    tiles, fingerprints, nodes, dists = (
        x[order] for x in (tiles, fingerprints, nodes, dists)
    )

    # Rows are sorted by distance to the first pivot, so a row's candidates directly follow it.
    roots = np.arange(len(rows))
    active_rows = np.arange(len(tiles))
    for gap in count(1):
        a = active_rows[active_rows + gap < len(tiles)]
        active_rows = a[
            (tiles[a + gap] == tiles[a]) & (dists[a + gap, 0] - dists[a, 0] <= radius)
        ]
        if not len(active_rows):
            break
        a = active_rows[roots[nodes[active_rows]] != roots[nodes[active_rows + gap]]]
        a = a[np.abs(dists[a] - dists[a + gap]).max(axis=1) <= radius]
        a = a[np.bitwise_count(fingerprints[a] ^ fingerprints[a + gap]) <= radius]
        union_components(roots, nodes[a], nodes[a + gap])
    is_non_root = roots != np.arange(len(rows))
    return rows[is_non_root], rows[roots[is_non_root]]


def _assign_tiles(cells: DataFrame, slice_rows: int) -> DataFrame:
    """Assign one tile per cell, splitting skewed cells into slices with one tile per slice pair."""
    skewed_cells = store(
        cells.groupBy("cell").count().where(col("count") > 2 * slice_rows)
    )
    with_counts = LookupTable.measure(skewed_cells, "cell", "count").join(cells, "left")
    num_slices = coalesce(ceil(col("count") / slice_rows), lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    paired_id = (slice_id + col("step")) % num_slices
    tile = xxhash64("cell", least(slice_id, paired_id), greatest(slice_id, paired_id))
    steps = sequence(lit(1), greatest(num_slices - 1, lit(1)))
    replicated = with_counts.withColumn("step", explode(steps))
    return replicated.select("id", "fingerprint", tile.alias("tile"))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile so that no tile crosses a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _to_signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask
