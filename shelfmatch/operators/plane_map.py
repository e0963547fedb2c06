"""Two-dimensional t-SNE embedding (van der Maaten and Hinton, 2008), optimized in tiles.

Points attract their neighbours in the k-NN graph and repel all other points. To avoid one Spark job
for each of hundreds of gradient steps, the embedding is partitioned into tiles of bounded size, and
each tile runs a round of steps with the others held fixed. A tile treats its own points exactly,
uses linked points as fixed anchors, and approximates the rest by the cell centroids of a fixed
grid. Tiles are repartitioned every round, alternating the axis.

Gradient descent amplifies rounding errors, so all sums across tasks use integers or are rounded.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr

from shelfmatch.functions import forces
from shelfmatch.functions.forces import WeightedCentroids, OptimizationPhase
from shelfmatch.functions.matrices import SparseRows, to_matrix, to_vectors
from shelfmatch.functions.meetings import NeighbourListSpec
from shelfmatch.operators.neighbour_graph import NeighbourGraph
from shelfmatch.operators.ranking import top_per_group
from shelfmatch.operators.summation import sum_partitions
from shelfmatch.sources.workspace import (
    RollingCheckpoint,
    materialize,
    get_shuffle_partitions,
)

PERPLEXITY = 30
PHASES = (
    OptimizationPhase(2, 10, exaggeration=12, momentum=0.5),
    OptimizationPhase(8, 50, exaggeration=1, momentum=0.8),
)
TILE_ROWS = 1_400

_INITIAL_STDDEV = 1e-4
_EVAL_NEIGHBOURS = 8
# Coordinates are quantized to 2^-24 of the extent for summing; the top 5 bits give the grid cell.
_STEP_BITS, _CELL_BITS = 24, 5
_GRID_SIZE = 1 << _CELL_BITS


def compute_tsne_layout(
    points: DataFrame,
    width: int,
    perplexity: float = PERPLEXITY,
    phases: Sequence[OptimizationPhase] = PHASES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the t-SNE embedding as ``id``, ``x`` and ``y``.

    Points must be materialized, with a unique ``id`` and a complete ``vector``. Gradient descent is
    initialized from the first two principal components, and is skipped if the number of points
    does not exceed the perplexity.
    """
    num_points = points.count()
    embedding, checkpoint = _project_pca_2d(points, width), RollingCheckpoint(
        materialize
    )
    if num_points <= perplexity:
        return embedding
    embedding = checkpoint.advance(
        lambda: embedding.join(
            _compute_affinities(points, width, num_points, perplexity), "id"
        )
    )
    for round_no, phase in enumerate(
        phase for phase in phases for _ in range(phase.rounds)
    ):
        embedding = checkpoint.advance(
            _run_descent_round,
            embedding,
            math.ceil(num_points / tile_rows),
            phase,
            round_no,
        )
    return embedding.select("id", "x", "y")


def _project_pca_2d(points: DataFrame, width: int) -> DataFrame:
    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            np.insert(to_matrix(batch["vector"], width), 0, 1.0, axis=1)
            for batch in batches
        )
        return sum(
            (block.T @ block for block in blocks), np.zeros((width + 1, width + 1))
        )

    sums = sum_partitions(
        points.select("vector"), sum_moments, (width + 1) ** 2
    ).reshape(width + 1, -1)
    means = sums / max(sums[0, 0], 1)
    centroid = means[0, 1:]
    variances, axes = np.linalg.eigh(means[1:, 1:] - np.outer(centroid, centroid))
    components = axes[:, :-3:-1] * np.copysign(1, axes[:, :-3:-1].sum(axis=0))
    components /= math.sqrt(max(variances[-1], 1e-12))

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        positions = (to_matrix(vectors, width) - centroid) @ components
        return to_vectors(_INITIAL_STDDEV * positions.round(4))

    projected = points.select("id", project("vector").alias("place"))
    return projected.selectExpr("id", "place[0] AS x", "place[1] AS y")


def _compute_affinities(
    points: DataFrame, width: int, num_points: int, perplexity: float
) -> DataFrame:
    """Return each point's strongest symmetric affinities as ``links``, totalling about 1 overall."""
    num_neighbours = min(math.ceil(2 * perplexity), num_points - 1)
    nodes = points.selectExpr("id", "0L AS label", "vector")
    spec = NeighbourListSpec("near", num_neighbours)
    graph = NeighbourGraph.build(nodes, width, [spec], judged=_EVAL_NEIGHBOURS)

    @arrow_udf("array<double>")
    def to_affinities(distances: pa.Array) -> pa.Array:
        return to_vectors(
            forces.compute_affinities(to_matrix(distances, num_neighbours), perplexity)
        )

    symmetric_edges = (
        graph.rows.select(
            "id",
            col("near.id").alias("other"),
            to_affinities("near.distance").alias("p"),
        )
        .selectExpr("id", "inline(arrays_zip(other, p))")
        .selectExpr("stack(2, id, other, other, id) AS (id, index)", "p")
        .groupBy("id", "index")
        .agg((F.sum("p") / (2 * num_points)).alias("weight"))
    )
    top_edges = top_per_group(
        symmetric_edges, ["id"], [desc("weight"), "index"], num_neighbours
    )
    return top_edges.groupBy("id").agg(
        expr("sort_array(collect_list((index, weight))) AS links")
    )


def _run_descent_round(
    placed: DataFrame, tiles: int, phase: OptimizationPhase, round_no: int
) -> DataFrame:
    """Run one round of gradient descent on every tile and return the updated points."""
    extent = np.array(placed.selectExpr("min(x)", "min(y)", "max(x)", "max(y)").first())
    origin = extent[:2]
    resolution = np.maximum(extent[2:] - origin, 1e-100) / ((1 << _STEP_BITS) - 1)
    gridded = _assign_grid_cells(
        placed, origin, resolution, round(math.sqrt(tiles)), round_no
    )
    cell_stats = (
        gridded.groupBy("cell")
        .agg(*map(expr, ["count(*)", "sum(i)", "sum(j)"]))
        .toArrow()
    )
    cell_sums = np.zeros((_GRID_SIZE**2, 3), np.int64)
    cell_sums[cell_stats["cell"].to_numpy()] = np.column_stack(cell_stats.columns[1:])

    def compute_centroids(sums: np.ndarray) -> WeightedCentroids:
        non_empty = sums[sums[:, 0] > 0]
        return WeightedCentroids(
            origin + resolution * non_empty[:, 1:] / non_empty[:, :1], non_empty[:, 0]
        )

    closeness = compute_centroids(cell_sums).closeness()

    def optimize_tile(tile: pa.Table, linked: pa.Table) -> pa.Table:
        tile, linked, external_sums = (
            tile.sort_by("id"),
            linked.sort_by("other"),
            cell_sums.copy(),
        )
        tile_contributions = np.column_stack(
            [np.ones(len(tile), np.int64), tile["i"], tile["j"]]
        )
        np.subtract.at(external_sums, tile["cell"].to_numpy(), tile_contributions)
        # A linked point in this tile resolves to its first occurrence, among the movable points.
        ids, first_indices = np.unique(
            np.append(tile["id"], linked["other"]), return_index=True
        )
        links = SparseRows.from_arrow(tile["links"])
        links = links._replace(
            indices=first_indices[np.searchsorted(ids, links.indices)]
        )
        positions, anchors = (
            np.column_stack([rows["x"], rows["y"]]) for rows in (tile, linked)
        )
        x, y = forces.optimize_tile_positions(
            positions,
            anchors,
            links,
            compute_centroids(external_sums),
            closeness,
            phase,
        ).T
        return pa.table({"id": tile["id"], "x": x, "y": y, "links": tile["links"]})

    # Assign cells to tiles in order; a cell spanning several tiles is hash-partitioned across them.
    offsets_sql = ", ".join(
        f"{count}L" for count in np.append(0, np.cumsum(cell_sums[:, 0]))
    )
    offset_in_cell = f"pmod(xxhash64(id, {round_no}), before[cell + 1] - before[cell])"
    tile_id = expr(
        f"int((before[cell] + {offset_in_cell}) * {tiles} div {cell_sums[:, 0].sum()})"
    )
    tiled = gridded.withColumn("before", expr(f"array({offsets_sql})")).withColumn(
        "tile", tile_id
    )
    linked_ids = tiled.selectExpr(
        "tile AS asker", "explode(links.index) AS other"
    ).distinct()
    linked = linked_ids.join(
        placed.selectExpr("id AS other", "x AS x", "y AS y"), "other"
    )
    num_partitions = min(tiles, get_shuffle_partitions(placed.sparkSession))
    return (
        tiled.drop("before")
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        .cogroup(linked.repartitionById(num_partitions, "asker").groupBy("asker"))
        .applyInArrow(optimize_tile, placed.schema)
    )


def _assign_grid_cells(
    placed: DataFrame,
    origin: np.ndarray,
    resolution: np.ndarray,
    num_strips: int,
    round_no: int,
) -> DataFrame:
    """Add the quantized offsets ``i`` and ``j`` from the origin, and the grid ``cell``.

    Cells are numbered in serpentine order across strips, so consecutive cells are spatially close.
    """
    i, j = (
        f"floor(({axis} - {low}D) / {step}D)"
        for axis, low, step in zip("xy", origin, resolution)
    )
    quantized = placed.selectExpr("*", f"{i} AS i", f"{j} AS j")
    grid_col, grid_row = (
        f"int(shiftright({name}, {_STEP_BITS - _CELL_BITS}))" for name in "ij"
    )
    if round_no % 2:
        grid_col, grid_row = grid_row, grid_col
    strip_width = _GRID_SIZE >> min((num_strips - 1).bit_length(), _CELL_BITS)
    strip = f"int({grid_col} div {strip_width})"
    row = f"{strip} * {_GRID_SIZE} + if({strip} % 2 = 0, {grid_row}, {_GRID_SIZE - 1} - {grid_row})"
    return quantized.withColumn(
        "cell", expr(f"({row}) * {strip_width} + {grid_col} % {strip_width}")
    )
