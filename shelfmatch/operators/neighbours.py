"""Euclidean k-nearest-neighbour search, either exact or approximate with measured recall.

Approximate search uses the neighbour graph. Exact search on a large table also starts from that
graph, whose k-th neighbour distance is an upper bound on the true one. Points are partitioned into
cells around k-means centroids, and each query prunes the cells that lie entirely beyond its bound.
In high dimensions few cells can be pruned, and the cost approaches that of comparing all pairs.

If the points are too large to broadcast, a query's vector is shuffled for every cell it searches.
Cells are then as large as a task allows, and the bound comes from searching the point's own cell.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, get, lit, when

from shelfmatch.functions.distances import find_candidate_cells
from shelfmatch.functions.draws import random_int
from shelfmatch.functions.matrices import to_lists, to_matrix
from shelfmatch.functions.meetings import NeighbourListSpec
from shelfmatch.operators.cell_join import CellJoin, points_fit_broadcast
from shelfmatch.operators.lookup import broadcast_budget
from shelfmatch.operators.lsh import LshSettings
from shelfmatch.operators.neighbour_graph import TARGET_RECALL, Census, NeighbourGraph
from shelfmatch.sources.workspace import materialize

_KMEANS_STEPS = 2
_KMEANS_ROWS_PER_CELL = 48
_POINT_COLUMNS = ("id", "label", "vector")


@dataclass(frozen=True)
class Layout:
    """Search sizing: the typical points per cell, the maximum rows on either side of one
    comparison, and the graph's LSH settings. None of these affects an exact result.
    """

    cell_rows: int = 1_024
    task_rows: int = 65_536
    hashing: LshSettings = LshSettings()


def nearest_neighbours(
    rows: DataFrame,
    count: int,
    width: int,
    *,
    within: str | None = None,
    exact: bool = True,
    recall: float = TARGET_RECALL,
    layout: Layout = Layout(),
) -> DataFrame:
    """Add ``neighbours`` to each row: its ``count`` nearest other rows, or all if fewer exist.

    Rows need a unique ``id`` and complete ``features``. They are read several times and should be
    materialized. Each neighbour is a struct of ``distance``, ``id`` and ``label``, sorted by those
    fields, so ties go to the smaller id. ``within`` names a low-cardinality integer label column on
    which neighbours must match. If ``exact`` is false, the search is approximate and targets the
    given ``recall``.
    """
    label = (col(within) if within else lit(0)).cast("long")
    points = rows.select("id", label, "features").toDF(*_POINT_COLUMNS)

    def find_approximate_neighbours() -> DataFrame:
        specs = [NeighbourListSpec("neighbours", count, same_label=True)]
        graph = NeighbourGraph.build(points, width, specs, recall, layout.hashing)
        return rows.join(graph.rows, "id")

    if not exact:
        return find_approximate_neighbours().select(*rows.columns, "neighbours")
    census = Census.of(points, count + 1)
    join = CellJoin(width, count, True, layout.task_rows)
    num_points = sum(census.sizes.values())
    query_columns = {"_label": label, "_vector": col("features")}
    if max(census.sizes.values(), default=0) <= layout.task_rows:
        queries = rows.withColumns(query_columns).withColumn("_cells", array("_label"))
        members = census.nodes.withColumn("cell", col("label"))
    elif points_fit_broadcast(points, num_points, width):
        members, cells = _partition_into_cells(census.nodes, num_points, join, layout)
        queries = _with_candidate_cells(
            find_approximate_neighbours().withColumns(query_columns), cells, join
        )
    else:
        coarse_layout = replace(
            layout, cell_rows=max(layout.cell_rows, layout.task_rows // 2)
        )
        members, cells = _partition_into_cells(
            census.nodes, num_points, join, coarse_layout
        )
        own_cell_queries = _with_nearest_cell(
            rows.withColumns(query_columns).drop("features"), cells, join
        )
        queries = _with_candidate_cells(
            join.by_shuffle(own_cell_queries, members), cells, join
        )
    result = _choose_join_strategy(join, members, num_points)(
        queries.drop("features"), members
    )
    return result.withColumnRenamed("_vector", "features").select(
        *rows.columns, "neighbours"
    )


def _choose_join_strategy(
    join: CellJoin, members: DataFrame, max_members: int
) -> Callable[..., DataFrame]:
    """Return the broadcast join if ``max_members`` rows fit the budget, else the shuffle join."""
    can_broadcast = points_fit_broadcast(members, max_members, join.width)
    return join.with_members_broadcast if can_broadcast else join.by_shuffle


def _partition_into_cells(
    points: DataFrame, num_points: int, join: CellJoin, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``cell``, and each non-empty cell's centroid and ``radius``.

    Every task holds all centroids, so cells are enlarged until the centroids fit in half a task
    and half the broadcast budget.
    """
    row_limit = min(
        layout.task_rows, broadcast_budget(points.sparkSession) // (48 + 8 * join.width)
    )
    cell_rows = max(layout.cell_rows, 2 * num_points // max(row_limit, 1))
    find_nearest = replace(join, count=1, skip_own_id=False).with_members_broadcast

    def assign_cells(rows: DataFrame, centroids: DataFrame) -> DataFrame:
        queries = rows.withColumns({"_vector": col("vector"), "_cells": array("label")})
        assigned = find_nearest(queries, centroids.withColumn("cell", col("label")))
        return assigned.selectExpr(
            *_POINT_COLUMNS, "neighbours[0].id cell", "neighbours[0].distance offset"
        )

    # Use each label's first point as a centroid so that even rare labels get one.
    first_ids = [
        first_id for _, first_id in points.groupBy("label").min("id").collect()
    ]
    sample_bucket = when(col("id").isin(first_ids), 0).otherwise(
        random_int(cell_rows, "id", lit(cell_rows))
    )
    sample = materialize(points.where(sample_bucket < _KMEANS_ROWS_PER_CELL))
    centroids = sample.where(sample_bucket == 0)
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("vector"))), "float32")
    for _ in range(_KMEANS_STEPS):
        means = assign_cells(sample, centroids).groupBy("cell", "label").agg(mean)
        centroids = materialize(means.toDF(*_POINT_COLUMNS))
    members = materialize(assign_cells(points, centroids))
    radii = members.groupBy(col("cell").alias("id")).agg(
        F.max("offset").alias("radius")
    )
    return members, centroids.join(radii, "id")


def _with_nearest_cell(
    queries: DataFrame, cells: DataFrame, join: CellJoin
) -> DataFrame:
    """Set each query's ``_cells`` to the single same-label cell with the nearest centroid."""
    find_nearest = replace(join, count=1, skip_own_id=False).with_members_broadcast
    centroids = cells.withColumn("cell", col("label"))
    assigned = find_nearest(queries.withColumn("_cells", array("_label")), centroids)
    return assigned.withColumn("_cells", col("neighbours.id")).drop("neighbours")


def _with_candidate_cells(
    queries: DataFrame, cells: DataFrame, join: CellJoin
) -> DataFrame:
    """Set ``_cells`` to the cells that may hold a point within the current k-th distance."""
    width = join.width
    broadcast_cells = cells.sparkSession.sparkContext.broadcast(cells.toArrow())

    @arrow_udf("array<bigint>")
    def prune_cells(labels: pa.Array, vectors: pa.Array, bounds: pa.Array) -> pa.Array:
        table = broadcast_cells.value
        centroids = to_matrix(table["vector"], width)
        ids, radii, cell_labels = (
            table[name].to_numpy() for name in ("id", "radius", "label")
        )
        cell_lists = []
        for start in range(0, len(vectors), 256):
            chunk = slice(start, start + 256)
            query_vectors = to_matrix(vectors[chunk], width)
            query_bounds = bounds[chunk].to_numpy()
            same_label = labels[chunk].to_numpy()[:, None] == cell_labels
            is_candidate = find_candidate_cells(
                query_vectors, query_bounds, centroids, radii, same_label
            )
            cell_lists.append(
                to_lists(
                    pa.array(ids[np.nonzero(is_candidate)[1]]), is_candidate.sum(axis=1)
                )
            )
        return pa.concat_arrays(cell_lists)

    kth_distance = coalesce(get("neighbours.distance", join.count - 1), lit(math.inf))
    return queries.withColumn(
        "_cells", prune_cells("_label", "_vector", kth_distance)
    ).drop("neighbours")
