"""Executor-side exact nearest-neighbour search within a bounded set of cells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmatch.functions.matrices import to_lists, to_matrix

_TILE_SCORES = 1 << 22
_EXACT_BATCH_SIZE = 1 << 12
_HELD_CANDIDATES = 1 << 20


class CellBlock:
    """Points with ``cell``, ``id``, ``label`` and ``vector``, laid out for matrix multiplication.

    A fast single-precision product gives a lower bound on each squared distance. Only candidates
    not pruned by that bound are recomputed in double precision, so results and ties are exact.
    """

    def __init__(self, points: pa.Table, width: int):
        self.width = width
        self.ids = points["id"].to_numpy()
        self.labels = points["label"].to_numpy()
        self.vectors = to_matrix(points["vector"], width, dtype=None)
        self._slack = 4 * (width + 4) * float(np.finfo(np.float32).eps)
        self._members = dict(_group_indices(points["cell"].to_numpy()))

    def search(
        self,
        ids: pa.Array,
        vectors: pa.Array,
        cells: pa.Array,
        count: int,
        skip_own_id: bool,
    ) -> pa.Array:
        """Return each query's nearest neighbours in its ``cells`` as ``(distance, id, label)``."""
        queries = to_matrix(vectors, self.width)
        candidates = self._candidates(queries, cells, count + skip_own_id)
        if candidates is None:
            # Near-duplicates make almost every pair a candidate, so split the batch to cap memory.
            halves = slice(len(queries) // 2), slice(len(queries) // 2, None)
            return pa.concat_arrays(
                [
                    self.search(
                        ids[half], vectors[half], cells[half], count, skip_own_id
                    )
                    for half in halves
                ]
            )
        rows, point_idx = candidates
        if skip_own_id:
            is_other = self.ids[point_idx] != ids.to_numpy()[rows]
            rows = rows[is_other]
            point_idx = point_idx[is_other]

        distances = np.empty(len(rows))
        for start in range(0, len(rows), _EXACT_BATCH_SIZE):
            batch = slice(start, start + _EXACT_BATCH_SIZE)
            diffs = queries[rows[batch]] - self.vectors[point_idx[batch]]
            distances[batch] = np.sqrt(np.square(diffs).sum(axis=1))

        order = np.lexsort((self.ids[point_idx], distances, rows))
        sizes = np.bincount(rows, minlength=len(queries))
        top_k = order[
            np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < count
        ]
        neighbours = pa.StructArray.from_arrays(
            [
                distances[top_k],
                self.ids[point_idx[top_k]],
                self.labels[point_idx[top_k]],
            ],
            ["distance", "id", "label"],
        )
        return to_lists(neighbours, np.minimum(sizes, count))

    def _candidates(
        self, queries: np.ndarray, cells: pa.Array, count: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return (query row, point index) pairs covering each query's ``count`` nearest points.

        Return None if there are multiple queries and their candidates exceed the buffer limit.
        """
        probe_rows = cells.value_parent_indices().to_numpy()
        sq_radii = np.full(len(queries), np.inf)
        num_candidates = 0
        chunks = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for cell, probes in _group_indices(cells.flatten().to_numpy()):
            if cell not in self._members:
                continue
            for chunk in self._scan(
                queries, probe_rows[probes], self._members[cell], count, sq_radii
            ):
                chunks.append(chunk)
                num_candidates += len(chunk[0])
                if num_candidates > _HELD_CANDIDATES and len(queries) > 1:
                    return None
        rows, point_idx, lower_bounds = map(np.concatenate, zip(*chunks))
        within_radius = lower_bounds <= sq_radii[rows]
        return rows[within_radius], point_idx[within_radius]

    def _scan(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        point_idx: np.ndarray,
        count: int,
        sq_radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one cell's candidates and their lower bounds, tightening ``sq_radii`` in place."""
        origin = self.vectors[point_idx[0]].astype(np.float64)
        points = self.vectors[point_idx] - origin
        cell_queries = queries[rows] - origin
        point_sq_norms = np.einsum("ij,ij->i", points, points)
        query_sq_norms = np.einsum("ij,ij->i", cell_queries, cell_queries)
        max_sq_norm = max(point_sq_norms.max(), query_sq_norms.max())
        dtype = np.float32 if 1e-20 < max_sq_norm < 1e30 else np.float64

        # The k-th smallest lane minimum is a cheap upper bound on the k-th smallest score.
        lanes = max(256, 4 * count)
        right = np.zeros((-(-len(point_idx) // lanes) * lanes, self.width + 1), dtype)
        right[: len(point_idx), :-1] = points
        right[: len(point_idx), -1] = (1 - self._slack) * point_sq_norms
        left = np.column_stack([-2 * cell_queries, np.ones(len(rows))]).astype(dtype)

        step = max(1, _TILE_SCORES // len(right))
        for start in range(0, len(rows), step):
            tile = rows[start : start + step]
            tile_sq_norms = query_sq_norms[start : start + step]
            scores = left[start : start + step] @ right.T
            scores[:, len(point_idx) :] = np.inf
            minima = scores.reshape(len(tile), -1, lanes).min(axis=1)
            kth = np.partition(minima, count - 1, axis=1)[:, count - 1]
            upper_bounds = (kth + (1 + 6 * self._slack) * tile_sq_norms) / (
                1 - 4 * self._slack
            )
            sq_radii[tile] = np.minimum(sq_radii[tile], upper_bounds)

            shift = (1 - self._slack) * tile_sq_norms
            limit = np.minimum(sq_radii[tile] - shift, np.finfo(dtype).max).astype(
                dtype
            )
            row, column = np.divmod(
                np.flatnonzero(scores <= limit[:, None]), len(right)
            )
            yield tile[row], point_idx[column], scores[row, column] + shift[row]


def find_candidate_cells(
    queries: np.ndarray,
    search_radii: np.ndarray,
    centroids: np.ndarray,
    cell_radii: np.ndarray,
    eligible: np.ndarray,
) -> np.ndarray:
    """Return a mask of the ``eligible`` cells that may have a point in each query's search radius.

    Every point is assigned to its nearest centroid. A cell can therefore be pruned if its bounding
    ball, or the plane bisecting its centroid and the query's nearest one, is outside the radius.
    """
    sq_dists, error = _squared_distances(queries, centroids)
    nearest_cell = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
    nearest_bound = (sq_dists + error)[np.arange(len(queries)), nearest_cell, None]
    cell_sq_dists, cell_error = _squared_distances(centroids[nearest_cell], centroids)
    plane_dists = (sq_dists - error - nearest_bound) / (
        2 * np.sqrt(cell_sq_dists + cell_error) + 1e-300
    )
    ball_dists = np.sqrt(np.maximum(sq_dists - error, 0)) - cell_radii
    return eligible & (np.maximum(plane_dists, ball_dists) <= search_radii[:, None])


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances and a conservative bound on their floating-point error."""
    sq_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0), 1e-11 * sq_norm_sums


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
