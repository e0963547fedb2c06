"""Executor-side neighbour graph construction: all-pairs comparison within small groups of points.

Each group member has an ``id``, a ``label``, a ``vector`` and one search radius (``reach``) per
neighbour list. A negative radius disables the search.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmatch.functions.matrices import to_lists, to_matrix

_BATCH_MEMBERS = 1 << 16
_TILE_VALUES = 1 << 18
_ROUNDING_TOLERANCE = 1e-12


class NeighbourListSpec(NamedTuple):
    """Defines a list of each point's ``count`` nearest neighbours, optionally with the same label.

    Points with a label in ``spared`` are skipped and get an empty list.
    """

    name: str
    count: int
    same_label: bool = False
    spared: tuple[int, ...] = ()


class PointSet(NamedTuple):
    """Distinct points sorted by ascending id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, points: pa.Table, width: int) -> "PointSet":
        """Build a point set from a table, deduplicating by id."""
        ids, first_idx = np.unique(points["id"].to_numpy(), return_index=True)
        vectors = to_matrix(points["vector"], width, dtype=None)
        return cls(ids, points["label"].to_numpy()[first_idx], vectors[first_idx])

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute Euclidean distances for index pairs, with identical results in every task."""
        sq_dists = np.empty(len(left))
        step = 1 + _TILE_VALUES // 4 // max(self.vectors.shape[1], 1)
        for start in range(0, len(left), step):
            batch = slice(start, start + step)
            diffs = np.subtract(
                self.vectors[left[batch]], self.vectors[right[batch]], dtype=float
            )
            sq_dists[batch] = np.square(diffs, out=diffs).sum(axis=1)
        return np.sqrt(sq_dists)


def find_neighbours_in_groups(
    groups: pa.Array,
    lists: Sequence[NeighbourListSpec],
    width: int,
    all_points: PointSet | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query point's ``id`` and neighbour lists, plus the number of pairs ``compared``.

    Members omit their label and vector when ``all_points`` is provided.
    """
    batch_ids = groups.offsets.to_numpy()[:-1] // _BATCH_MEMBERS
    for start, length in zip(
        *np.unique(batch_ids, return_index=True, return_counts=True)[1:]
    ):
        batch = groups.slice(start, length)
        members = pa.Table.from_struct_array(batch.flatten())
        sizes = batch.value_lengths().to_numpy()
        points = all_points or PointSet.of(members, width)
        point_idx = np.searchsorted(points.ids, members["id"].to_numpy())
        search_radii = to_matrix(members["reach"], len(lists))
        queries = np.unique(point_idx[search_radii[:, 0] >= 0])
        compared = np.zeros(len(queries), np.int64)
        compared[0] = (sizes * (sizes - 1)).sum()
        columns = {"id": points.ids[queries], "compared": compared}
        for spec, pairs in zip(
            lists, _find_candidate_pairs(points, point_idx, sizes, search_radii, lists)
        ):
            columns[spec.name] = _select_nearest_neighbours(
                points, queries, pairs, spec.count
            )
        yield pa.record_batch(columns)


def merge_finds(
    batches: Iterator[pa.RecordBatch], lists: Sequence[NeighbourListSpec]
) -> Iterator[pa.RecordBatch]:
    """Merge partial results into one row per id, keeping each list's nearest distinct neighbours.

    The input must be sorted by ``id``. Rows for a batch's last id are buffered because that id may
    continue in the next batch.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        ids = rows["id"].to_numpy()
        num_complete = np.searchsorted(ids, ids[-1])
        pending = [rows[num_complete:]]
        if num_complete:
            yield _merge_neighbour_lists(rows[:num_complete], lists)
    yield from (_merge_neighbour_lists(rows, lists) for rows in pending)


def _merge_neighbour_lists(
    rows: pa.RecordBatch, lists: Sequence[NeighbourListSpec]
) -> pa.RecordBatch:
    ids, starts, inverse = np.unique(
        rows["id"].to_numpy(), return_index=True, return_inverse=True
    )
    columns = {
        "id": ids,
        "compared": np.add.reduceat(rows["compared"].to_numpy(), starts),
    }
    for spec in lists:
        entries = rows[spec.name].flatten()
        group_idx = np.repeat(inverse, rows[spec.name].value_lengths().to_numpy())
        neighbour_ids = entries.field("id").to_numpy()
        order = np.lexsort(
            (neighbour_ids, entries.field("distance").to_numpy(), group_idx)
        )
        is_first = (np.diff(group_idx, prepend=-1) != 0) | (
            neighbour_ids[order] != np.roll(neighbour_ids[order], 1)
        )
        ranked = entries.take(order[is_first])
        columns[spec.name] = _top_k_per_group(
            ranked, group_idx[is_first], len(ids), spec.count
        )
    return pa.record_batch(columns)


def _top_k_per_group(
    ranked: pa.Array, group_idx: np.ndarray, num_groups: int, k: int
) -> pa.Array:
    """Return the first ``k`` entries of each group. ``group_idx`` must be zero-based and sorted."""
    lengths = np.bincount(group_idx, minlength=num_groups)
    ranks = np.arange(len(group_idx)) - (np.cumsum(lengths) - lengths)[group_idx]
    return to_lists(ranked.filter(ranks < k), np.minimum(lengths, k))


def _find_candidate_pairs(
    points: PointSet,
    point_idx: np.ndarray,
    sizes: np.ndarray,
    search_radii: np.ndarray,
    lists: Sequence[NeighbourListSpec],
) -> list[np.ndarray]:
    """Return the candidate (query, neighbour) index pairs per list, each packed into an integer."""
    offsets = np.cumsum(sizes) - sizes
    pairs = [[] for _ in lists]
    for size in np.unique(sizes).tolist():
        same_size_groups = offsets[sizes == size, None] + np.arange(size)
        groups_per_tile = 1 + _TILE_VALUES // (
            size * max(size, points.vectors.shape[1])
        )
        for start in range(0, len(same_size_groups), groups_per_tile):
            member_idx = same_size_groups[start : start + groups_per_tile]
            tile = point_idx[member_idx]
            vectors = points.vectors[tile].astype(float, copy=False)
            labels = points.labels[tile]
            sq_norms = np.einsum("ijk,ijk->ij", vectors, vectors)
            sq_dists = (
                sq_norms[:, :, None] + sq_norms[:, None] - 2 * (vectors @ vectors.mT)
            )
            sq_dists[:, np.arange(size), np.arange(size)] = np.inf
            for i, spec in enumerate(lists):
                masked = sq_dists
                radii = np.where(
                    np.isin(labels, spec.spared), -1, search_radii[member_idx, i]
                )
                if spec.same_label:
                    masked = np.where(
                        labels[:, :, None] == labels[:, None], sq_dists, np.inf
                    )
                limits = np.minimum(np.square(radii), 1e300)
                if size > spec.count:
                    limits = np.minimum(limits, np.sort(masked)[:, :, spec.count - 1])
                # Include pairs that rounding error may have pushed over the limit.
                limits = np.where(
                    radii < 0,
                    -np.inf,
                    limits + _ROUNDING_TOLERANCE * (sq_norms + limits),
                )
                group, query, neighbour = np.nonzero(masked <= limits[:, :, None])
                pairs[i].append(tile[group, query] << 32 | tile[group, neighbour])
    sorted_pairs = (np.sort(np.concatenate(chunks)) for chunks in pairs)
    return [keys[np.diff(keys, prepend=-1) != 0] for keys in sorted_pairs]


def _select_nearest_neighbours(
    points: PointSet, queries: np.ndarray, pairs: np.ndarray, k: int
) -> pa.Array:
    query_idx = pairs >> 32
    neighbour_idx = pairs & 0xFFFFFFFF
    distances = points.distances(query_idx, neighbour_idx)
    order = np.lexsort((distances, query_idx))
    fields = [
        distances[order],
        points.ids[neighbour_idx[order]],
        points.labels[neighbour_idx[order]],
    ]
    ranked = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
    return _top_k_per_group(
        ranked, np.searchsorted(queries, query_idx), len(queries), k
    )
