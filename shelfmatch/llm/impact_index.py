"""A single shard of an impact-ordered index, with score-at-a-time search.

Each dimension's components are quantised to signed levels, and the vectors that share a level form
one segment of postings. For a given query, all postings in a segment have the same impact: the
level's value times the query's component. Queries are processed in batches, so each segment is
read once per batch. Components are integers of any magnitude, stored as doubles.
"""

import io
from typing import NamedTuple

import numpy as np

QUANTIZATION_LEVELS = 127

# A score that overflows a long is clipped, and ``beyond`` stores the sign of the overflow.
HIT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("query_no", "vec_id", "score", "beyond")]
)

# Pruning continues until at most this fraction of a shard, or a multiple of k, is left to rescore.
_RESCORE_FRACTION = 1 / 16
_RESCORE_K_MULTIPLIER = 4
_ROUNDING_TOLERANCE = 1e-9
_WORKING_VALUES = 1 << 20
_DOUBLE_EXACT_LIMIT = 2.0**52
_LONG = np.iinfo(np.int64)


class Outline(NamedTuple):
    """A shard's bounding box and two bounding spheres, centred on its centroid and on the origin."""

    lows: np.ndarray
    highs: np.ndarray
    centre: np.ndarray
    radius: float
    longest: float

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Outline":
        """Compute the bounds of ``vectors``, which must not be empty."""
        centroid = vectors.mean(axis=0)
        radii = (
            np.linalg.norm(vectors - centre, axis=1).max() for centre in (centroid, 0)
        )
        return cls(vectors.min(axis=0), vectors.max(axis=0), centroid, *radii)

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any vector in the shard."""
        norms = np.linalg.norm(queries, axis=1)
        box_bounds = (
            np.maximum(queries, 0) @ self.highs + np.minimum(queries, 0) @ self.lows
        )
        bounds = [
            box_bounds,
            queries @ self.centre + norms * self.radius,
            norms * self.longest,
        ]
        return np.min(bounds, axis=0) + _ROUNDING_TOLERANCE * norms * self.longest


class ImpactShard(NamedTuple):
    """Vectors sorted by id, with one posting list per dimension sorted by descending absolute level.

    ``reach[d, m]`` counts the postings of dimension d with an absolute level of at least m, so it is
    the end offset of the segments of magnitude m. ``steps`` holds each dimension's quantisation step.
    """

    ids: np.ndarray
    vectors: np.ndarray
    steps: np.ndarray
    postings: np.ndarray
    levels: np.ndarray
    reach: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactShard":
        """Build a shard from an integer-valued matrix."""
        id_order = np.argsort(ids, kind="stable")
        ids = ids[id_order]
        vectors = vectors[id_order].astype(np.float64)
        steps = np.maximum(-(-np.abs(vectors).max(axis=0) // QUANTIZATION_LEVELS), 1)
        levels = np.rint(vectors / steps).T.astype(np.int16)
        postings = np.argsort((levels < 0) - 2 * np.abs(levels), axis=1, kind="stable")
        level_counts = np.array(
            [
                np.bincount(np.abs(row), minlength=QUANTIZATION_LEVELS + 2)
                for row in levels
            ]
        )
        end_offsets = np.cumsum(level_counts[:, ::-1], axis=1)[:, ::-1]
        levels = np.take_along_axis(levels, postings, axis=1).astype(np.int8)
        return cls(ids, vectors, steps, postings.astype(np.int32), levels, end_offsets)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
        min_scores: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """Return the :func:`top_k_hits` for each query, skipping its entry in ``exclude_ids``.

        Vectors that score below a query's minimum score may be omitted. Queries are batched so that
        working memory does not grow with the number of queries.
        """
        min_scores = np.broadcast_to(min_scores, len(queries))
        results = [np.zeros(0, HIT_DTYPE)]
        for batch in _batch_slices(
            len(queries), max(len(self.ids), k * len(self.steps))
        ):
            batch_exclude_ids = None if exclude_ids is None else exclude_ids[batch]
            is_candidate = self.possible_members(
                queries[batch], k, batch_exclude_ids, min_scores[batch]
            )
            query_indices, rows = np.nonzero(is_candidate)
            scores = self.rescore(queries[batch], query_indices, rows)
            order = np.lexsort((-scores, query_indices))
            hits = _as_hits(
                query_indices + batch.start, self.ids[rows[order]], scores[order]
            )
            results.append(hits[hit_ranks(hits) <= k])
        return np.concatenate(results)

    def possible_members(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
        min_scores: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """Return a mask of the rows that may reach each query's top ``k`` and minimum score.

        Segments are accumulated by descending absolute impact, halving the impact cutoff on each
        pass. A vector's remaining gain is bounded by the sum of each dimension's next impact, plus
        the quantisation error. It is pruned if its upper bound is below ``k`` exactly computed
        scores. A query terminates early once few enough candidates remain.
        """
        is_candidate = np.ones((len(queries), len(self.ids)), bool)
        is_zero = ~queries.any(axis=1)
        if exclude_ids is not None:
            is_candidate &= self.ids != exclude_ids[:, None]
        is_candidate[is_zero] &= np.cumsum(is_candidate[is_zero], axis=1) <= k
        weights = queries * self.steps
        min_scores = np.broadcast_to(min_scores, len(queries))
        abs_weights = np.abs(weights)
        offsets = np.zeros(len(self.steps), np.int64)
        errors = np.abs(queries) @ (
            self.steps // 2
        ) + _ROUNDING_TOLERANCE * QUANTIZATION_LEVELS * abs_weights.sum(axis=1)
        max_candidates = max(
            _RESCORE_K_MULTIPLIER * k, _RESCORE_FRACTION * len(self.ids)
        )

        active = np.arange(len(queries))
        accumulators = np.where(is_candidate, 0.0, -np.inf)
        max_gains = abs_weights @ self._next_levels(offsets)
        while (
            is_active := (is_candidate[active].sum(axis=1) > max_candidates)
            & (max_gains > 0)
        ).any():
            active = active[is_active]
            accumulators = accumulators[is_active]
            end_offsets = self._next_reach(offsets, abs_weights[active])
            accumulators += weights[active][:, end_offsets > offsets] @ self._segments(
                offsets, end_offsets
            )
            offsets = end_offsets
            max_gains = abs_weights[active] @ self._next_levels(end_offsets)
            top_vectors = self.vectors[np.argpartition(accumulators, -k)[:, -k:]]
            kth_scores = np.einsum("qkd,qd->qk", top_vectors, queries[active]).min(
                axis=1
            )
            thresholds = (
                np.maximum(kth_scores, min_scores[active]) - max_gains - errors[active]
            )
            is_candidate[active] &= accumulators >= thresholds[:, None]
        return is_candidate

    def rescore(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact dot product for each (query index, row) pair.

        Falls back to arbitrary-precision integers where a double could lose precision.
        """
        scores = [np.zeros(0, np.int64)]
        to_int = np.frompyfunc(int, 1, 1)
        for batch in _batch_slices(len(rows), len(self.steps)):
            batch_queries = queries[query_indices[batch]]
            vectors = self.vectors[rows[batch]]
            products = batch_queries * vectors
            is_large = np.abs(products).sum(axis=1) >= _DOUBLE_EXACT_LIMIT
            sums = np.where(is_large, 0, products.sum(axis=1)).astype(np.int64)
            if is_large.any():
                sums = sums.astype(object)
                sums[is_large] = (
                    to_int(batch_queries[is_large]) * to_int(vectors[is_large])
                ).sum(axis=1)
            scores.append(sums)
        return np.concatenate(scores)

    def _next_levels(self, read: np.ndarray) -> np.ndarray:
        last = len(self.ids) - 1
        return np.abs(self.levels[np.arange(len(read)), np.minimum(read, last)]) * (
            read <= last
        )

    def _next_reach(self, read: np.ndarray, abs_weights: np.ndarray) -> np.ndarray:
        """Return end offsets covering segments with at least half the top remaining impact for any query.

        Each query's impacts are normalised by its largest weight, so no query dominates the order.
        """
        priorities = (abs_weights / abs_weights.max(axis=1, keepdims=True)).max(axis=0)
        cutoff = (self._next_levels(read) * priorities).max() / 2
        min_levels = np.ceil(
            cutoff / np.maximum(priorities, cutoff / (QUANTIZATION_LEVELS + 1))
        ).astype(np.int64)
        return np.maximum(self.reach[np.arange(len(read)), min_levels], read)

    def _segments(self, read: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
        """Scatter the levels between the offsets into a dense matrix of advancing dimensions by vectors."""
        dimensions = np.flatnonzero(end_offsets > read)
        levels = np.zeros((len(dimensions), len(self.ids)))
        for dimension_levels, dimension in zip(levels, dimensions):
            unread = dimension, slice(read[dimension], end_offsets[dimension])
            dimension_levels[self.postings[unread]] = self.levels[unread]
        return levels


def top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` :data:`HIT_DTYPE` records in order, breaking ties by smaller id."""
    hits = hits[
        np.lexsort((hits["vec_id"], ~hits["score"], -hits["beyond"], hits["query_no"]))
    ]
    return hits[hit_ranks(hits) <= k]


def hit_ranks(hits: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each hit within its query. ``hits`` must already be sorted."""
    return np.arange(1, len(hits) + 1) - np.searchsorted(
        hits["query_no"], hits["query_no"]
    )


def pack(arrays: ImpactShard | Outline) -> bytes:
    """Serialise a shard or its bounds for storage in a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialise the fields written by :func:`pack`."""
    return list(np.load(io.BytesIO(packed)).values())


def _as_hits(
    query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    clipped = scores.clip(_LONG.min, _LONG.max)
    fields = np.column_stack([query_indices, ids, clipped, np.sign(scores - clipped)])
    return fields.astype(np.int64).view(HIT_DTYPE).ravel()


def _batch_slices(count: int, values_per_item: int) -> list[slice]:
    batch_size = max(_WORKING_VALUES // values_per_item, 1)
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
