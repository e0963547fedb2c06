"""Executor-side t-SNE routines: neighbour affinities and per-tile gradient descent."""

from typing import NamedTuple

import numpy as np

from shelfmatch.functions.matrices import SparseRows

_BISECTION_STEPS = 50
_BATCH_ROWS = 64
_MIN_GAIN = 0.01


class OptimizationPhase(NamedTuple):
    """Settings for one phase: rounds, steps per round, exaggeration factor and momentum."""

    rounds: int
    steps: int
    exaggeration: float
    momentum: float


class WeightedCentroids(NamedTuple):
    """A point set approximated by centroid positions (``places``) weighted by point ``counts``."""

    places: np.ndarray
    counts: np.ndarray

    def closeness(self) -> float:
        """Return the normalization term: the kernel 1 / (1 + d^2) summed over all ordered pairs."""
        return max(
            self.counts @ self.repulsion(self.places)[1] - self.counts.sum(), 1e-9
        )

    def repulsion(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's unnormalized repulsive force (squared kernel times displacement) and
        kernel total, both summed over the weighted centroids.
        """
        origin = points.mean(axis=0)
        points = points - origin
        centroids = self.places - origin
        ones = np.ones(len(centroids))
        sq_norms = np.square(centroids).sum(axis=1)
        left = np.column_stack(
            [-2 * points, 1 + np.square(points).sum(1), np.ones(len(points))]
        )
        right = np.vstack([centroids.T, ones, sq_norms]).astype(np.float32)
        moments = (np.column_stack([ones, centroids]) * self.counts[:, None]).astype(
            np.float32
        )
        moment_sums = np.empty((len(points), 3))
        kernel_sums = np.empty(len(points))
        for start in range(0, len(points), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            kernel = left[rows].astype(np.float32) @ right
            kernel_sums[rows] = np.reciprocal(kernel, out=kernel) @ moments[:, 0].copy()
            moment_sums[rows] = np.square(kernel, out=kernel) @ moments
        return points * moment_sums[:, :1] - moment_sums[:, 1:], kernel_sums


def compute_affinities(distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute Gaussian affinities with the given perplexity for each row of ascending distances."""
    shifted_sq_dists = np.square(distances) - np.square(distances[:, :1])
    low, high = np.full((2, len(shifted_sq_dists), 1), [[[-20.0]], [[30.0]]])
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        energies = shifted_sq_dists * 2**middle
        totals = np.exp(-energies).sum(axis=1, keepdims=True)
        probs = np.exp(-energies) / totals
        above_target = np.log(totals) + (probs * energies).sum(
            1, keepdims=True
        ) > np.log(perplexity)
        low = np.where(above_target, middle, low)
        high = np.where(above_target, high, middle)
    return probs


def gradient(
    positions: np.ndarray,
    anchors: np.ndarray,
    edges: SparseRows,
    centroids: WeightedCentroids,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a tile's attractive forces, unnormalized repulsive forces and normalization term.

    Every point must have an edge. Edge indices refer to the tile's points followed by ``anchors``.
    """
    diffs = np.repeat(positions, edges.lengths, axis=0) - np.vstack(
        [positions, anchors]
    ).take(edges.indices, 0)
    attraction = (
        diffs * (edges.weights / (1 + np.einsum("ij,ij->i", diffs, diffs)))[:, None]
    )
    all_points = WeightedCentroids(
        np.vstack([positions, centroids.places]),
        np.append(np.ones(len(positions)), centroids.counts),
    )
    repulsion, kernel_sums = all_points.repulsion(positions)
    starts = np.cumsum(edges.lengths) - edges.lengths
    return (
        np.add.reduceat(attraction, starts),
        repulsion,
        max(kernel_sums.sum() - len(positions), 1e-9),
    )


def optimize_tile_positions(
    positions: np.ndarray,
    anchors: np.ndarray,
    edges: SparseRows,
    centroids: WeightedCentroids,
    global_normalizer: float,
    phase: OptimizationPhase,
) -> np.ndarray:
    """Return a tile's positions after one round of gradient descent with all other points fixed.

    ``global_normalizer`` is assumed to change in proportion to the tile's normalization term.
    """
    learning_rate = max((len(positions) + centroids.counts.sum()) / 12, 50)
    velocity = np.zeros_like(positions)
    gains = np.ones_like(positions)
    scale = None
    for _ in range(phase.steps):
        attraction, repulsion, tile_normalizer = gradient(
            positions, anchors, edges, centroids
        )
        scale = scale or global_normalizer / tile_normalizer
        grad = phase.exaggeration * attraction - repulsion / (scale * tile_normalizer)
        gains = np.maximum(
            np.where(grad * velocity < 0, gains + 0.2, gains * 0.8), _MIN_GAIN
        )
        velocity = phase.momentum * velocity - learning_rate * gains * grad
        positions = positions + velocity
    return positions
