"""Distributed training of kernel support vector machines.

Spark has no kernel SVM, and an exact one needs memory quadratic in the row count. With the kernel
approximated by a finite feature map, each one-vs-one problem is a linear SVM with squared hinge
loss, which Newton's method solves in a few iterations (Keerthi and DeCoste, 2005). Each iteration
is one pass in which Spark tasks aggregate fixed-size statistics. All class pairs of all requested
classifiers share those passes, so five folds need no more scans than one model, whereas
``OneVsRest(LinearSVC)`` would scan the data hundreds of times for each.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.matrices import SymmetricMatrixPacker, iter_chunks, to_matrix
from shelfmatch.functions.ratings import LABEL, RATINGS
from shelfmatch.models.kernel import (
    NUM_CLASS_PAIRS,
    CLASS_PAIR_SIGNS,
    KernelClassifier,
    KernelMap,
)
from shelfmatch.operators.summation import sum_partitions

LANDMARKS = 256
MAX_PASSES = 60
TOLERANCE = 1e-2

# Margin histogram bins, used to calibrate probabilities without another pass. They are 1/16 apart
# near 0 and widen proportionally, extending far past the margins at which probabilities saturate.
_BINS = np.sinh(np.linspace(-8, 8, 257))
_BIN_EDGES = (_BINS[1:] + _BINS[:-1]) / 2
_CHUNK_ROWS = 8192
_HINGE_SMOOTHING = 0.1


@dataclass(frozen=True)
class SvmTask:
    """Training config for one classifier: the error penalty and a SQL filter for its rows.

    ``class_weight`` 'balanced' gives every rating the same total weight. ``hinge`` selects hinge
    loss instead of squared hinge loss. Misclassified rows then cannot widen the margin to cover
    the other rows, so there are fewer support vectors.
    """

    c: float = 10.0
    where: str = "true"
    class_weight: str | None = None
    hinge: bool = False

    def __post_init__(self):
        if self.c <= 0 or self.class_weight not in (None, "balanced"):
            raise ValueError("c must be positive, and class_weight None or 'balanced'")


def fit_kernel(
    points: DataFrame,
    width: int,
    kernel: str = "rbf",
    gamma: float | str = "auto",
    num_landmarks: int = LANDMARKS,
) -> KernelMap:
    """Build a kernel map from randomly sampled landmarks. Gamma 'auto' is ``1 / width``.

    More landmarks approximate the true kernel better, but training cost grows quadratically.
    """
    if kernel == "linear":
        return KernelMap.linear(width)
    if kernel != "rbf":
        raise ValueError(f"kernel must be 'rbf' or 'linear', not {kernel!r}")
    sample = (
        points.orderBy(xxhash64("id"), "id")
        .limit(num_landmarks)
        .select("features")
        .toArrow()
    )
    gamma = 1 / width if gamma == "auto" else float(gamma)
    return KernelMap.radial(to_matrix(sample["features"], width), gamma)


def train(
    points: DataFrame,
    kernel: KernelMap,
    tasks: Sequence[SvmTask],
    warm_start: KernelClassifier | None = None,
    max_passes: int = MAX_PASSES,
) -> list[KernelClassifier]:
    """Train one classifier per task on materialized rows of ``median_relevance`` and ``features``.

    Passing a similar classifier with the same kernel as ``warm_start`` saves about half the passes.
    Training stops with a warning if it has not converged after ``max_passes``.
    """
    weights = (
        warm_start.weights if warm_start else np.zeros((kernel.size, NUM_CLASS_PAIRS))
    )
    penalty = kernel.penalty()
    packer = SymmetricMatrixPacker(kernel.size)
    solvers_by_task = []
    for task_no, task in enumerate(tasks):
        signed_weights = (
            CLASS_PAIR_SIGNS * _compute_class_weights(points, task)[:, None]
        )
        snapshots = [
            _SolverSnapshot(task_no, task.hinge, *pair, None)
            for pair in zip(signed_weights.T, weights.T)
        ]
        solvers_by_task.append(
            [_PairwiseSolver(s, penalty / (2 * task.c)) for s in snapshots]
        )

    task_filters = ", ".join(f"coalesce({task.where}, false)" for task in tasks)
    train_df = points.selectExpr(LABEL, "features", f"array({task_filters}) AS tasks")
    unconverged = [solver for solvers in solvers_by_task for solver in solvers]
    for _ in range(max_passes):
        snapshots = [solver.trial for solver in unconverged]
        for solver, statistics in zip(
            unconverged,
            _compute_pass_statistics(train_df, kernel, snapshots, len(tasks)),
        ):
            solver.advance(statistics, packer)
        if not (
            unconverged := [solver for solver in unconverged if not solver.finished]
        ):
            break
    else:
        message = f"{len(unconverged)} contests were still improving after {max_passes} passes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return [_build_classifier(kernel, solvers) for solvers in solvers_by_task]


class _SolverSnapshot(NamedTuple):
    """Solver state sent to executors. ``sides`` holds each rating's signed class weight."""

    task_no: int
    hinge: bool
    sides: np.ndarray
    weights: np.ndarray
    previous: np.ndarray | None


class _PairwiseSolver:
    """Newton solver for one class pair of one training task."""

    def __init__(self, snapshot: _SolverSnapshot, penalty: np.ndarray):
        self.trial = snapshot
        self.penalty = penalty
        self.hessian = penalty.copy()
        self.best = snapshot.weights
        self.objective = np.inf
        self.histograms = np.zeros((2, len(_BINS)))
        self.finished = False

    def advance(self, statistics: np.ndarray, packer: SymmetricMatrixPacker) -> None:
        """Take a Newton step from the trial weights, or backtrack if the objective increased."""
        weights = self.trial.weights
        loss, descent, histograms, hessian_delta = _unpack_statistics(
            statistics, len(weights)
        )
        self.hessian += packer.unpack(hessian_delta)
        objective = loss[0] + weights @ self.penalty @ weights
        if objective > self.objective:
            step = (self.best - weights) / 2
        else:
            descent = descent - self.penalty @ weights
            step = np.linalg.solve(self.hessian, descent)
            self.finished = step @ descent <= TOLERANCE * objective + 1e-9
            self.best = weights + step if self.finished else weights
            self.objective, self.histograms = (
                objective,
                histograms.reshape(2, -1).copy(),
            )
        self.trial = self.trial._replace(weights=weights + step, previous=weights)


def _compute_pass_statistics(
    df: DataFrame,
    kernel: KernelMap,
    snapshots: Sequence[_SolverSnapshot],
    num_tasks: int,
) -> np.ndarray:
    """Aggregate each snapshot's statistics in one pass; see :func:`_unpack_statistics`."""
    size = kernel.size
    shape = (len(snapshots), 1 + size + 2 * len(_BINS) + size * (size + 1) // 2)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        packer = SymmetricMatrixPacker(size)
        for chunk in iter_chunks(batches, _CHUNK_ROWS):
            features = to_matrix(chunk["features"], kernel.width, dtype=None)
            task_mask = to_matrix(chunk["tasks"], num_tasks, bool)
            for class_index, rating in enumerate(RATINGS):
                class_mask = chunk[LABEL].to_numpy() == rating
                affected = [
                    pair
                    for pair in zip(totals, snapshots)
                    if pair[1].sides[class_index]
                ]
                if affected and class_mask.any():
                    mapped = kernel.expand(features[class_mask])
                    _accumulate_rating_statistics(
                        *zip(*affected),
                        class_index,
                        mapped,
                        task_mask[class_mask],
                        packer,
                    )
        return totals

    return sum_partitions(df, aggregate_partition, shape[0] * shape[1]).reshape(shape)


def _accumulate_rating_statistics(
    totals: Sequence[np.ndarray],
    snapshots: Sequence[_SolverSnapshot],
    class_index: int,
    mapped: np.ndarray,
    task_mask: np.ndarray,
    packer: SymmetricMatrixPacker,
) -> None:
    """Accumulate statistics from one rating's mapped rows into the totals of its class pairs.

    Only rows whose curvature changed since the last pass enter the Hessian update. Under squared
    hinge loss these are the rows that crossed the margin. There are few after the first pass, in
    which solvers share the same Gram matrices.
    """
    signed_weights = np.array([[snapshot.sides[class_index]] for snapshot in snapshots])
    row_mask = task_mask.T[[snapshot.task_no for snapshot in snapshots]]
    is_hinge = np.array([[snapshot.hinge] for snapshot in snapshots])

    def compute_loss_terms(
        weights: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Approximate the smoothed hinge loss at each row by a quadratic with the same slope.
        margins = np.array(weights) @ mapped.T
        slack = row_mask * np.maximum(1 - np.sign(signed_weights) * margins, 0)
        quadratic_coef = np.where(
            is_hinge, 0.5 / np.maximum(slack, _HINGE_SMOOTHING), 1.0
        )
        return margins, slack, (slack > 0) * quadratic_coef

    margins, slack, curvature = compute_loss_terms(
        [snapshot.weights for snapshot in snapshots]
    )
    deltas = curvature
    if snapshots[0].previous is not None:
        deltas = (
            curvature
            - compute_loss_terms([snapshot.previous for snapshot in snapshots])[2]
        )
    losses = (
        curvature * slack**2 + is_hinge * np.maximum(slack - _HINGE_SMOOTHING, 0) / 2
    )
    descent_terms = (signed_weights * curvature * slack) @ mapped

    gram_cache = {}
    for i, (statistics, signed_weight, delta) in enumerate(
        zip(totals, signed_weights[:, 0], deltas)
    ):
        loss, descent, histograms, hessian_delta = _unpack_statistics(
            statistics, packer.size
        )
        loss += abs(signed_weight) * losses[i].sum()
        descent += descent_terms[i]
        bins = np.digitize(margins[i, row_mask[i]], _BIN_EDGES) + len(_BINS) * (
            signed_weight < 0
        )
        histograms += np.bincount(bins, minlength=len(histograms))
        for sign in (1, -1):
            changed_rows = np.flatnonzero(sign * delta > 0)
            cache_key = (sign, delta.tobytes())
            if len(changed_rows):
                if cache_key not in gram_cache:
                    block = mapped[changed_rows] * np.sqrt(
                        np.abs(delta[changed_rows, None])
                    )
                    gram_cache[cache_key] = packer.pack(block.T @ block)
                hessian_delta += sign * abs(signed_weight) * gram_cache[cache_key]


def _unpack_statistics(statistics: np.ndarray, size: int) -> list[np.ndarray]:
    """Return views of the loss, descent direction, both class histograms and Hessian delta."""
    return np.split(statistics, np.cumsum([1, size, 2 * len(_BINS)]))


def _compute_class_weights(points: DataFrame, task: SvmTask) -> np.ndarray:
    if task.class_weight is None:
        return np.ones(len(RATINGS))
    class_counts = dict(points.where(task.where).groupBy(LABEL).count().collect())
    mean_count = sum(class_counts.values()) / max(len(class_counts), 1)
    return np.array([mean_count / class_counts.get(rating, 1) for rating in RATINGS])


def _build_classifier(
    kernel: KernelMap, solvers: Sequence[_PairwiseSolver]
) -> KernelClassifier:
    pos_counts, neg_counts = np.column_stack(
        [solver.histograms.sum(axis=1) for solver in solvers]
    )
    known = (CLASS_PAIR_SIGNS > 0) @ pos_counts + (
        CLASS_PAIR_SIGNS < 0
    ) @ neg_counts > 0
    weights = np.column_stack([solver.best for solver in solvers])
    sigmoids = np.column_stack([_fit_sigmoid(*solver.histograms) for solver in solvers])
    return KernelClassifier(kernel, weights, sigmoids, known | ~known.any())


def _fit_sigmoid(pos_hist: np.ndarray, neg_hist: np.ndarray) -> np.ndarray:
    """Fit the log-odds slope and intercept from both classes' margin histograms (Platt, 1999)."""
    counts = pos_hist + neg_hist
    targets = pos_hist * (pos_hist.sum() + 1) / (pos_hist.sum() + 2) + neg_hist / (
        neg_hist.sum() + 2
    )
    design = np.column_stack([_BINS, np.ones(len(_BINS))])
    coef = np.zeros(2)
    for _ in range(30):
        probs = (1 + np.tanh(design @ coef / 2)) / 2
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coef += np.linalg.solve(
            hessian, design.T @ (targets - counts * probs) - 1e-3 * coef
        )
    return coef
