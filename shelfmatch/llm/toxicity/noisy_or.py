"""Multiple-instance learning of a sentence-level model from document-level labels.

A sentence's toxicity probability is a logistic function of its feature weights. A text is toxic if
any sentence is toxic or a *leak* occurs. The leak accounts for label noise and unknown insults.

Training uses expectation-maximisation. Each pass computes the responsibilities of the sentences
and the leak for every toxic text, and accumulates the statistics for a Newton step towards them.
Weights are non-negative, so harmless words around an insult cannot cancel it out.

Without a warm-up, all responsibility would go to each text's most toxic sentence, and an isolated
insult would score low. The first passes therefore treat every sentence with a matching feature in
a toxic text as toxic, and later passes refine that assignment.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.matrices import SparseRows, SymmetricMatrixPacker
from shelfmatch.llm.batches import segment_ids, segment_sums
from shelfmatch.operators.summation import sum_partitions

MAX_PASSES = 80
TOLERANCE = 3e-3

_WARM_UP_PASSES = 5
_INITIAL_BIAS = -5.0
_INITIAL_LEAK = 0.01
_RIDGE = 0.003
_BIAS_RIDGE = 30.0
_MAX_STEP_SIZE = 4.0
_SWEEPS = 30


class NoisyOr(NamedTuple):
    """Noisy-OR parameters: feature weights, the bias in log-odds and the leak probability."""

    weights: np.ndarray
    bias: float
    leak: float

    def hazards(
        self, feature_indices: np.ndarray, features_per_sentence: np.ndarray
    ) -> np.ndarray:
        """Return each sentence's hazard, ``-log(1 - p)`` for toxicity probability ``p``."""
        return np.logaddexp(
            0,
            self.bias
            + segment_sums(self.weights[feature_indices], features_per_sentence),
        )

    def text_hazards(
        self, hazards: np.ndarray, sentences_per_text: np.ndarray
    ) -> np.ndarray:
        """Return each text's hazard. Noisy-OR multiplies the ``1 - p`` terms, so hazards add."""
        return segment_sums(hazards, sentences_per_text) - np.log1p(-self.leak)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities as ``1 - exp(-hazard)``."""
    return -np.expm1(-hazards)


class Statistics(NamedTuple):
    """Training statistics summed over texts.

    The gradient (``slope``) and approximate Hessian (``curvature``) cover the weights, then the bias.
    """

    loss: float
    leak_blame: float
    texts: float
    slope: np.ndarray
    curvature: np.ndarray


def train(
    bags: DataFrame, l1_penalties: np.ndarray, max_passes: int = MAX_PASSES
) -> NoisyOr:
    """Fit on materialized rows of a 0/1 ``label`` and ``sentences`` (lists of feature indices).

    The per-feature L1 penalties leave most weights at 0.
    """
    size = len(l1_penalties) + 1
    packer = SymmetricMatrixPacker(len(l1_penalties) + 1)
    l1_penalties, ridge = np.append(l1_penalties, 0.0), np.append(
        np.full(size - 1, _RIDGE), _BIAS_RIDGE
    )
    initial = np.append(np.zeros(size - 1), _INITIAL_BIAS)

    def compute_statistics(model: NoisyOr, warm_up: bool = False) -> Statistics:
        def aggregate_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            partition_packer = SymmetricMatrixPacker(size)
            batch_stats = (
                batch_statistics(model, batch, warm_up) for batch in record_batches
            )
            packed = (
                np.r_[stats[:3], stats.slope, partition_packer.pack(stats.curvature)]
                for stats in batch_stats
            )
            return sum(packed, np.zeros(3 + size + len(partition_packer)))

        sums = sum_partitions(bags, aggregate_partition, 3 + size + len(packer))
        return Statistics(
            *sums[:3], sums[3 : 3 + size], packer.unpack(sums[3 + size :])
        )

    def newton_step(params: np.ndarray, stats: Statistics) -> np.ndarray:
        gradient = stats.slope + l1_penalties + ridge * (params - initial)
        return _bounded_step(params, gradient, stats.curvature + np.diag(ridge))

    best = initial
    candidate = initial
    leak = _INITIAL_LEAK
    best_objective = np.inf
    for _ in range(_WARM_UP_PASSES):
        candidate = newton_step(
            candidate,
            compute_statistics(
                NoisyOr(candidate[:-1], candidate[-1], leak), warm_up=True
            ),
        )
    for _ in range(max_passes):
        stats = compute_statistics(NoisyOr(candidate[:-1], candidate[-1], leak))
        objective = (
            stats.loss
            + l1_penalties @ candidate
            + ridge @ (candidate - initial) ** 2 / 2
        )
        objective -= (np.log(leak) + 3 * np.log1p(-leak)) / 2
        has_converged = abs(best_objective - objective) <= TOLERANCE * objective
        if objective > best_objective:
            candidate = (best + candidate) / 2
        else:
            best = candidate
            best_objective = objective
            leak = (stats.leak_blame + 0.5) / (stats.texts + 2)
            candidate = newton_step(best, stats)
        if has_converged:
            break
    else:
        warnings.warn(
            f"still improving after {max_passes} passes",
            ConvergenceWarning,
            stacklevel=2,
        )
    return NoisyOr(best[:-1], float(best[-1]), float(leak))


def batch_statistics(
    model: NoisyOr, bags: pa.RecordBatch, warm_up: bool = False
) -> Statistics:
    """Compute the negative log-likelihood and Newton step statistics for a labelled batch."""
    labels = bags["label"].to_numpy()
    sentences = bags["sentences"].flatten()
    counts = bags["sentences"].value_lengths().to_numpy()
    lengths = sentences.value_lengths().to_numpy()
    feature_indices = sentences.flatten().to_numpy()
    hazards = model.hazards(feature_indices, lengths)
    text_hazards = model.text_hazards(hazards, counts)
    loss = np.where(
        labels == 1, -np.log(hazard_to_probability(text_hazards)), text_hazards
    ).sum()
    probs = hazard_to_probability(hazards)
    posterior_scale = labels / hazard_to_probability(text_hazards)
    errors = probs - (
        labels[segment_ids(counts)]
        if warm_up
        else probs * posterior_scale[segment_ids(counts)]
    )

    # Far from the target, the logistic curvature is too small for a safe step, so set a floor.
    hessian_weights = np.maximum(probs * (1 - probs), np.abs(errors) / _MAX_STEP_SIZE)
    size = len(model.weights) + 1
    indices = np.insert(feature_indices, np.cumsum(lengths), size - 1).astype(np.int64)
    rows = SparseRows(lengths + 1, indices, np.repeat(errors, lengths + 1))
    hessian = np.zeros(size**2)
    for sentence_ids, tile_indices, _ in rows.tiles(int(lengths.max(initial=0)) + 1):
        flat_indices = tile_indices[:, :, None] * size + tile_indices[:, None, :]
        np.add.at(
            hessian,
            flat_indices.ravel(),
            np.repeat(hessian_weights[sentence_ids], flat_indices[0].size),
        )
    gradient = np.bincount(rows.indices, rows.weights, size)
    leak_responsibility = model.leak * posterior_scale.sum()
    return Statistics(
        loss, leak_responsibility, len(labels), gradient, hessian.reshape(size, size)
    )


def _bounded_step(
    initial: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Approximately minimise a quadratic by coordinate descent.

    All parameters except the last are constrained to be non-negative.
    """
    params, gradient = initial.copy(), gradient.copy()
    lower_bounds = np.append(np.zeros(len(initial) - 1), -np.inf)
    for _ in range(_SWEEPS):
        for i in np.flatnonzero((params > lower_bounds) | (gradient < 0)):
            delta = max(-gradient[i] / hessian[i, i], lower_bounds[i] - params[i])
            params[i] += delta
            gradient += delta * hessian[i]
    return params
