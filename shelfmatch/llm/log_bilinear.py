"""A log-bilinear trigram language model, trained with noise-contrastive estimation (NCE).

Each context embedding is multiplied by a position-specific matrix, and the results are summed into
a predicted vector. A symbol's score is its bias plus the dot product of that vector with its target
embedding (Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models").
"""

from typing import NamedTuple

import numpy as np

from shelfmatch.llm.batches import lengths_to_offsets

# End-of-text symbol, also used to pad the context before a text's first word.
BOUNDARY = 0

NOISE_SAMPLES = 16
LEARNING_RATE = 0.04

_MIN_STEPS = 1_024
_MIN_BATCH, _MAX_BATCH = 128, 2_048
_SCORING_BATCH = 8_192
_NORMALISER_BATCH = 256


class Trigrams(NamedTuple):
    """Target symbols with their context: one position back (``near``) and two back (``far``)."""

    far: np.ndarray
    near: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> "Trigrams":
        """Build trigrams from concatenated texts of these lengths, each ending in ``BOUNDARY``."""
        near = np.roll(symbols, 1)
        far = np.roll(symbols, 2)
        far[lengths_to_offsets(lengths)[:-1]] = BOUNDARY
        return cls(far, near, symbols)

    def take(self, rows: np.ndarray | slice) -> "Trigrams":
        """Select the given rows, cast to ``intp`` for use as array indices."""
        return Trigrams(*(column[rows].astype(np.intp) for column in self))


class LogBilinear:
    """Model parameters, stored as views of one flat array that can be summed across tasks."""

    def __init__(self, values: np.ndarray, symbols: int, width: int):
        self.values = values.astype(np.float32)
        self.symbols, self.width = symbols, width
        self.bias = self.values[:symbols]
        rows = self.values[symbols:].reshape(-1, width)
        split_indices = np.cumsum([symbols, symbols, width])
        self.contexts, self.targets, self.near, self.far = np.split(rows, split_indices)

    def __reduce__(self) -> tuple:
        return LogBilinear, (self.values, self.symbols, self.width)

    @classmethod
    def untrained(cls, frequencies: np.ndarray, width: int, seed: int) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution in every context."""
        vocab_size = len(frequencies)
        model = cls(
            np.zeros(vocab_size + 2 * (vocab_size + width) * width), vocab_size, width
        )
        model.bias[:] = np.log(frequencies)
        model.contexts[:] = np.random.default_rng(seed).normal(
            0, 0.1, model.contexts.shape
        )
        model.near[:] = model.far[:] = np.eye(width)
        return model

    def with_values(self, values: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of the given parameters."""
        return LogBilinear(values, self.symbols, self.width)

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of the scores for each near (row) and far (column) symbol pair.

        A score is a near term plus a far term, so the sums reduce to a matrix product.
        """
        targets = self.targets.T.astype(np.float64)
        far_exp, far_max = _scaled_exp(self.contexts @ self.far @ targets)
        normalisers = np.empty((self.symbols, self.symbols), np.float32)
        for start in range(0, self.symbols, _NORMALISER_BATCH):
            rows = slice(start, start + _NORMALISER_BATCH)
            near_exp, near_max = _scaled_exp(
                self.contexts[rows] @ self.near @ targets + self.bias
            )
            normalisers[rows] = np.log(near_exp @ far_exp.T) + near_max + far_max.T
        return normalisers

    def log_probabilities(
        self, trigrams: Trigrams, normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        log_probs = np.empty(len(trigrams.target))
        for start in range(0, len(log_probs), _SCORING_BATCH):
            rows = slice(start, start + _SCORING_BATCH)
            far, near, target = trigrams.take(rows)
            predicted = self.contexts[near] @ self.near + self.contexts[far] @ self.far
            scores = (
                np.einsum("ij,ij->i", predicted, self.targets[target])
                + self.bias[target]
            )
            log_probs[rows] = scores - normalisers[near, far]
        return log_probs

    def gradient(
        self, batch: Trigrams, noise: np.ndarray, log_noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient, sharing the noise samples across the batch.

        ``log_noise`` is the log of each symbol's expected count in the noise samples.
        """
        near = self.contexts.take(batch.near, 0)
        far = self.contexts.take(batch.far, 0)
        target_vectors = self.targets.take(batch.target, 0)
        noise_vectors = self.targets[noise]
        predicted = near @ self.near + far @ self.far
        offset = self.bias - log_noise
        target_weights = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_vectors) - offset[batch.target]
        )[:, None]
        noise_weights = _sigmoid(predicted @ noise_vectors.T + offset[noise])
        predicted_grad = target_weights * target_vectors - noise_weights @ noise_vectors

        grad = self.with_values(np.zeros_like(self.values))
        grad.near[:], grad.far[:] = near.T @ predicted_grad, far.T @ predicted_grad
        _scatter_add_rows(grad.contexts, batch.near, predicted_grad @ self.near.T)
        _scatter_add_rows(grad.contexts, batch.far, predicted_grad @ self.far.T)
        _scatter_add_rows(grad.targets, batch.target, target_weights * predicted)
        _scatter_add_rows(grad.targets, noise, -(noise_weights.T @ predicted))
        np.add.at(grad.bias, batch.target, target_weights[:, 0])
        np.add.at(grad.bias, noise, -noise_weights.sum(axis=0))
        return grad.values


class Trainer:
    """Trains a copy of a model with Adagrad, sampling noise from the unigram distribution."""

    def __init__(
        self, model: LogBilinear, frequencies: np.ndarray, rng: np.random.Generator
    ):
        self.model = model.with_values(model.values)
        self.seen = 0
        self._random = rng
        self._noise_bounds = np.cumsum(frequencies)[:-1]
        self._log_noise = np.log(NOISE_SAMPLES * frequencies).astype(np.float32)
        self._squares = np.ones_like(model.values)

    def learn(self, trigrams: Trigrams) -> None:
        """Train for one epoch over the trigrams, in random order."""
        order = self._random.permutation(len(trigrams.target))
        batch_size = min(max(len(order) // _MIN_STEPS, _MIN_BATCH), _MAX_BATCH)
        for start in range(0, len(order), batch_size):
            quantiles = (
                np.arange(NOISE_SAMPLES) + self._random.random(NOISE_SAMPLES)
            ) / NOISE_SAMPLES
            noise = np.searchsorted(self._noise_bounds, quantiles)
            batch = trigrams.take(order[start : start + batch_size])
            grad = self.model.gradient(batch, noise, self._log_noise)
            self._squares += grad * grad
            self.model.values += LEARNING_RATE * grad / np.sqrt(self._squares)
        self.seen += len(order)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows[:, None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


def _scaled_exp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_max = scores.max(axis=1, keepdims=True)
    return np.exp(scores - row_max), row_max


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
