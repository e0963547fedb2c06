"""Fitted kernel classifier: a fixed feature map and one-vs-one linear models over the ratings."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfmatch.functions.matrices import log_softmax, to_matrix
from shelfmatch.functions.memory import sliced_udf
from shelfmatch.functions.ratings import DECISION_SCORES, PROBABILITIES, RATINGS

# One row per rating and one column per class pair: +1 for the first class, -1 for the second.
CLASS_PAIR_SIGNS = np.array(
    [
        [(r == first) - (r == second) for first, second in combinations(RATINGS, 2)]
        for r in RATINGS
    ],
    dtype=float,
)
NUM_CLASS_PAIRS = CLASS_PAIR_SIGNS.shape[1]

PREDICTION_COLUMNS = ("prediction", *PROBABILITIES, *DECISION_SCORES)
_PREDICTION_SCHEMA = (
    "struct<prediction: int, "
    + ", ".join(f"{c}: double" for c in PREDICTION_COLUMNS[1:])
    + ">"
)


@dataclass(frozen=True)
class KernelMap:
    """A finite-dimensional approximation of the RBF kernel.

    Rows are mapped to their kernel values against a few ``landmarks`` (the Nystroem method). In
    high dimensions the kernel is dominated by its linear term (El Karoui, 2010), which a few
    landmarks span poorly, so the kernel's derivatives at the ``centre`` are added. :meth:`penalty`
    accounts for the overlap between the two, making the map a projection of the true kernel: exact
    at the landmarks and more accurate as landmarks are added. Gamma 0 gives the linear kernel.
    """

    landmarks: np.ndarray
    centre: np.ndarray
    gamma: float
    slope: float

    @classmethod
    def radial(cls, landmarks: np.ndarray, gamma: float) -> "KernelMap":
        """Create the feature map for the RBF kernel ``exp(-gamma * distance ** 2)``."""
        if len(landmarks) == 0:
            return cls.linear(landmarks.shape[1])
        return cls(landmarks, landmarks.mean(axis=0), gamma, float(np.sqrt(2 * gamma)))

    @classmethod
    def linear(cls, width: int) -> "KernelMap":
        """Create the feature map for the linear kernel."""
        return cls(np.zeros((0, width)), np.zeros(width), 0.0, 1.0)

    @property
    def width(self) -> int:
        """The number of input features."""
        return len(self.centre)

    @property
    def size(self) -> int:
        """The number of mapped features, including a trailing constant 1 for the intercept."""
        return len(self.landmarks) + self.width + 1

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Apply the feature map to each row, using in-place operations as the output is large."""
        mapped = np.ones((len(features), self.size))
        radial, linear = np.split(mapped[:, :-1], [len(self.landmarks)], axis=1)
        landmarks = self.landmarks - self.centre
        np.subtract(features, self.centre, out=linear)
        np.matmul(linear, 2 * self.gamma * landmarks.T, out=radial)
        scaled_sq_norms = self.gamma * np.einsum("ij,ij->i", linear, linear)[:, None]
        radial -= scaled_sq_norms
        radial -= self.gamma * np.einsum("ij,ij->i", landmarks, landmarks)
        np.exp(np.minimum(radial, 0, out=radial), out=radial)
        linear *= self.slope * np.exp(-scaled_sq_norms)
        return mapped

    def penalty(self) -> np.ndarray:
        """Return the matrix of the squared kernel norm. The intercept is barely regularized."""
        num_landmarks = len(self.landmarks)
        matrix = np.diag(np.r_[np.full(num_landmarks, 1e-6), np.ones(self.width), 1e-6])
        matrix[:num_landmarks, :-1] += self.expand(self.landmarks)[:, :-1]
        matrix[num_landmarks:-1, :num_landmarks] = matrix[
            :num_landmarks, num_landmarks:-1
        ].T
        return matrix


@dataclass(frozen=True)
class KernelClassifier:
    """A classifier that predicts ratings by one-vs-one voting.

    Each class pair has a column in ``weights`` and a slope and intercept in ``sigmoids``. ``known``
    marks the ratings seen in training; the others are never predicted. If a calibration ``mapping``
    is set, probabilities come from the decision scores instead of the sigmoids.
    """

    kernel: KernelMap
    weights: np.ndarray
    sigmoids: np.ndarray
    known: np.ndarray
    mapping: np.ndarray | None = None

    def verdict(self, features: Column | str = "features") -> Column:
        """Return a struct of ``prediction``, probabilities ``p1``-``p4``, scores ``d1``-``d4``."""

        @sliced_udf(_PREDICTION_SCHEMA)
        def predict_batch(vectors: pa.Array) -> pa.Array:
            return _to_struct(self._judge(to_matrix(vectors, self.kernel.width)))

        return predict_batch(features)

    def is_support(self, label: str, features: str = "features") -> Column:
        """Flag support vectors: rows that violate the margin in any class pair of their rating."""

        @sliced_udf("boolean")
        def violates_margin(labels: pa.Array, vectors: pa.Array) -> pa.Array:
            margins = (
                self.kernel.expand(to_matrix(vectors, self.kernel.width)) @ self.weights
            )
            signs = CLASS_PAIR_SIGNS[labels.to_numpy() - RATINGS[0]] * self._held()
            return pa.array(((signs != 0) & (signs * margins < 1)).any(axis=1))

        return violates_margin(label, features)

    def to_settings(self) -> dict:
        """Serialize the classifier to a dict of plain lists and numbers."""
        values = asdict(self)
        values |= values.pop("kernel")
        return {name: np.asarray(value).tolist() for name, value in values.items()}

    @classmethod
    def from_settings(cls, settings: dict) -> "KernelClassifier":
        """Deserialize a classifier from the output of :meth:`to_settings`."""
        centre = np.array(settings["centre"])
        landmarks = np.array(settings["landmarks"]).reshape(-1, len(centre))
        kernel = KernelMap(landmarks, centre, settings["gamma"], settings["slope"])
        fields = [
            name
            for name in ("weights", "sigmoids", "known", "mapping")
            if settings.get(name)
        ]
        return cls(kernel, **{name: np.array(settings[name]) for name in fields})

    def _held(self) -> np.ndarray:
        """Return a mask of the class pairs whose ratings were both seen in training."""
        return np.abs(CLASS_PAIR_SIGNS).T @ self.known == 2

    def _judge(self, features: np.ndarray) -> np.ndarray:
        """Compute the prediction, probabilities and decision scores for each feature row."""
        margins = self.kernel.expand(features) @ self.weights
        signs = CLASS_PAIR_SIGNS * self._held()
        is_pos, is_neg = (signs > 0).T, (signs < 0).T

        # Break voting ties with the summed margins, scaled to less than a third of a vote.
        votes = (margins >= 0).astype(float)
        margin_sums = margins @ signs.T
        scores = (
            votes @ is_pos
            + (1 - votes) @ is_neg
            + margin_sums / (3 * (np.abs(margin_sums) + 1))
            - ~self.known
        )

        if self.mapping is None:
            # Pairwise odds are coupled as in Price et al. (1995).
            log_odds = np.clip(margins * self.sigmoids[0] + self.sigmoids[1], -30, 30)
            unnormalized = self.known / (
                1 + np.exp(-log_odds) @ is_pos + np.exp(log_odds) @ is_neg
            )
            probabilities = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        else:
            probabilities = calibrated_probabilities(scores.round(10), self.mapping)

        # Floating-point error in matrix products varies by batch; round so identical rows match.
        prediction = RATINGS[0] + scores.argmax(axis=1)
        return np.column_stack([prediction, probabilities, scores]).round(10)


def calibration_features(scores: np.ndarray) -> np.ndarray:
    """Split decision scores into vote counts and scaled margin sums, and append a constant 1."""
    votes = np.rint(scores)
    return np.column_stack([votes, 3 * (scores - votes), np.ones(len(scores))])


def calibrated_probabilities(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Convert decision scores to probabilities. Results do not depend on how rows are batched."""
    return np.exp(
        log_softmax((calibration_features(scores)[:, :, None] * weights).sum(axis=1))
    )


def predict_by_index(
    classifiers: Sequence[KernelClassifier],
    model_index: Column | str,
    features: str = "features",
) -> Column:
    """Predict as in :meth:`KernelClassifier.verdict`, selecting each row's classifier by index."""

    @sliced_udf(_PREDICTION_SCHEMA)
    def predict_batch(model_indices: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, classifiers[0].kernel.width)
        predictions = np.zeros((len(matrix), len(PREDICTION_COLUMNS)))
        for index, classifier in enumerate(classifiers):
            mask = model_indices.to_numpy() == index
            predictions[mask] = classifier._judge(matrix[mask])
        return _to_struct(predictions)

    return predict_batch(model_index, features)


def _to_struct(predictions: np.ndarray) -> pa.Array:
    columns = [predictions[:, 0].astype(np.int32), *predictions[:, 1:].T]
    return pa.StructArray.from_arrays(columns, PREDICTION_COLUMNS)
