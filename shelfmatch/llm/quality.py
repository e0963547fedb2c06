"""Quality filtering with fixed rules and a calibrated logistic model of word and character n-grams."""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import to_arrow_type

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.matrices import to_lists
from shelfmatch.llm.batches import Words, batched_text_udf, segment_sums, share
from shelfmatch.llm.documents import (
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.llm.labels import MissingClass, labelled_sample
from shelfmatch.llm.text_signals import (
    BUCKET_BITS,
    COUNT_COLUMNS,
    count_signals,
    hash_ngrams,
)
from shelfmatch.operators.concurrency import run_concurrently

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

MAX_LABELLED_ROWS = 5_000
MAX_ITERATIONS = 40

_CALIBRATION_EVERY = 5
_REG_PARAM = 1e-4
# A fit has converged if its last iterations reduced the mean loss by at most this tolerance.
_SETTLED_GAIN, _LAST_ITERATIONS = 5e-3, 5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Calibrated log-odds model of good quality: one weight per n-gram bucket, plus an intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        seed: int = 0,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "QualityModel":
        """Train on the documents whose ``doc_id`` has ``quality`` 0 or 1 in ``labels``.

        Up to ``max_rows`` documents are sampled by id hash and used untruncated. A fifth of each
        class is held out to calibrate probabilities with Platt scaling. If a class has fewer than
        five examples, each is held out of an additional regression; a single example is used for
        both training and calibration. Null ids, other labels and ids with conflicting labels are
        ignored, and only one text is used per id. If a class is missing, this issues a
        :class:`MissingClass` warning and the model predicts 0.5 for every text. Training stops
        with a warning if it has not converged after ``max_iterations``.
        """
        sample, (n_bad, n_good) = labelled_sample(
            docs, labels, "quality", max_rows, seed
        )
        if not (n_bad and n_good):
            message = f"{n_good} good and {n_bad} bad texts train no model; only the rules will decide"
            warnings.warn(message, MissingClass, stacklevel=2)
            return cls(np.zeros(1 << BUCKET_BITS), 0.0)

        # Train with balanced class weights; calibration restores the class priors.
        class_size = when(col("label") == 1, n_good).otherwise(n_bad)
        features = batched_text_udf(_feature_vectors, VectorUDT())("text")
        rows = sample.withColumns({"features": features, "weight": 1 / class_size})
        fold = col("turn") % _CALIBRATION_EVERY
        n_minority = min(n_bad, n_good)
        always_calibrate = (class_size < _CALIBRATION_EVERY) & lit(n_minority == 1)

        def fit_fold(held_out: int) -> tuple[LogisticRegressionModel, list[Row]]:
            model = _fit_logistic_regression(
                rows.where(fold != held_out), max_iterations
            )
            predictions = model.transform(
                rows.where((fold == held_out) | always_calibrate)
            )
            margin = vector_to_array(col("rawPrediction"))[1]
            return model, predictions.select(margin, "label").collect()

        folds = range(n_minority + 1 if 1 < n_minority < _CALIBRATION_EVERY else 1)
        (model, *_), margins = zip(
            *run_concurrently(docs.sparkSession, fit_fold, folds)
        )
        slope, intercept = fit_platt_scaling(*np.array(sum(margins, [])).T)
        return cls(
            slope * model.coefficients.toArray(), slope * model.intercept + intercept
        )

    def probabilities(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the probability of good quality for each text in a batch."""
        ngrams = hash_ngrams(texts, words)
        margins = segment_sums(
            self.weights[ngrams.indices] * ngrams.weights, ngrams.lengths
        )
        return _sigmoid(margins + self.intercept)


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = MIN_PROBABILITY,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add counts, ``quality_probability``, ``base_failed`` and ``kept`` to every row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words in 8-grams that repeat within the text). A text fails the base rules
    if it has too few words (including null or empty text) or too much repetition. It is kept if it
    passes them and reaches ``min_probability``. Rows are evaluated independently, without
    truncation or a shuffle.
    """
    broadcast_model = share(docs.sparkSession, model)

    def compute_signals(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        signals = count_signals(texts, words) | {
            "chance": broadcast_model.value.probabilities(texts, words)
        }
        return pa.StructArray.from_arrays(list(signals.values()), list(signals))

    fields = ", ".join(f"{name}: long" for name in COUNT_COLUMNS)
    rows = nest_input_columns(
        docs,
        found=batched_text_udf(compute_signals, f"struct<{fields}, chance: double>")(
            text_or_empty()
        ),
    )
    metrics = col("found")
    is_repetitive = 100 * metrics.n_repeat_words > max_repeat_percent * metrics.n_words
    base_failed = (metrics.n_words < min_words) | is_repetitive
    results = {
        "quality_probability": metrics.chance,
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.chance >= min_probability),
    }
    return restore_input_columns(
        rows, {name: metrics[name] for name in COUNT_COLUMNS} | results
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, **thresholds: float
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    evaluated = evaluate_quality(
        nest_input_columns(docs, text=col("text")), model, **thresholds
    )
    return restore_input_columns(evaluated.where("kept"))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds.

    Labels are smoothed with one pseudo-count per class, so the parameters stay finite even when
    the margins separate the classes perfectly.
    """
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ params)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (probabilities - targets))[0]
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
    return float(params[0]), float(params[1])


def _fit_logistic_regression(
    train_df: DataFrame, max_iterations: int
) -> LogisticRegressionModel:
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=max_iterations,
    ).fit(train_df)
    losses = model.summary.objectiveHistory[max(max_iterations - _LAST_ITERATIONS, 0) :]
    if losses and losses[0] - losses[-1] > _SETTLED_GAIN:
        warnings.warn(
            "the quality model was still improving", ConvergenceWarning, stacklevel=2
        )
    return model


def _feature_vectors(texts: pa.Array) -> pa.Array:
    """Return hashed n-gram features in MLlib's sparse vector format."""
    ngrams = hash_ngrams(texts, Words.of(texts))
    fields = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), 1 << BUCKET_BITS, np.int32),
        to_lists(pa.array(ngrams.indices), ngrams.lengths),
        to_lists(pa.array(ngrams.weights), ngrams.lengths),
    ]
    schema = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(fields, [field.name for field in schema]).cast(
        schema
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
