"""Probability calibration from cross-validated decision scores.

A classifier's scores on its own training rows are optimistic, so probabilities fitted to them are
overconfident. Instead, each original pair is scored by a classifier trained without that pair or
any row derived from it, and one multinomial logistic regression maps those scores to the ratings.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    element_at,
    expr,
    greatest,
    isnull,
    lit,
    log,
    struct,
)

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.matrices import log_softmax
from shelfmatch.functions.ratings import (
    DECISION_SCORES,
    LABEL,
    PROBABILITIES,
    RATINGS,
    SOURCES,
)
from shelfmatch.models import svm
from shelfmatch.models.kernel import (
    KernelClassifier,
    KernelMap,
    calibrated_probabilities,
    calibration_features,
    predict_by_index,
)
from shelfmatch.operators.summation import sum_partitions
from shelfmatch.sources.workspace import materialize

FOLDS = 5
MIN_PROBABILITY = 1e-15

_RIDGE = 1.0
_MAX_PASSES = 30
_TOLERANCE = 1e-4


def train_calibrated(
    points: DataFrame,
    kernel: KernelMap,
    tasks: Sequence[svm.SvmTask],
    num_folds: int = FOLDS,
    warm_start: KernelClassifier | None = None,
) -> list[KernelClassifier]:
    """Train as in ``svm.train``, calibrating each task with ``num_folds`` extra classifiers.

    All classifiers train in the same passes. ``points`` must have ``id`` and ``sources`` columns.
    A derived row is excluded whenever one of its sources is held out, and is never scored. With
    fewer than two folds, probabilities come from the training margins.
    """
    if num_folds < 2:
        return svm.train(points, kernel, tasks, warm_start)

    def build_fold_expr(id_col: str) -> str:
        return f"int(pmod(xxhash64({id_col}, 'calibration'), {num_folds}))"

    def exclude_fold(task: svm.SvmTask, fold: int) -> svm.SvmTask:
        in_fold_expr = f"exists(coalesce({SOURCES}, array(id)), source -> {build_fold_expr('source')} = {fold})"
        return replace(task, where=f"({task.where}) AND NOT {in_fold_expr}")

    fold_tasks = [
        exclude_fold(task, fold) for task in tasks for fold in range(num_folds)
    ]
    # A warm start trained on all rows would leak held-out data into the fold classifiers.
    classifiers = svm.train(points, kernel, [*tasks, *fold_tasks])
    original_df = points.where(isnull(SOURCES)).withColumn(
        "fold", expr(build_fold_expr("id"))
    )
    calibrated = []
    for task_index, task in enumerate(tasks):
        fold_classifiers = classifiers[len(tasks) + task_index * num_folds :][
            :num_folds
        ]
        scores = out_of_fold_scores(original_df.where(task.where), fold_classifiers)
        calibrated.append(
            replace(classifiers[task_index], mapping=fit_calibration(scores))
        )
    return calibrated


def out_of_fold_scores(
    points: DataFrame, fold_classifiers: Sequence[KernelClassifier]
) -> DataFrame:
    """Materialize each row's ``id``, ``fold``, rating and out-of-fold decision scores."""
    predictions_df = points.select(
        "id", "fold", LABEL, predict_by_index(fold_classifiers, "fold").alias("verdict")
    )
    score_cols = [f"verdict.{name}" for name in DECISION_SCORES]
    return materialize(predictions_df.select("id", "fold", LABEL, *score_cols))


def fit_calibration(scores: DataFrame) -> np.ndarray:
    """Fit L2-regularized calibration weights to materialized scores using Newton's method."""
    shape = (calibration_features(np.zeros((1, len(RATINGS)))).shape[1], len(RATINGS))
    size = shape[0] * shape[1]

    def compute_statistics(weights: np.ndarray) -> list[np.ndarray]:
        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            batch_stats = (
                _newton_statistics(weights.reshape(shape), batch) for batch in batches
            )
            return sum(batch_stats, np.zeros(1 + size + size**2))

        sums = sum_partitions(
            scores.select(LABEL, *DECISION_SCORES),
            aggregate_partition,
            1 + size + size**2,
        )
        return np.split(sums, [1, 1 + size])

    best = np.zeros(size)
    candidate = np.zeros(size)
    best_objective = np.inf
    for _ in range(_MAX_PASSES):
        [loss], gradient, hessian = compute_statistics(candidate)
        if (objective := loss + _RIDGE * candidate @ candidate / 2) > best_objective:
            candidate = (best + candidate) / 2
            continue
        best = candidate
        best_objective = objective
        gradient = gradient + _RIDGE * candidate
        candidate = best - np.linalg.solve(
            hessian.reshape(size, -1) + _RIDGE * np.eye(size), gradient
        )
        if gradient @ (best - candidate) <= _TOLERANCE * objective:
            return candidate.reshape(shape)
    warnings.warn(
        "the probability mapping was still improving", ConvergenceWarning, stacklevel=2
    )
    return best.reshape(shape)


def with_probabilities(scores: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add calibrated probabilities ``p1`` to ``p4`` from the decision scores ``d1`` to ``d4``."""

    @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in PROBABILITIES)}>")
    def calibrate(rows: pa.Array) -> pa.Array:
        probs = calibrated_probabilities(
            np.column_stack(rows.flatten()), weights
        ).round(10)
        return pa.StructArray.from_arrays(list(probs.T), PROBABILITIES)

    calibrated_df = scores.withColumn("_mapped", calibrate(struct(*DECISION_SCORES)))
    return calibrated_df.select(*scores.columns, "_mapped.*")


def log_loss(probabilities: Column) -> Column:
    """Aggregate an array column of class probabilities into the mean log loss."""
    true_class_prob = element_at(probabilities, col(LABEL))
    return avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY))))


def _newton_statistics(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the loss, gradient and Hessian of a batch as one flat array."""
    inputs = calibration_features(np.column_stack(batch.columns[1:]))
    log_probs = log_softmax(inputs @ weights)
    probs = np.exp(log_probs)
    one_hot_labels = batch[LABEL].to_numpy()[:, None] == RATINGS
    weighted_inputs = (inputs[:, :, None] * probs[:, None]).reshape(len(inputs), -1)
    same_rating = np.tile(np.eye(len(RATINGS)), (len(weights), len(weights)))
    hessian = (
        np.repeat(weighted_inputs.T @ inputs, len(RATINGS), axis=1) * same_rating
        - weighted_inputs.T @ weighted_inputs
    )
    gradient = inputs.T @ (probs - one_hot_labels)
    return np.r_[-log_probs[one_hot_labels].sum(), gradient.ravel(), hessian.ravel()]
