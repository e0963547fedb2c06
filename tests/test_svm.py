"""Tests for the kernel SVM classifier on small problems with known solutions."""

import numpy as np
import pytest

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.models import svm
from shelfmatch.models.kernel import CLASS_PAIR_SIGNS, KernelClassifier, KernelMap
from tests.support import collect_rows
from tests.verdicts import assert_valid_predictions


@pytest.fixture(scope="module")
def rings(spark):
    """Return four concentric rings, which are not linearly separable."""
    rng = np.random.default_rng(1)
    labels = rng.integers(1, 5, size=600)
    angles = rng.uniform(0, 2 * np.pi, size=600)
    radii = labels + rng.normal(scale=0.15, size=600)
    features = np.column_stack([radii * np.cos(angles), radii * np.sin(angles)])
    rows = list(zip(range(600), labels.tolist(), features.tolist()))
    points_df = spark.createDataFrame(
        rows, "id long, median_relevance int, features array<double>"
    )
    return points_df.coalesce(2).checkpoint(), features, labels


def collect_predictions(df, classifier):
    return collect_rows(
        df.withColumn("v", classifier.verdict()).select("median_relevance", "v.*")
    )


def accuracy(rows):
    return np.mean([row["prediction"] == row["median_relevance"] for row in rows])


def test_rbf_kernel_separates_held_out_rings_and_linear_kernel_does_not(rings):
    points_df = rings[0]
    task = svm.SvmTask(c=10, where="id < 450")
    [rbf_model] = svm.train(points_df, svm.fit_kernel(points_df, 2), [task])
    [linear_model] = svm.train(
        points_df, svm.fit_kernel(points_df, 2, "linear"), [task]
    )
    test_df = points_df.where("id >= 450")
    rows = collect_predictions(test_df, rbf_model)
    assert_valid_predictions(rows)
    assert (
        accuracy(rows) > 0.95
        and accuracy(collect_predictions(test_df, linear_model)) < 0.6
    )
    assert np.mean([row[f"p{row['median_relevance']}"] for row in rows]) > 0.85
    assert (
        collect_predictions(
            test_df, KernelClassifier.from_settings(rbf_model.to_settings())
        )
        == rows
    )


def test_training_converges_to_same_minimum_as_gradient_descent(rings):
    points_df, features, labels = rings
    kernel = svm.fit_kernel(points_df.limit(12), 2)
    [classifier] = svm.train(points_df, kernel, [svm.SvmTask(c=1)])
    mapped = kernel.expand(features)
    signs = CLASS_PAIR_SIGNS[labels - 1]
    penalty = kernel.penalty() / 2

    def slack(weights):
        return np.abs(signs) * np.maximum(1 - signs * (mapped @ weights), 0)

    def objective(weights):
        return np.square(slack(weights)).sum() + np.trace(weights.T @ penalty @ weights)

    weights, velocity = np.zeros_like(classifier.weights), 0
    learning_rate = 1 / np.linalg.norm(mapped, 2) ** 2
    for _ in range(10_000):
        velocity = (
            0.98 * velocity + mapped.T @ (signs * slack(weights)) - penalty @ weights
        )
        weights += learning_rate * velocity
    assert objective(classifier.weights) == pytest.approx(objective(weights), rel=1e-3)


def test_unseen_classes_are_never_predicted_and_class_weights_favour_minority(rings):
    points_df = rings[0]
    imbalanced_filter = "median_relevance = 4 OR (median_relevance = 3 AND id % 8 = 0)"
    tasks = [
        svm.SvmTask(1, "median_relevance = 2"),
        svm.SvmTask(1, imbalanced_filter),
        svm.SvmTask(1, imbalanced_filter, "balanced"),
    ]
    single_class, unweighted, weighted = (
        collect_predictions(points_df, classifier)
        for classifier in svm.train(
            points_df, svm.fit_kernel(points_df, 2, "linear"), tasks
        )
    )
    assert {(row["prediction"], row["p2"]) for row in single_class} == {(2, 1.0)}
    assert {row["prediction"] for row in unweighted} == {4}
    assert {row["prediction"] for row in weighted} == {3, 4}


def test_nystrom_approximation_is_exact_at_landmarks_and_improves_with_more_landmarks():
    points = np.random.default_rng(0).normal(size=(400, 12))
    exact_gram = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 12)
    errors = []
    for num_landmarks in (10, 50, 250):
        kernel = KernelMap.radial(points[:num_landmarks], 1 / 12)
        mapped = kernel.expand(points)[:, :-1]
        approx_gram = mapped @ np.linalg.solve(kernel.penalty()[:-1, :-1], mapped.T)
        assert approx_gram[:num_landmarks] == pytest.approx(
            exact_gram[:num_landmarks], abs=1e-4
        )
        errors.append(np.abs(approx_gram - exact_gram).mean())
    assert errors[0] > 1.5 * errors[1] > 4 * errors[2]


def test_warns_when_max_passes_is_reached(rings):
    with pytest.warns(ConvergenceWarning, match="after 1 passes"):
        svm.train(rings[0], svm.fit_kernel(rings[0], 2), [svm.SvmTask()], max_passes=1)


def test_rejects_invalid_hyperparameters(rings):
    with pytest.raises(ValueError, match="kernel"):
        svm.fit_kernel(rings[0], 2, "poly")
    with pytest.raises(ValueError, match="positive"):
        svm.SvmTask(c=0)
