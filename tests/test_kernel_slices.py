"""Test that the kernel feature map is computed in bounded chunks, regardless of batch size."""

from dataclasses import astuple

import numpy as np
import pytest

from shelfmatch.models import kernel

FEATURES = np.column_stack([np.arange(3_000) % 7, np.arange(3_000) % 11]) / 4


@pytest.fixture
def points(spark):
    features_expr = "array(id % 7 / 4, id % 11 / 4) AS features"
    return spark.range(0, len(FEATURES), 1, 1).selectExpr(
        "id", "1 + id % 4 AS rating", features_expr
    )


def classifier(seed):
    class RowLimitedKernelMap(kernel.KernelMap):
        def expand(self, features):
            if len(features) > 1_024:
                raise MemoryError(f"{len(features)} rows were mapped at once")
            return super().expand(features)

    kernel_map = RowLimitedKernelMap(
        *astuple(kernel.KernelMap.radial(FEATURES[:5], 0.5))
    )
    weights = np.random.default_rng(seed).normal(
        0, 3, (kernel_map.size, kernel.NUM_CLASS_PAIRS)
    )
    return kernel.KernelClassifier(
        kernel_map, weights, np.ones((2, kernel.NUM_CLASS_PAIRS)), np.ones(4, bool)
    )


def test_identifies_support_vectors_in_chunks(points):
    model = classifier(0)
    margins = (
        np.vstack([model.kernel.expand(chunk) for chunk in np.split(FEATURES, 3)])
        @ model.weights
    )
    signs = kernel.CLASS_PAIR_SIGNS[np.arange(len(FEATURES)) % 4]
    actual = [row[0] for row in points.select(model.is_support("rating")).collect()]
    assert actual == ((signs != 0) & (signs * margins < 1)).any(axis=1).tolist()


def predict_in_batches(model):
    return np.vstack([model._judge(chunk) for chunk in np.split(FEATURES, 3)])


def test_scores_folds_in_chunks(points):
    even_model = classifier(1)
    odd_model = classifier(2)
    predictions_df = points.select(
        kernel.predict_by_index([even_model, odd_model], points.id % 2)
    )
    expected = np.where(
        np.arange(len(FEATURES))[:, None] % 2,
        predict_in_batches(odd_model),
        predict_in_batches(even_model),
    )
    assert np.array([row[0] for row in predictions_df.collect()]) == pytest.approx(
        expected, abs=1e-9
    )


def test_scores_pairs_in_chunks(points):
    model = classifier(3)
    predictions = [row[0] for row in points.select(model.verdict()).collect()]
    assert np.array(predictions) == pytest.approx(predict_in_batches(model), abs=1e-9)
