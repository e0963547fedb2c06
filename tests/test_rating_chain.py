"""Tests for probability calibration and the rating model's MLlib pipeline stages."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from shelfmatch.functions.matrices import to_vectors
from shelfmatch.functions.ratings import DECISION_SCORES
from shelfmatch.models import calibration, svm
from shelfmatch.models.kernel import calibrated_probabilities


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return an imbalanced dataset with a small disc of rating 1 surrounded by rating 4."""
    coords = np.random.default_rng(0).normal(size=(400, 2))
    labels = np.where(np.linalg.norm(coords, axis=1) < 0.7, 1, 4)
    table = pa.table(
        {"id": range(400), "median_relevance": labels, "features": to_vectors(coords)}
    )
    df = spark.createDataFrame(table).withColumn(
        "features", array_to_vector(col("features"))
    )
    return df.coalesce(2).checkpoint()


def test_calibration_recovers_true_class_probabilities(spark):
    rng = np.random.default_rng(0)
    scores = rng.random((20_000, 4)).argsort() + rng.uniform(-0.3, 0.3, (20_000, 4))
    true_probs = calibrated_probabilities(scores, rng.normal(0, 0.5, (9, 4)))
    labels = 1 + (true_probs.cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    columns = ["median_relevance", *DECISION_SCORES]
    df = spark.createDataFrame(pa.table([labels, *scores.T], columns))
    fitted_probs = calibrated_probabilities(
        scores, calibration.fit_calibration(df.checkpoint())
    )
    assert np.abs(fitted_probs - true_probs).mean() < 0.01


def test_duplicates_of_held_out_pairs_do_not_cause_overconfidence(spark):
    """The labels are random, so the classifier memorizes them from three copies of each row."""
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 30)).tolist()
    labels = rng.integers(1, 5, 200).tolist()
    rows = [
        (i + 200 * copy_index, labels[i], features[i], [i] if copy_index else None)
        for i in range(200)
        for copy_index in range(3)
    ]
    schema = (
        "id long, median_relevance int, features array<double>, sources array<long>"
    )
    points_df = spark.createDataFrame(rows, schema).coalesce(2).checkpoint()
    kernel = svm.fit_kernel(points_df, 30)
    confidences = []
    for folds in (0, 5):
        [classifier] = calibration.train_calibrated(
            points_df, kernel, [svm.SvmTask(100)], folds
        )
        predictions_df = points_df.select(classifier.verdict().alias("v"))
        confidences += predictions_df.selectExpr(
            "avg(greatest(v.p1, v.p2, v.p3, v.p4))"
        ).first()
    assert confidences[0] > 0.9 and confidences[1] < 0.45
