"""Tests for every nearest-neighbour search code path and the oversampling built on it."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfmatch.models import svm
from shelfmatch.models.rating_model import fit_borderline_sampler
from shelfmatch.operators.lsh import LshSettings
from shelfmatch.operators.neighbours import Layout, nearest_neighbours
from shelfmatch.operators.oversampling import Oversampler, build_borderline_graph
from tests.brute_force import LabeledPoints
from tests.support import assert_same_rows, group_rows, collect_rows

SCHEMA = "id long, median_relevance int, features array<float>"
SMALL_CELL_LAYOUT = Layout(
    cell_rows=40, task_rows=150, hashing=LshSettings(tables=2, bucket_rows=32)
)


@pytest.fixture(scope="module")
def cloud():
    """Return clustered points, a third identical, with an extreme outlier and two rare labels."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6)) * 3
    matrix = np.round(
        (centres[rng.integers(12, size=1_200)] + rng.normal(size=(1_200, 6))) * 4
    )
    matrix[::3], matrix[7] = matrix[0], 2.0**100
    labels = [3, 3, 4, *rng.integers(1, 3, size=1_197).tolist()]
    return [
        {"id": pair_id, "median_relevance": label, "features": vector}
        for pair_id, label, vector in zip(
            rng.permutation(1_200).tolist(), labels, matrix.tolist()
        )
    ]


def search(spark, rows, same_label, **options):
    points_df = spark.createDataFrame(rows, SCHEMA).coalesce(2).checkpoint()
    group_col = "median_relevance" if same_label else None
    result_df = nearest_neighbours(points_df, 4, 6, within=group_col, **options)
    return {
        row.id: [(nbr.distance, nbr.id) for nbr in row.neighbours]
        for row in result_df.collect()
    }


@pytest.mark.parametrize(
    ("layout", "large", "same_label"),
    [
        (Layout(), False, False),
        (SMALL_CELL_LAYOUT, False, True),
        (SMALL_CELL_LAYOUT, True, True),
    ],
)
def test_exact_search(spark, cloud, as_if_large, layout, large, same_label):
    if large:
        as_if_large(budget=10_000)
    points = LabeledPoints(cloud, width=6)
    actual = search(spark, cloud, same_label=same_label, layout=layout)
    expected = [
        (point_id, points.nearest(point_id, 4, same_label)) for point_id in points.label
    ]
    assert_same_rows(list(actual.items()), expected)


def test_approximate_search_has_high_recall_and_is_budget_independent(
    spark, cloud, as_if_large
):
    points, hits = LabeledPoints(cloud, width=6), []
    actual = search(
        spark, cloud, same_label=True, exact=False, layout=SMALL_CELL_LAYOUT
    )
    assert actual.keys() == points.label.keys()
    for point_id, neighbours in actual.items():
        expected = points.nearest(point_id, 4)
        assert (
            len({nbr for _, nbr in neighbours} - {point_id})
            == len(neighbours)
            == len(expected)
        )
        assert all(points.label[nbr] == points.label[point_id] for _, nbr in neighbours)
        hits += [
            distance <= expected[-1][0] * (1 + 1e-12) for distance, _ in neighbours
        ]
    assert np.mean(hits) > 0.95
    as_if_large(budget=10_000)
    assert (
        search(spark, cloud, same_label=True, exact=False, layout=SMALL_CELL_LAYOUT)
        == actual
    )


def test_points_far_from_class_boundary_are_never_seeds(spark):
    """The class boundary is x = 0, with rating 1 on the left and rating 4 on the right."""
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.uniform(-1, 2, 900), rng.uniform(0, 1, 900)])
    labels = np.where(features[:, 0] < 0, 1, 4)
    rows = list(zip(range(900), labels.tolist(), features.tolist()))
    points_df = spark.createDataFrame(rows, SCHEMA).coalesce(2).checkpoint()
    sampler, _ = fit_borderline_sampler(points_df, svm.fit_kernel(points_df, 2))
    seed_ids = [row.seed_id for row in sampler.draw().collect()]
    assert len(set(seed_ids)) > 5 and features[seed_ids, 0].min() > -0.35


def assert_valid_synthetic_rows(rows, points):
    class_counts = Counter(points.label.values())
    sample_numbers = {
        rating: sorted(row["sample_no"] for row in group)
        for rating, group in group_rows(rows, "median_relevance").items()
    }
    majority_count = max(class_counts.values())
    assert sample_numbers == {
        rating: list(range(1, majority_count - count + 1))
        for rating, count in class_counts.items()
        if 1 < count < majority_count
    }
    for row in rows:
        seed = points.vector[row["seed_id"]]
        neighbour = points.vector[row["neighbour_id"]]
        assert points.label[row["seed_id"]] == row["median_relevance"]
        assert row["neighbour_id"] in [
            nbr for _, nbr in points.nearest(row["seed_id"], 4)
        ]
        assert np.allclose(
            row["features"], seed + row["step"] * (neighbour - seed), atol=1e-12
        )


def test_oversampling_uses_all_rows_when_class_has_no_seeds_and_skips_singletons(spark):
    rows = [
        {"id": i, "median_relevance": label, "features": [float(i)]}
        for i, label in enumerate([1, 1, 2, 4, 4, 4, 4, 4])
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    sampler = Oversampler.at_borders(
        df, build_borderline_graph(df, 1), is_support=lit(False)
    )
    assert_valid_synthetic_rows(
        collect_rows(sampler.draw()), LabeledPoints(rows, width=1)
    )
