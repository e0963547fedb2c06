"""Test distributed summation and truncated SVD."""

import numpy as np
import pytest

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.operators import summation, svd


def test_tree_aggregation_matches_direct_sum(spark, monkeypatch):
    def histogram(batches):
        return sum(
            (np.bincount(batch["id"], minlength=100) for batch in batches),
            np.zeros(100),
        )

    df = spark.range(0, 1_000, numPartitions=5).selectExpr("id % 100 AS id")
    assert summation.sum_partitions(df, histogram, 100).tolist() == [10] * 100
    for name, value in (("SEGMENT_VALUES", 30), ("FAN_IN", 2), ("COLLECT_BYTES", 1)):
        monkeypatch.setattr(summation, name, value)
    assert summation.sum_partitions(df, histogram, 100).tolist() == [10] * 100


def create_sparse_df(spark, matrix):
    rows = [
        (row_id, [(int(index), float(row[index])) for index in np.flatnonzero(row)])
        for row_id, row in enumerate(matrix)
    ]
    schema = "id long, entries array<struct<index: long, weight: double>>"
    return spark.createDataFrame(rows, schema).coalesce(2).checkpoint()


def test_svd_stays_accurate_when_most_columns_collide_in_sketch(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(svd, "SKETCH_WIDTH", 64)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 101})
    rng = np.random.default_rng(3)
    matrix = rng.random((500, 900)) * (rng.random((500, 900)) < 0.01)
    matrix[:3] = rng.random((3, 900)) * (rng.random((3, 900)) < 0.2)
    model = svd.TruncatedSvd.fit(create_sparse_df(spark, matrix), ["id"], components=12)
    exact = np.linalg.svd(matrix, compute_uv=False)[:12]
    assert model.singular_values == pytest.approx(exact, rel=0.05)
    assert model.singular_values[:10] == pytest.approx(exact[:10], rel=0.01)


def test_svd_handles_matrix_wider_than_sketch_and_warns_if_not_converged(spark):
    rng = np.random.default_rng(4)
    matrix = rng.random((400, 5_000)) * (rng.random((400, 5_000)) < 0.01)
    df = create_sparse_df(spark, matrix)
    exact = np.linalg.svd(matrix, compute_uv=False)[:60]
    model = svd.TruncatedSvd.fit(df, ["id"], components=60)
    assert model.singular_values == pytest.approx(exact, rel=0.05)
    assert model.singular_values[:10] == pytest.approx(exact[:10], rel=0.01)
    with pytest.warns(ConvergenceWarning):
        svd.TruncatedSvd.fit(
            df, ["id"], 60, svd.SINGULAR_VALUE_ACCURACY._replace(iterations=1)
        )


@pytest.mark.parametrize(("value", "expected"), [(0.0, []), (1.0, [np.sqrt(12)])])
def test_svd_of_constant_matrix(spark, value, expected):
    model = svd.TruncatedSvd.fit(
        create_sparse_df(spark, np.full((4, 3), value)), ["id"], components=5
    )
    assert model.singular_values.tolist() == pytest.approx(expected)
    assert not model.deviations.any()


def test_large_partial_sums_are_reduced_before_collecting_to_driver(spark, monkeypatch):
    df = spark.range(12, numPartitions=12)
    size = 1 << 19
    collected = []
    to_arrow = type(df).toArrow

    def spy(segments_df):
        collected.append(to_arrow(segments_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy)
    totals = summation.sum_partitions(
        df, lambda batches: np.full(size, sum(map(len, batches))), size
    )
    assert set(totals) == {12}
    assert sum(table.nbytes for table in collected) < 2 * 8 * size
