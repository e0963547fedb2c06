"""Test that features are computed in bounded chunks, regardless of batch size."""

from types import SimpleNamespace

import numpy as np

from shelfmatch.models.features import FeatureSpace


def test_projects_large_batch_in_chunks_preserving_order(spark):
    def append_chunk_size(chunk):
        return np.column_stack([chunk, np.full(len(chunk), len(chunk))])

    basis = SimpleNamespace(supply=lambda df, key: df)
    svd = SimpleNamespace(
        basis=basis, deviations=[1, 1], projector=lambda: append_chunk_size
    )
    df = spark.range(0, 5_000, 1, 1).selectExpr(
        "id", "id entries", "-id cosine", "0.5D jaccard"
    )
    actual = dict(FeatureSpace(None, svd, np.ones(2)).project(df, ["id"]).collect())
    assert actual == {
        i: [i, 1_024 if i < 4_096 else 904, -i, 0.5] for i in range(5_000)
    }
