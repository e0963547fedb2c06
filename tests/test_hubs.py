"""Test the large-corpus word vector path, which shuffles hub weights instead of dense vectors."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.functions.matrices import SparseRows, to_blobs
from shelfmatch.operators import embeddings, svd
from shelfmatch.operators.hubs import HubVectors
from tests.test_linear_algebra import create_sparse_df


def make_matrix_with_hubs():
    rng = np.random.default_rng(3)
    density = np.where(np.arange(200) < 20, 0.2, 0.005)[:, None]
    return rng.random((200, 300)) * (rng.random((200, 300)) < density)


def test_hub_only_columns_are_serialized_as_weights(spark):
    matrix = make_matrix_with_hubs()
    left = np.random.default_rng(4).random((200, 64), np.float32)
    operands_df = create_sparse_df(spark, matrix).selectExpr(
        "struct(entries, id AS row) AS entries"
    )
    hubs = HubVectors(
        operands_df, lambda batch: left[batch.field("row").to_numpy()], 64, 1 << 20
    )
    is_nonzero = matrix.T > 0
    columns = SparseRows(
        is_nonzero.sum(axis=1), np.nonzero(is_nonzero)[1], matrix.T[is_nonzero]
    )
    is_packed, packed = hubs.pack(columns, np.arange(200))
    assert is_packed.tolist() == (~is_nonzero[:, 20:].any(axis=1)).tolist()
    sums = matrix.T @ left
    assert packed.nbytes < to_blobs(sums[is_packed]).nbytes / 5
    unpacked = hubs.unpack(pa.concat_arrays([to_blobs(sums[~is_packed]), packed]))
    assert unpacked == pytest.approx(
        np.vstack([sums[~is_packed], sums[is_packed]]), rel=1e-5
    )


def test_hub_svd_matches_standard_svd_above_broadcast_threshold(spark):
    df = create_sparse_df(spark, make_matrix_with_hubs()).withColumnRenamed("id", "row")

    def project(model, operands_df):
        return model.projector()(
            operands_df.toArrow().sort_by("row")["entries"].combine_chunks()
        )

    standard_svd = svd.TruncatedSvd.fit(df, ["row"], 6, svd.FEATURE_ACCURACY)
    hub_svd, operands_df = svd.TruncatedSvd.fit_around_hubs(
        df, 6, svd.FEATURE_ACCURACY, 1_500
    )
    assert not hub_svd.basis.is_broadcast
    expected = project(standard_svd, standard_svd.basis.supply(df, ["row"]))
    assert project(hub_svd, operands_df) == pytest.approx(expected, abs=1e-4)


def test_large_and_small_corpus_paths_produce_same_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    texts = [
        [f"w{word_id}" for word_id in rng.zipf(1.5, size=12) % 90] for _ in range(200)
    ]
    corpus_df = spark.createDataFrame(
        enumerate(texts + 5 * [["alone"]]), ["id", "tokens"]
    )
    expected = dict(
        embeddings.learn_word_vectors(corpus_df, 8, row_contexts=24).collect()
    )
    monkeypatch.setattr(embeddings, "_HUBS_FROM_CELLS", 0)
    actual = embeddings.learn_word_vectors(corpus_df, 8, row_contexts=24).collect()
    assert sorted(row.word for row in actual) == sorted(expected)
    assert all(
        row.vector == pytest.approx(expected[row.word], abs=1e-4) for row in actual
    )
