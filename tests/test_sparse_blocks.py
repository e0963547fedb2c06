"""Tests for sparse matrix multiplication with vector tables too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr

from shelfmatch.operators import sparse_blocks, svd
from shelfmatch.operators.lookup import VECTOR_BUDGET_SETTING
from shelfmatch.operators.sparse_blocks import SparseBlocks
from shelfmatch.operators.vector_table import VectorTable
from shelfmatch.sources.workspace import materialize
from tests.test_linear_algebra import create_sparse_df
from tests.test_working_tables import list_checkpoints


@pytest.fixture
def small_blocks(monkeypatch, configure):
    monkeypatch.setattr(sparse_blocks, "BLOCK_ENTRIES", 3_500)
    configure(
        {
            VECTOR_BUDGET_SETTING: 3_000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )


def test_similar_rows_share_a_block_unless_group_is_oversized(spark, small_blocks):
    matrix = np.eye(41)[np.minimum(np.arange(600) // 5, 40)]
    blocked_df = SparseBlocks.measure(
        create_sparse_df(spark, matrix), ["id"]
    ).numbered()
    counts_df = blocked_df.groupBy(expr("entries[0].index")).agg(
        count_distinct("_block")
    )
    block_counts = dict(counts_df.collect())
    assert block_counts.pop(40) == 5
    assert set(block_counts.values()) == {1}


def test_product_matches_dense_result_across_blocks_and_batches(spark, small_blocks):
    rng = np.random.default_rng(1)
    matrix = rng.random((300, 200)) * (rng.random((300, 200)) < 0.02)
    vectors = rng.random((190, 5), np.float32)
    vector_rows = [
        (index, 200 - index, vector) for index, vector in enumerate(vectors.tolist())
    ]
    vector_rows = spark.createDataFrame(
        vector_rows, "index long, usage long, vector array<float>"
    )
    table = VectorTable(vector_rows.coalesce(1).checkpoint(), 5, "usage")
    assert not table.is_broadcast
    operands = (
        table.supply(create_sparse_df(spark, matrix), ["id"]).toArrow().sort_by("id")
    )
    product = table.multiplier()(operands["entries"].combine_chunks())
    assert product == pytest.approx(matrix[:, :190] @ vectors, abs=1e-12)


def test_blocked_svd_matches_unblocked_and_keeps_only_basis_checkpoint(
    spark, request, monkeypatch
):
    monkeypatch.setattr(svd, "SKETCH_WIDTH", 64)
    rng = np.random.default_rng(2)
    sparse_df = create_sparse_df(
        spark, rng.random((200, 300)) * (rng.random((200, 300)) < 0.02)
    )
    unblocked_svd = svd.TruncatedSvd.fit(sparse_df, ["id"], 6, svd.FEATURE_ACCURACY)
    request.getfixturevalue("small_blocks")
    monkeypatch.setattr(svd, "_CHUNK_ROWS", 50)
    checkpoints_before = list_checkpoints(spark)
    blocked_svd = svd.TruncatedSvd.fit(sparse_df, ["id"], 6, svd.FEATURE_ACCURACY)
    assert blocked_svd.singular_values == pytest.approx(
        unblocked_svd.singular_values, rel=1e-5
    )
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert blocked_svd.directions().count() == unblocked_svd.directions().count()


def test_materialized_input_is_not_checkpointed_again(spark, small_blocks):
    vectors_df = spark.range(200).selectExpr(
        "id AS index", "id AS usage", "array(float(id)) AS vector"
    )
    table = VectorTable(vectors_df, 1, "usage")
    sparse_df = materialize(create_sparse_df(spark, np.eye(200)))
    checkpoints_before = list_checkpoints(spark)
    operands = table.supply(sparse_df, ["id"]).toArrow().sort_by("id")
    product = table.multiplier()(operands["entries"].combine_chunks())
    assert product.ravel().tolist() == list(range(200))
    # The only new checkpoint is the list of oversized row groups.
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
