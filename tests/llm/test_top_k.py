"""Tests for top-k search against brute-force inner products."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shelfmatch.llm import impact_index, queries
from shelfmatch.llm.impact_index import ImpactShard, Outline, hit_ranks, unpack
from shelfmatch.llm.integer_vectors import quantize
from shelfmatch.llm.top_k import ImpactIndex, top_inner_products
from tests.llm.corpora import to_sorted_tuples


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return to_sorted_tuples(rows)


def hits_to_rows(hits):
    columns = (
        hits["query_no"],
        hit_ranks(hits),
        hits["vec_id"],
        hits["score"],
        hits["beyond"],
    )
    return to_sorted_tuples(list(zip(*(column.tolist() for column in columns))))


def clamp_scores_to_long(rows):
    long_min, long_max = -(2**63), 2**63 - 1
    return to_sorted_tuples(
        [
            (
                *row,
                min(max(score, long_min), long_max),
                (score > long_max) - (score < long_min),
            )
            for *row, score in rows
        ]
    )


def create_vector_df(spark, rows):
    raw_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    extra_columns = {name: lit("extra") for name in ("rank", "score", "shard", "cell")}
    return raw_df.withColumns(
        {"vector": quantize(col("embedding"), 256), **extra_columns}
    )


@pytest.mark.parametrize("largest", [1, 40, 300, 10**8, 10**15])
def test_shard_search_is_exact_regardless_of_quantization_error(largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (700, 9))
    matrix[::3], matrix[5] = matrix[0], 0
    shard = ImpactShard.build(np.arange(700)[::-1], matrix[::-1])
    expected = brute_force(dict(enumerate(matrix.tolist())), range(40), 5)
    hits = shard.search(matrix[:40].astype(float), 5, np.arange(40))
    assert hits_to_rows(hits) == clamp_scores_to_long(expected)
    scores = shard.rescore(matrix.astype(float), hits["query_no"], hits["vec_id"])
    assert scores.tolist() == [score for *_, score in sorted(expected)]


@pytest.mark.parametrize("working_values", [1, 5_000, 1 << 20])
def test_heterogeneous_queries_return_same_hits_for_any_batch_size(
    monkeypatch, working_values
):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-99, 100, (500, 12)) * 10 ** rng.integers(0, 7, (500, 1))
    matrix *= rng.random((500, 12)) < rng.random((500, 1))
    monkeypatch.setattr(impact_index, "_WORKING_VALUES", working_values)
    shard = ImpactShard.build(np.arange(500), matrix)
    query_vectors = matrix[:60].astype(float)
    hits = shard.search(query_vectors, 5, np.arange(60))
    assert hits_to_rows(hits) == clamp_scores_to_long(
        brute_force(dict(enumerate(matrix.tolist())), range(60), 5)
    )
    lower_bounds = np.nextafter(hits["score"][4::5], -np.inf)
    assert hits_to_rows(
        shard.search(query_vectors, 5, np.arange(60), lower_bounds)
    ) == hits_to_rows(hits)


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(np.int64)
    shard = ImpactShard.build(np.arange(4_000), matrix)
    candidate_counts = shard.possible_members(matrix[:20], 5, np.arange(20)).sum(axis=1)
    assert 5 <= candidate_counts.min() and candidate_counts.max() <= 250


def test_many_shards_and_blocks_with_ties_and_edge_case_vectors(spark):
    matrix = np.random.default_rng(1).integers(-900, 900, (240, 6)) / 1024
    matrix[::3] = matrix[0]
    valid_rows = [
        *enumerate(matrix.tolist()),
        (-10, [0.5, -0.25]),
        (250, []),
        (260, [2.0] * 7),
    ]
    invalid_rows = zip(range(270, 320, 10), [None, [1.0, None], [math.nan], [math.inf]])
    vectors_df = create_vector_df(
        spark, [*valid_rows, valid_rows[10], *invalid_rows, (None, [9.0])]
    )
    result_df = top_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        5,
        shard_values=600,
        block_queries=15,
    )
    quantized = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid_rows
    }
    assert to_sorted_tuples(result_df) == brute_force(
        quantized, [key for key in quantized if key % 10 == 0], 5
    )


def test_handles_fewer_than_k_candidates_and_empty_table(spark):
    pair_df = create_vector_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = create_vector_df(spark, [])
    assert to_sorted_tuples(top_inner_products(pair_df, pair_df, 5)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert top_inner_products(pair_df, pair_df, 5, skip_own=False).count() == 4
    assert top_inner_products(empty_df, empty_df, 5).collect() == []


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = [
        (1, [1e7, 1.0]),
        (2, [1e7, -3.0]),
        (3, [2.0, 1.0]),
        (4, [0.0, 5.0]),
        (5, [-1e30, 0.0]),
    ]
    vectors_df = create_vector_df(spark, rows)
    quantized = {key: [math.floor(256 * x) for x in vector] for key, vector in rows}
    index = ImpactIndex.build(vectors_df, shard_values=4)
    queries_df = vectors_df.where("vec_id < 5")
    assert to_sorted_tuples(index.search(queries_df, 3)) == brute_force(
        quantized, [1, 2, 3, 4], 3
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        index.search(queries_df, 4).collect()


def test_upper_bounds_hold_and_prune_most_shards_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = np.floor(rng.normal(99 * np.eye(8)[rng.integers(8, size=2_000)], 9))
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id long, vector array<double>"
    )
    shards = ImpactIndex.build(vectors_df, shard_values=400).shards.collect()
    kth_scores = np.sort(matrix[:50] @ matrix.T)[:, -5]
    visited = []
    for row in shards:
        upper_bounds = Outline(*unpack(row["outline"])).ceilings(matrix[:50])
        assert (
            ImpactShard(*unpack(row["index"])).vectors @ matrix[:50].T <= upper_bounds
        ).all()
        visited.append(upper_bounds >= kth_scores)
    assert len(shards) == 40 and np.mean(visited) < 0.4


def test_report_on_sample_data(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.001" / "embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in embeddings
    }
    report_df = queries.nearest_embeddings(spark, str(data_root / "sf0.001"))
    assert to_sorted_tuples(report_df) == brute_force(
        vectors, [key for key in vectors if key % 50 == 0], 5
    )
