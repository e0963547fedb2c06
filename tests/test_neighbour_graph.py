"""Tests for the LSH join and neighbour graph: recall against brute force, and comparison cost."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.matrices import to_matrix, to_vectors, normalize_rows
from shelfmatch.functions.meetings import NeighbourListSpec, PointSet, merge_finds
from shelfmatch.operators import lsh, neighbour_graph
from shelfmatch.operators.lsh import LshSettings, HashTable
from shelfmatch.operators.neighbour_graph import NeighbourGraph
from shelfmatch.plans import word_vectors
from tests.support import Sample

VECTOR_DIM = 16
NEAREST = NeighbourListSpec("nearest", 6)
FEW_SMALL_BUCKETS = LshSettings(tables=2, bucket_rows=32)


def clustered(num_points):
    rng = np.random.default_rng(num_points)
    centres = rng.normal(size=(num_points // 200, VECTOR_DIM))
    vectors = rng.normal(centres[rng.integers(len(centres), size=num_points)], 0.6)
    labels = rng.choice(3, num_points, p=[0.05, 0.25, 0.7])
    return PointSet(np.arange(num_points), labels, vectors.astype(np.float32))


def stored(spark, points):
    columns = {
        "id": points.ids,
        "label": points.labels,
        "vector": to_vectors(points.vectors),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3).checkpoint()


def measure_exact_recall(graph, points, spec):
    """Return recall against brute-force search on a sample of points.

    Also assert that each sampled neighbour list is full, sorted and has correct distances.
    """
    hits = []
    for row in graph.rows.where(f"id % {len(points.ids) // 400} = 0").collect():
        distances = np.linalg.norm(
            points.vectors.astype(float) - points.vectors[row.id], axis=1
        )
        label_mismatch = spec.same_label & (points.labels != points.labels[row.id])
        distances[label_mismatch | (points.ids == row.id)] = np.inf
        actual_distances, ids, labels = zip(*row[spec.name])
        assert len(set(ids)) == spec.count and labels == tuple(points.labels[[*ids]])
        assert (
            sorted(actual_distances)
            == [*actual_distances]
            == pytest.approx(distances[[*ids]])
        )
        hits.extend(
            np.array(actual_distances) <= np.sort(distances)[spec.count - 1] + 1e-9
        )
    return np.mean(hits)


def test_oversized_buckets_are_split_preserving_locality(spark):
    points = clustered(3_000)
    points.vectors[::3] = points.vectors[0]
    sample = PointSet(*(column[::10] for column in points))
    tables = [
        HashTable.draw(seed, False, sample, sample, range_sample=32)
        for seed in range(2)
    ]
    rows = lsh.buckets(
        stored(spark, points), VECTOR_DIM, tables, 100, struct("id")
    ).collect()
    buckets = [[member.id for member in row.members] for row in rows]
    assert sorted(sum(buckets, [])) == sorted(2 * [*range(3_000)])
    assert all(50 <= len(bucket) <= 100 for bucket in buckets)
    variances = [points.vectors[bucket].var(axis=0).sum() for bucket in buckets]
    assert np.mean(variances) < 0.6 * points.vectors.var(axis=0).sum()


@pytest.mark.parametrize("batch_rows", [1, 7, 1_000])
def test_candidate_merge_is_independent_of_batch_boundaries(batch_rows):
    def make_entries(ids):
        return [{"distance": float(i % 3), "id": i, "label": i % 2} for i in ids]

    rng, records = np.random.default_rng(0), []
    for point_id in sorted(rng.integers(-20, 20, size=150).tolist()):
        ids = rng.integers(-9, 9, size=rng.integers(6) * (point_id % 5 > 0)).tolist()
        records.append(
            {"id": point_id, "compared": len(ids), "nearest": make_entries(ids)}
        )
    batches = pa.Table.from_pylist(records).to_batches(batch_rows)
    merged = pa.Table.from_batches(merge_finds(batches, [NEAREST])).to_pylist()
    assert [row["id"] for row in merged] == sorted({rec["id"] for rec in records})
    for row in merged:
        candidates = [
            x["id"] for rec in records if rec["id"] == row["id"] for x in rec["nearest"]
        ]
        expected_ids = sorted(set(candidates), key=lambda i: (i % 3, i))[
            : NEAREST.count
        ]
        assert (row["compared"], row["nearest"]) == (
            len(candidates),
            make_entries(expected_ids),
        )


def test_nn_descent_improves_low_initial_recall_for_both_lists(spark):
    points = clustered(3_000)
    specs = [NEAREST, NeighbourListSpec("alike", 4, same_label=True)]
    graph = NeighbourGraph.build(
        stored(spark, points), VECTOR_DIM, specs, hashing=FEW_SMALL_BUCKETS
    )
    assert graph.recalls[0] < 0.6 and graph.recalls[-1] >= 0.95
    assert graph.rows.count() == 3_000
    assert all(measure_exact_recall(graph, points, spec) > 0.93 for spec in specs)


def test_excluded_label_gets_empty_list_and_other_labels_keep_recall(spark):
    points = clustered(3_000)
    spec = NeighbourListSpec("alike", 4, same_label=True, spared=(2,))
    graph = NeighbourGraph.build(stored(spark, points), VECTOR_DIM, [NEAREST, spec])
    subgraph = replace(graph, rows=graph.rows.where("size(alike) > 0"))
    assert {row.id for row in subgraph.rows.collect()} == set(
        points.ids[points.labels != 2]
    )
    assert (
        measure_exact_recall(graph, points, NEAREST) > 0.93
        and measure_exact_recall(subgraph, points, spec) > 0.93
    )


def test_comparisons_per_point_stay_nearly_constant_at_10x_scale(spark):
    costs = []
    for size in (4_000, 40_000):
        points = clustered(size)
        graph = NeighbourGraph.build(stored(spark, points), VECTOR_DIM, [NEAREST])
        assert measure_exact_recall(graph, points, NEAREST) > 0.93
        costs.append(graph.comparisons() / size)
    assert costs[1] < 1.6 * costs[0] and costs[1] < 0.1 * 40_000


def test_stalled_rounds_add_hash_tables_and_low_recall_warns(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "_LINKS", 1)
    monkeypatch.setattr(neighbour_graph, "MAX_ROUNDS", 3)
    df = stored(spark, clustered(2_000))
    with pytest.warns(ConvergenceWarning, match="recall"):
        graph = NeighbourGraph.build(
            df, VECTOR_DIM, [NEAREST], hashing=FEW_SMALL_BUCKETS
        )
    initial_recall, stalled_recall, rehashed_recall = graph.recalls
    assert (
        stalled_recall < initial_recall + 0.1 and rehashed_recall > stalled_recall + 0.1
    )


def test_handles_empty_and_single_point_inputs(spark):
    for size in (0, 1):
        df = stored(spark, PointSet(*(column[:size] for column in clustered(200))))
        assert (
            NeighbourGraph.build(df, VECTOR_DIM, [NEAREST]).rows.collect()
            == [(0, [])] * size
        )


def test_approx_nearest_words_recall_on_full_vocabulary(spark, data_root):
    dataset = Sample(data_root / "sf0.001")
    table = dataset.table("word_vectors")
    indices = {word: index for index, word in enumerate(table["word"].to_pylist())}
    unit_vectors = normalize_rows(to_matrix(table["vector"], 256))
    hits = []
    neighbours = word_vectors.approx_nearest_words(spark, dataset.path).collect()
    assert len(neighbours) == 8 * unit_vectors.any(axis=1).sum()
    cosines = unit_vectors[::20] @ unit_vectors.T
    top_k_thresholds = np.sort(cosines)[:, -9]
    for row in (row for row in neighbours if indices[row.word] % 20 == 0):
        assert row.cosine == pytest.approx(
            cosines[indices[row.word] // 20, indices[row.neighbour]]
        )
        hits.append(row.cosine >= top_k_thresholds[indices[row.word] // 20] - 1e-6)
    assert np.mean(hits) > 0.94
