"""Tests for t-SNE: gradients against reference formulas, and neighbourhood preservation."""

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.functions import forces
from shelfmatch.functions.forces import WeightedCentroids, OptimizationPhase
from shelfmatch.functions.matrices import (
    SparseRows,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from shelfmatch.operators import embeddings
from shelfmatch.operators.plane_map import compute_tsne_layout
from shelfmatch.plans import word_vectors
from tests.support import Sample


def test_affinities_match_target_perplexity_or_are_uniform():
    distances = np.sort(np.random.default_rng(0).random((5, 60)))
    affinities = forces.compute_affinities(np.vstack([distances, np.ones(60)]), 30)
    assert np.exp(-(affinities * np.log(affinities)).sum(axis=1)) == pytest.approx(
        [30] * 5 + [60]
    )


def test_tile_gradient_matches_finite_differences_of_kl_divergence():
    rng = np.random.default_rng(1)
    coords, affinities = rng.normal(size=(9, 2)), rng.random((9, 9)) * (1 - np.eye(9))
    affinities = (affinities + affinities.T) / (2 * affinities.sum())

    def kl_loss(points):
        kernel = 1 / (1 + np.square(points[:, None] - points).sum(axis=2))
        return np.log(kernel.sum() - 9) - (affinities * np.log(kernel)).sum()

    edges = SparseRows(np.full(4, 9), np.tile(np.arange(9), 4), affinities[:4].ravel())
    attraction, repulsion, _ = forces.gradient(
        coords[:4], coords[4:], edges, WeightedCentroids(coords[4:], np.ones(5))
    )
    actual = 4 * (
        attraction - repulsion / WeightedCentroids(coords, np.ones(9)).closeness()
    )
    deltas = 1e-5 * np.eye(18).reshape(18, 9, 2)[:8]
    expected = [
        (kl_loss(coords + delta) - kl_loss(coords - delta)) / 2e-5 for delta in deltas
    ]
    assert actual.ravel() == pytest.approx(expected, abs=1e-5)


def test_multi_tile_layout_separates_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(np.tile(3 * np.eye(10), (40, 1)), 0.4)
    vectors[10:200:10] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"id": range(400), "vector": to_vectors(vectors)})
    )
    phases = [OptimizationPhase(1, 10, 4, 0.5), OptimizationPhase(3, 40, 1, 0.8)]
    coords, repartitioned_coords = (
        np.array(
            sorted(
                compute_tsne_layout(
                    df.repartition(num_partitions), 10, 10, phases, 150
                ).collect()
            )
        )[:, 1:]
        for num_partitions in (1, 3)
    )
    nearest = np.square(coords[:, None] - coords).sum(axis=2).argsort()[:, 1:6]
    assert np.mean(nearest % 10 == np.arange(400)[:, None] % 10) > 0.9
    assert (coords == repartitioned_coords).all()


@pytest.mark.parametrize("size", [0, 1, 3])
def test_small_vocabulary_gets_finite_coordinates_and_drops_zero_vectors(spark, size):
    rows = [("zero", [0.0, 0.0]), *[(f"word{i}", [1.0, float(i)]) for i in range(size)]]
    vectors_df = spark.createDataFrame(rows, "word string, vector array<float>")
    projected = embeddings.project_words_tsne(vectors_df, 2).collect()
    assert len(projected) == size and np.isfinite([row[1:] for row in projected]).all()


@pytest.mark.slow
def test_full_vocabulary_projection_preserves_nearest_neighbours(spark, data_root):
    dataset = Sample(data_root / "sf0.001")
    table = dataset.table("word_vectors").sort_by("word")
    vectors = normalize_rows(to_matrix(table["vector"], 256))
    layout = word_vectors.word_vector_map(spark, dataset.path).toArrow().sort_by("word")
    assert (
        layout["word"].to_pylist()
        == table["word"].filter(vectors.any(axis=1)).to_pylist()
    )

    vectors = vectors[vectors.any(axis=1)]
    coords = np.column_stack([layout["x"], layout["y"]])
    nearest = np.argsort(-vectors[::20] @ vectors.T)[:, 1:9]
    sq_dists = np.square(coords[::20, None] - coords).sum(axis=2)
    assert (
        np.mean(np.take_along_axis(sq_dists, nearest, 1) <= np.sort(sq_dists)[:, 30:31])
        > 0.8
    )
