"""Exact nearest-neighbour search on near-duplicate points that float32 cannot distinguish."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfmatch.functions import distances
from shelfmatch.functions.matrices import to_vectors


def test_near_duplicate_search_is_exact_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(distances, "_TILE_SCORES", 1 << 14)
    monkeypatch.setattr(distances, "_HELD_CANDIDATES", 1 << 14, raising=False)
    vectors = 100 + np.random.default_rng(0).normal(size=(1_000, 2)) / 1_000
    vectors[0] = 0
    ids = np.arange(len(vectors))
    zeros = np.zeros(len(vectors), np.int64)
    points = pa.table(
        {"cell": zeros, "id": ids, "label": zeros, "vector": to_vectors(vectors)}
    )
    queries = pa.array(ids), to_vectors(vectors), to_vectors(zeros[:, None])

    tracemalloc.start()
    neighbours = distances.CellBlock(points, 2).search(*queries, 4, skip_own_id=True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    pairwise_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    expected_ids = np.argsort(pairwise_distances, axis=1, kind="stable")[:, 1:5]
    assert neighbours.flatten().field("id").to_pylist() == expected_ids.ravel().tolist()
    assert peak_bytes < 10 << 20
