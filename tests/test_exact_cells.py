"""Test exact nearest-neighbour search on a dataset too large to broadcast."""

import numpy as np

from shelfmatch.operators.cell_join import CellJoin
from shelfmatch.operators.lookup import VECTOR_BUDGET_SETTING
from shelfmatch.operators.neighbours import Layout, nearest_neighbours


def test_broadcasts_only_centroids_and_handles_duplicate_vectors(
    spark, configure, monkeypatch
):
    vectors = np.random.default_rng(6).normal(size=(900, 3))
    vectors[700:] = vectors[0]
    rows = [(i, i % 2, vector) for i, vector in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "id long, side int, features array<double>")
    broadcast_counts = []
    original_join = CellJoin.with_members_broadcast

    def spy(join, queries, members):
        broadcast_counts.append(members.count())
        return original_join(join, queries, members)

    monkeypatch.setattr(CellJoin, "with_members_broadcast", spy)
    configure({VECTOR_BUDGET_SETTING: 5_000})
    layout = Layout(cell_rows=8, task_rows=128)
    actual_df = nearest_neighbours(
        df.coalesce(2).checkpoint(), 3, 3, within="side", layout=layout
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    groups = np.arange(900) % 2
    distances[(groups[:, None] != groups) | np.eye(900, dtype=bool)] = np.inf
    expected = np.argsort(distances, axis=1, kind="stable")[:, :3]
    assert dict(actual_df.select("id", "neighbours.id").collect()) == dict(
        enumerate(expected.tolist())
    )
    assert max(broadcast_counts) < 32
