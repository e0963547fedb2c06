"""Vectors over the size budget are not fully collected to the driver, and give the same results."""

import numpy as np
import pytest

from shelfmatch.functions.meetings import NeighbourListSpec
from shelfmatch.operators import neighbour_graph
from shelfmatch.operators.lookup import VECTOR_BUDGET_SETTING
from shelfmatch.operators.lsh import LshSettings
from shelfmatch.operators.neighbour_graph import NeighbourGraph

VECTORS = np.random.default_rng(5).normal(size=(2_000, 4))


@pytest.fixture(scope="module")
def points(spark):
    rows = [(index, index % 2, vector) for index, vector in enumerate(VECTORS.tolist())]
    schema = "id long, label long, vector array<double>"
    return spark.createDataFrame(rows, schema).coalesce(2).checkpoint()


@pytest.fixture
def collected(points, monkeypatch):
    """Record how many vectors each toArrow call collects to the driver."""
    vector_counts = []
    original_to_arrow = type(points).toArrow

    def spy(df):
        table = original_to_arrow(df)
        vector_counts.append(len(table) * ("vector" in df.columns))
        return table

    monkeypatch.setattr(type(points), "toArrow", spy)
    return vector_counts


def test_partitioned_graph_matches_broadcast_graph(
    points, collected, configure, monkeypatch
):
    def build_graph():
        specs = [NeighbourListSpec("around", 10), NeighbourListSpec("alike", 4, True)]
        return NeighbourGraph.build(points, 4, specs, hashing=LshSettings(2, 32))

    broadcast_graph = build_graph()
    collected.clear()
    configure({VECTOR_BUDGET_SETTING: 10_000})
    monkeypatch.setattr(neighbour_graph, "_DISTRICT_VALUES", 2_000)
    partitioned_graph = build_graph()
    assert len(partitioned_graph.recalls) > 1
    assert max(collected) < len(VECTORS) / 2
    assert sorted(partitioned_graph.rows.collect()) == sorted(
        broadcast_graph.rows.collect()
    )
    assert partitioned_graph.comparisons() == broadcast_graph.comparisons()


def test_large_input_joins_hash_tables_in_batches(points, configure, monkeypatch):
    batch_sizes = []
    original_buckets = neighbour_graph.lsh.buckets

    def spy(nodes, width, tables, *args):
        batch_sizes.append(len(tables))
        return original_buckets(nodes, width, tables, *args)

    def build_graph():
        specs = [NeighbourListSpec("around", 10), NeighbourListSpec("alike", 4, True)]
        return NeighbourGraph.build(points, 4, specs, 0.5, LshSettings(5, 32))

    unbatched_graph = build_graph()
    configure({VECTOR_BUDGET_SETTING: 10_000})
    monkeypatch.setattr(
        neighbour_graph, "_SHUFFLED_VALUES", VECTORS.size, raising=False
    )
    monkeypatch.setattr(neighbour_graph.lsh, "buckets", spy)
    batched_graph = build_graph()
    assert batch_sizes == [2, 2, 1]
    assert sorted(batched_graph.rows.collect()) == sorted(
        unbatched_graph.rows.collect()
    )
