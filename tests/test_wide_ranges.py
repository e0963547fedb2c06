"""Tests for the neighbour graph on large tables, where each bucket spans a whole range."""

from dataclasses import replace

import pytest

from shelfmatch.functions.meetings import NeighbourListSpec
from shelfmatch.operators import neighbour_graph
from shelfmatch.operators.lsh import LshSettings, HashTable
from shelfmatch.operators.neighbour_graph import NeighbourGraph
from tests.test_neighbour_graph import (
    NEAREST,
    VECTOR_DIM,
    clustered,
    stored,
    measure_exact_recall,
)


@pytest.fixture(autouse=True)
def large_from_a_thousand_points(monkeypatch):
    monkeypatch.setattr(
        neighbour_graph, "_LARGE_TABLE_VALUES", 1_000 * VECTOR_DIM, raising=False
    )
    monkeypatch.setattr(
        neighbour_graph, "_RANGE_VALUES", 1_000 * VECTOR_DIM, raising=False
    )


def test_whole_range_buckets_reach_target_recall_in_one_round(spark):
    points = clustered(6_000)
    same_label_spec = NeighbourListSpec("alike", 4, same_label=True, spared=(2,))
    points_df = stored(spark, points)
    lsh_settings = LshSettings(bucket_rows=32)
    graph = NeighbourGraph.build(
        points_df, VECTOR_DIM, [NEAREST, same_label_spec], hashing=lsh_settings
    )
    assert len(graph.recalls) == 1 and graph.rows.count() == 6_000
    filtered_graph = replace(graph, rows=graph.rows.where("size(alike) > 0"))
    assert {row.id for row in filtered_graph.rows.collect()} == set(
        points.ids[points.labels != 2]
    )
    assert (
        measure_exact_recall(graph, points, NEAREST) > 0.95
        and measure_exact_recall(filtered_graph, points, same_label_spec) > 0.95
    )


def test_pivots_are_not_sampled_from_recall_probes(spark, monkeypatch):
    pool_is_sample, original_draw = [], HashTable.draw

    def spy(seed, by_label, pool, sample, range_sample):
        pool_is_sample.append(pool is sample)
        return original_draw(seed, by_label, pool, sample, range_sample)

    monkeypatch.setattr(HashTable, "draw", spy)
    NeighbourGraph.build(
        stored(spark, clustered(3_000)), VECTOR_DIM, [NEAREST], recall=0.1
    )
    assert pool_is_sample == 6 * [True]
