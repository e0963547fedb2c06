"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfmatch.llm import queries
from shelfmatch.llm.components import find_component_roots
from shelfmatch.llm.pivot_search import build_cell_masks, spanning_links
from shelfmatch.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    load_sample_rows,
    table,
    with_edge_case_rows,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def components(fingerprints, radius=4):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = components(fingerprints)
    return [
        (row[0], value, rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    ]


@pytest.fixture(scope="module")
def rows():
    text = generate_text(1, 700)
    edited = [text.replace(word, "other", 1) for word in text.split()[::60]]
    return with_edge_case_rows(
        [text, text.upper(), *edited, generate_text(2, 30), "a b c d e " * 12_000]
    )


def test_fingerprints_and_groups_on_edge_case_rows(spark, rows):
    actual = group_near_duplicates(table(spark, rows)).collect()
    expected = expected_groups(rows)
    assert to_sorted_tuples(
        (doc_id, value % 2**64, root) for doc_id, value, root in actual
    ) == to_sorted_tuples(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_keeps_one_row_per_group(spark, rows):
    docs_df = table(spark, rows)
    groups = expected_groups(rows)
    roots = set(components([value for _, value, _ in groups]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        groups[root][:1] for root in roots
    )


@pytest.mark.parametrize(("radius", "slice_rows"), [(4, 2_048), (4, 20), (7, 50)])
def test_pivot_search_and_tiling_preserve_connected_components(
    spark, as_if_large, radius, slice_rows
):
    as_if_large(budget=200)
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**64, 30, np.uint64)[
        np.maximum(rng.integers(-20, 30, 900), 0)
    ]
    flips = (
        np.packbits(rng.random((900, 64)) < radius / 90, axis=1).view(np.uint64).ravel()
    )
    fingerprints = rng.permutation(np.unique(centres ^ flips))
    points_df = spark.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), ["id", "fingerprint"]
    )
    roots_df = find_component_roots(
        spanning_links(points_df, radius, slice_rows=slice_rows)
    )
    assert to_sorted_tuples(roots_df.select("node.id", "root.id")) == to_sorted_tuples(
        pair
        for pair in enumerate(components(fingerprints, radius))
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("points", [10, 10**9, 10**11])
def test_cell_masks_guarantee_collision_within_hamming_radius(points):
    flips = (1 << np.array(list(combinations(range(64), 3)), np.uint64)).sum(axis=1)
    masks = np.array(build_cell_masks(3, points), np.uint64)
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(100, 400)], (7, 7)]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert to_sorted_tuples(
        find_component_roots(spark.createDataFrame(edges))
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_report_on_sample_data(spark, data_root):
    expected = expected_groups(load_sample_rows(data_root / "sf0.001"))
    assert to_sorted_tuples(
        queries.near_copy_groups(spark, str(data_root / "sf0.001"))
    ) == to_sorted_tuples(
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    )
