"""Tests for random shuffles, holdouts, folds and the distributed row numbering they rely on."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfmatch.operators import ranking
from shelfmatch.operators.splits import grouped_splits
from shelfmatch.plans import sampling
from tests.support import assert_same_rows, group_rows, collect_rows


def rated_ids(sample):
    return {
        row["id"]
        for row in sample.rows("train_pairs")
        if row["median_relevance"] in (1, 2, 3, 4)
    }


def assert_balanced_id_distribution(subset, rows):
    median_id = np.median([row["id"] for row in rows])
    assert 0.3 < np.mean([row["id"] < median_id for row in subset]) < 0.7


def test_range_partitioned_running_sums_match_window_function(spark, as_if_large):
    as_if_large()
    df = spark.range(3_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 50) END AS key",
    )
    order = [desc(col("id") % 7), "id"]
    actual = ranking.running_sums(df, order, {"sum": col("id")}, ["key"])
    window = Window.partitionBy("key")
    expected = df.select(
        "id", F.sum("id").over(window.orderBy(*order)), F.sum("id").over(window)
    )
    assert_same_rows(actual.select("id", "sum", "sum_total"), collect_rows(expected))


def test_shuffle_is_independent_of_id_order_and_input_order(
    spark, sample, tmp_path, as_if_large
):
    rows = sorted(
        collect_rows(sampling.shuffle_pairs(spark, sample.path)),
        key=lambda row: row["id"],
    )
    row_numbers = [row["row_no"] for row in rows]
    assert sorted(row_numbers) == list(range(1, len(sample.by_id("train_pairs")) + 1))
    assert abs(np.corrcoef(row_numbers, range(len(rows)))[0, 1]) < 5 / math.sqrt(
        len(rows)
    )

    as_if_large()
    assert_same_rows(
        sampling.shuffle_pairs(spark, sample.reversed(tmp_path).path), rows
    )
    reseeded_rows = (
        sampling.shuffle_pairs(spark, sample.path, seed=1).orderBy("id").collect()
    )
    assert [row.row_no for row in reseeded_rows] != row_numbers


def test_stratified_holdout(spark, sample):
    rows = collect_rows(sampling.stratified_holdout(spark, sample.path))
    assert sorted(row["id"] for row in rows) == sorted(rated_ids(sample))
    for stratum in group_rows(rows, "median_relevance").values():
        assert len(group_rows(stratum, "part")["dev"]) == -(-len(stratum) // 10)
    assert_balanced_id_distribution(group_rows(rows, "part")["dev"], rows)


@pytest.mark.parametrize(("size", "held_out"), [(1, 1), (30, 3), (31, 4)])
def test_random_holdout_has_exact_size(spark, tiny, tmp_path, size, held_out):
    def limit_train_pairs(name, table):
        if name != "train_pairs":
            return table
        return table.take(np.unique(table["id"], return_index=True)[1][:size])

    rows = collect_rows(
        sampling.random_holdout(spark, tiny.changed(tmp_path, limit_train_pairs).path)
    )
    assert Counter(row["part"] for row in rows) == Counter(
        dev=held_out, train=size - held_out
    )


def test_stratified_folds(spark, sample):
    rows = collect_rows(sampling.stratified_folds(spark, sample.path))
    assert sorted(row["id"] for row in rows) == sorted(rated_ids(sample))
    for group in group_rows(rows, "median_relevance").values():
        fold_sizes = np.bincount([row["fold"] for row in group])
        assert len(fold_sizes) == 5 and np.ptp(fold_sizes) <= 1
    for group in group_rows(rows, "fold").values():
        assert_balanced_id_distribution(group, rows)


def test_grouped_splits_do_not_leak_ids_between_train_and_dev(spark, sample):
    feed = sample.by_id("judgment_feed", "feed_id")
    valid_ids = sorted(
        key for key, row in feed.items() if row["median_relevance"] in (1, 2, 3, 4)
    )
    dev_ids = []
    splits = collect_rows(sampling.grouped_shuffle_splits(spark, sample.path))
    for rows in group_rows(splits, "split_no").values():
        rows.sort(key=lambda row: row["feed_id"])
        assert [row["feed_id"] for row in rows] == valid_ids
        id_groups = group_rows(rows, "id").values()
        for first_version, *later_versions in id_groups:
            expected_part = {"dev": "unused", "train": "train"}[first_version["part"]]
            assert all(row["part"] == expected_part for row in later_versions)
        for stratum in group_rows(
            [group[0] for group in id_groups], "median_relevance"
        ).values():
            assert len(group_rows(stratum, "part")["dev"]) == -(-len(stratum) // 10)
        dev_ids.append({row["id"] for row in rows if row["part"] == "dev"})
    assert len(dev_ids) == 2 and dev_ids[0] != dev_ids[1]


def test_grouped_splits_are_independent_of_range_partitioning(spark, configure):
    df = spark.range(600).selectExpr(
        "id AS version", "id % 200 AS id", "1 AS median_relevance"
    )
    expected = sorted(grouped_splits(df, "version").collect())
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(grouped_splits(df, "version").collect()) == expected
    assert sum(row.part == "dev" for row in expected) == 2 * 20
