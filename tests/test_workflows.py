"""Integration tests for multi-stage jobs: file outputs, saved pipelines, ranking and retraining."""

import numpy as np
import pytest

from shelfmatch.plans import cleaning
from tests import brute_force
from tests.support import assert_same_rows, group_rows

pytestmark = pytest.mark.slow

TEXT_KEY_COLUMNS = ("query", "product_title")


def cleaned(pairs, clean_text):
    return [
        pair | {column: clean_text(pair[column]) for column in TEXT_KEY_COLUMNS}
        for pair in pairs
    ]


def deduplicate_rated_pairs(pairs):
    rated_pairs = [pair for pair in pairs if pair["median_relevance"] in (1, 2, 3, 4)]
    return [
        min(group, key=lambda pair: pair["id"])
        for group in group_rows(rated_pairs, *TEXT_KEY_COLUMNS).values()
    ]


def test_clean_csv_reads_latest_cleaned_files(spark, tiny, tmp_path):
    cleaner = brute_force.Cleaner(tiny)
    for _ in range(2):
        cleaning.clean_pairs_for_augmentation(spark, tiny.path, str(tmp_path))
    result_df = cleaning.clean_csv(
        spark,
        tiny.path,
        f"{tmp_path}/for_augmentation",
        mode=cleaning.CleaningMode.STEM_FIRST,
    )
    assert_same_rows(
        result_df.select("id", "product_title_preprocessed"),
        [
            (
                pair["id"],
                cleaner.stem_first(cleaner.for_augmentation(pair["product_title"])),
            )
            for pair in tiny.rows("train_pairs")
        ],
    )
