"""Check that every job with a SQL definition exactly matches the result of that SQL in DuckDB."""

import pytest

from shelfmatch.definitions import sql_definitions
from tests.support import assert_matches_reference_sql, submit_jobs


@pytest.fixture(scope="module")
def comparisons(spark, sample):
    return submit_jobs(
        lambda name: assert_matches_reference_sql(spark, sample, name),
        sql_definitions(),
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_pairs_for_augmentation",
        "encode_word_indexes",
        "precision_recall_curves",
        "query_rating_groups",
        "ranking_quality_per_query",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, tiny, as_if_large, name):
    as_if_large(budget=1_000)
    assert_matches_reference_sql(spark, tiny, name)


@pytest.mark.parametrize(
    "name",
    [
        "profile_train_pairs",
        "rating_histogram",
        "word_index",
        "roc_curves",
        "merge_judgments",
    ],
)
def test_empty_tables(spark, tiny, tmp_path, name):
    assert_matches_reference_sql(
        spark, tiny.changed(tmp_path, lambda _, table: table[:0]), name
    )
