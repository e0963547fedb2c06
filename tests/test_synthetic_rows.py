"""Tests for generating synthetic rows when the feature table is too large to broadcast."""

from shelfmatch.operators.lookup import VECTOR_BUDGET_SETTING, LookupTable
from shelfmatch.operators.oversampling import Oversampler
from tests.test_working_tables import list_checkpoints


def test_features_over_broadcast_budget_use_shuffle_join(spark, configure, monkeypatch):
    columns = [
        "id",
        "if(id < 10, 1, 4) AS median_relevance",
        "array(sqrt(id)) AS features",
    ]
    sampler = Oversampler.everywhere(spark.range(0, 40, 1, 2).selectExpr(*columns), 1)
    expected = sorted(sampler.draw().collect())
    lookups = {}
    original_measure = LookupTable.measure

    def spy(entries, key, *args, **kwargs):
        lookups[key] = original_measure(entries, key, *args, **kwargs)
        return lookups[key]

    monkeypatch.setattr(LookupTable, "measure", spy)
    configure({VECTOR_BUDGET_SETTING: 500})
    assert sorted(sampler.draw().collect()) == expected
    assert len(expected) == 20
    assert lookups["id"].tail is not None


def test_shuffle_join_adds_no_partitions_and_leaks_no_checkpoints(spark, as_if_large):
    columns = [
        "id",
        "if(id < 10, 1, 4) AS median_relevance",
        "array(sqrt(id)) AS features",
    ]
    sampler = Oversampler.everywhere(spark.range(0, 40, 1, 2).selectExpr(*columns), 1)
    expected = sorted(sampler.balanced().collect())
    as_if_large(500)
    checkpoints_before = list_checkpoints(spark)
    balanced_df = sampler.balanced()
    assert sorted(balanced_df.collect()) == expected
    assert balanced_df.rdd.getNumPartitions() == 4
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
