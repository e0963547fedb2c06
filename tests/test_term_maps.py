"""Tests for the partitioning used to compute term weights on large inputs."""

from shelfmatch.operators.similarity import term_maps
from shelfmatch.operators.tfidf import Vocabulary
from shelfmatch.sources import workspace
from shelfmatch.sources.stop_words import StopWords


def test_partition_count_scales_with_input_without_changing_weights(spark, monkeypatch):
    df = spark.range(90).selectExpr(
        "id", "'lamp' AS query", "'lamp ' || id % 5 product_title"
    )
    vocabulary = Vocabulary.fit(df, StopWords(frozenset(), None))
    expected = sorted(term_maps(vocabulary, df, ["id"]).collect())
    monkeypatch.setattr(workspace, "_MAX_SPREAD_ROWS", 10)
    weighted_df = term_maps(vocabulary, df, ["id"])
    assert weighted_df.rdd.getNumPartitions() == 9
    assert sorted(weighted_df.collect()) == expected
