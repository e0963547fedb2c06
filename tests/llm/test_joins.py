"""Tests that the skew-aware join matches a regular join and spreads hot keys across partitions."""

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from shelfmatch.llm.joins import skew_aware_join
from tests.llm.corpora import to_sorted_tuples


def test_distributes_hot_key_without_dropping_or_duplicating_rows(
    spark, as_if_large, configure
):
    as_if_large()
    configure({"spark.sql.shuffle.partitions": 24})
    df = spark.range(9_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 1000), 8) AS word"
    )
    lookup_df = spark.range(900).selectExpr("id AS word", "-id AS n")
    joined_df = skew_aware_join(df, lookup_df, "word", col("id"))
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert to_sorted_tuples(row[:-1] for row in actual) == to_sorted_tuples(
        df.join(lookup_df, "word")
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 5


def test_empty_input_returns_no_rows(spark):
    df = spark.range(0)
    lookup_df = spark.range(3).selectExpr("id", "-id AS n")
    assert skew_aware_join(df, lookup_df, "id", col("id")).collect() == []
