"""Profiling reports on the size, cardinality and class balance of the query-product pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    size,
    when,
)

from shelfmatch.functions import text
from shelfmatch.functions.ratings import LABEL, RATINGS, is_rating
from shelfmatch.operators import profiling
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import number_rows
from shelfmatch.sources.schemas import TEXT_COLUMNS
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import materialize

TOP_TITLES = 385


def profile_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training pairs in one row: row count, distinct counts and title overlap."""
    pairs = Tables(spark, data_dir).read("train_pairs")
    stats = [
        pairs.selectExpr("count(*) AS n_rows", "count(DISTINCT id) AS n_ids"),
        profiling.value_counts(pairs, "query", "product_title").selectExpr(
            "count(*) AS n_queries", "avg(n_partners) AS mean_titles_per_query"
        ),
        profiling.value_counts(pairs, "product_title", "query").selectExpr(
            "count(*) AS n_titles",
            "count_if(n_rows >= 2) AS n_repeated_titles",
            "count_if(n_partners >= 2) AS n_multi_query_titles",
        ),
    ]
    combined = stats[0].unionByName(stats[1], True).unionByName(stats[2], True)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns]).select(
        "n_rows",
        "n_ids",
        "n_queries",
        "n_titles",
        "mean_titles_per_query",
        "n_repeated_titles",
        "n_multi_query_titles",
    )


def query_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank queries by row count and count the distinct product titles for each."""
    pairs = Tables(spark, data_dir).read("train_pairs")
    counts = profiling.value_counts(pairs, "query", "product_title")
    return number_rows(counts, [desc("n_rows"), "query"]).selectExpr(
        "query", "n_rows", "n_partners AS n_titles", "row_no AS frequency_rank"
    )


def top_titles(
    spark: SparkSession, data_dir: str, limit: int = TOP_TITLES
) -> DataFrame:
    """List the most frequent product titles in the training pairs."""
    pairs = (
        Tables(spark, data_dir).read("train_pairs").where("product_title IS NOT NULL")
    )
    counts = pairs.groupBy("product_title").agg(count("*").alias("n_rows"))
    top_counts = profiling.most_frequent(counts, "product_title", limit)
    rank = row_number().over(Window.orderBy(desc("n_rows"), "product_title"))
    return top_counts.withColumn("frequency_rank", rank)


def multi_query_products(
    spark: SparkSession, data_dir: str, limit: int = TOP_TITLES
) -> DataFrame:
    """List per-query ratings for the most frequent products, keeping those with multiple queries."""
    pairs = Tables(spark, data_dir).read("train_pairs")
    counts = profiling.value_counts(pairs, "product_title", "query")
    multi_query_titles = profiling.most_frequent(counts, "product_title", limit).where(
        "n_partners >= 2"
    )
    judgments = (
        LookupTable.measure(
            materialize(multi_query_titles), "product_title", usage="n_rows"
        )
        .join(pairs)
        .selectExpr("id", "product_title", "n_partners AS n_queries", "query", LABEL)
        .distinct()
    )
    numbered = number_rows(
        judgments, [asc_nulls_last("query"), "id"], ["product_title"]
    )
    return numbered.select("id", "product_title", "n_queries", "row_no", "query", LABEL)


def query_rating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training pairs by query and rating, including empty rating groups."""
    pairs = Tables(spark, data_dir).train_pairs()
    queries = (
        pairs.where("query IS NOT NULL")
        .groupBy("query")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_rows"))
    )
    numbered = number_rows(queries, ["first_id"], name="query_no")
    return profiling.group_by_rating(pairs, "query", "product_title", numbered).select(
        "query", "rating", "row_no", "query_no", "group_size", "id", "product_title"
    )


def title_rating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the training pairs by title and rating, numbering titles by descending frequency."""
    pairs = Tables(spark, data_dir).train_pairs()
    titles = (
        pairs.where("product_title IS NOT NULL")
        .groupBy("product_title")
        .agg(count("*").alias("n_rows"))
    )
    numbered = number_rows(titles, [desc("n_rows"), "product_title"], name="title_no")
    return profiling.group_by_rating(pairs, "product_title", "query", numbered).select(
        "product_title", "rating", "row_no", "title_no", "group_size", "id", "query"
    )


def title_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the judgments for each product title, in total and per rating."""
    pairs = (
        Tables(spark, data_dir).read("train_pairs").where("product_title IS NOT NULL")
    )
    return pairs.groupBy("product_title").agg(
        count("*").alias("n_rows"),
        *[
            count_if(col(LABEL) == rating).alias(f"n_rating_{rating}")
            for rating in RATINGS
        ],
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution, counting pairs without a valid rating as rating 0."""
    pairs = Tables(spark, data_dir).train_pairs()
    binned = pairs.select(when(is_rating(), col(LABEL)).otherwise(0).alias("bin"))
    counts = array(*[count_if(col("bin") == rating) for rating in (0, *RATINGS)])
    return (
        binned.agg(counts.alias("counts"), count("*").alias("total"))
        .selectExpr("posexplode(counts) AS (rating, n_pairs)", "total")
        .selectExpr("rating", "n_pairs", "try_divide(n_pairs, total) AS share")
    )


def query_length_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of query word counts, to choose the maximum n-gram size to index."""
    tables = Tables(spark, data_dir)
    queries = tables.read("train_pairs")[["query"]].union(
        tables.read("test_pairs")[["query"]]
    )
    length_counts = (
        queries.dropna()
        .distinct()
        .groupBy(size(text.split_at_white_space("query")).alias("n_words"))
        .agg(count("*").alias("n_queries"))
    )
    # The unpartitioned window is safe because there is only one row per query length.
    cumulative_share = "sum(n_queries) OVER (ORDER BY n_words) / sum(n_queries) OVER ()"
    return length_counts.withColumn("cumulative_share", expr(cumulative_share))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the words in each text column by frequency, to find noise and stop-word candidates."""
    pairs = Tables(spark, data_dir).read_spread("train_pairs")
    return profiling.word_frequencies(pairs, TEXT_COLUMNS)


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text, word and n-gram counts in the test pairs, to size vocabularies."""
    tables = Tables(spark, data_dir)
    return profiling.profile_corpus(
        tables.test_pairs(), TEXT_COLUMNS, tables.stop_words()
    )
