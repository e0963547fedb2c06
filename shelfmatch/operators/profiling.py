"""Frequency tables for text columns. Texts are compared exactly, and nulls are not counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from shelfmatch.functions import text
from shelfmatch.functions.ratings import LABEL, all_ratings, is_rating
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import number_rows
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.workspace import materialize

# 2 ** 14 registers estimate distinct counts with a standard error under 1%.
_SKETCH_BITS = 14


def unpivot_text_fields(
    df: DataFrame, fields: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given text columns into rows of ``field`` and ``text``.

    Unlike ``unpivot``, this preserves partitioning on ``id_cols``.
    """
    stack_args = ", ".join(f"'{field}', {field}" for field in fields)
    return df.selectExpr(
        *id_cols, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    )


def value_counts(df: DataFrame, column: str, distinct_col: str) -> DataFrame:
    """Count rows (``n_rows``) and distinct ``distinct_col`` values (``n_partners``) per value.

    Pre-aggregating by both columns spreads a hot key across all tasks.
    """
    return (
        df.where(isnotnull(column))
        .groupBy(column, distinct_col)
        .count()
        .groupBy(column)
        .agg(F.sum("count").alias("n_rows"), count(distinct_col).alias("n_partners"))
    )


def most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``n_rows``, breaking ties by ``column``."""
    return counts.orderBy(desc("n_rows"), column).limit(limit)


def group_by_rating(
    pairs: DataFrame, column: str, display_col: str, value_stats: DataFrame
) -> DataFrame:
    """Arrange distinct pairs into four groups per value, one for each rating.

    ``value_stats`` has one row per value of ``column``, with ``n_rows`` and any columns to join in.
    Adds ``rating``, ``group_size`` and ``row_no`` (ordered by id). An empty group gets one
    placeholder row.
    """
    rated = pairs.where(is_rating() & isnotnull(column))
    rated = rated.select(column, col(LABEL).alias("rating"), "id", display_col)
    numbered = number_rows(rated, ["id"], [column, "rating"])
    numbered = numbered.withColumnRenamed("row_no_total", "group_size")
    value_stats = materialize(value_stats)
    empty_groups = (
        value_stats.withColumn("rating", explode(all_ratings()))
        .join(
            rated.select(column, "rating").distinct(), [column, "rating"], "left_anti"
        )
        .selectExpr("*", "0L AS row_no", "0L AS group_size")
    )
    enriched = LookupTable.measure(value_stats, column, usage="n_rows").join(numbered)
    return enriched.unionByName(empty_groups, allowMissingColumns=True)


def word_frequencies(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count and rank the words of two or more characters in each field."""
    counts = (
        unpivot_text_fields(df, fields)
        .select("field", explode(text.word_tokens("text", min_length=2)).alias("word"))
        .groupBy("field", "word")
        .agg(count("*").alias("n_occurrences"))
    )
    ranked = number_rows(
        counts, [desc("n_occurrences"), "word"], ["field"], "frequency_rank"
    )
    return ranked.select(*counts.columns, "frequency_rank")


def profile_corpus(
    df: DataFrame, fields: Sequence[str], stop_words: StopWords
) -> DataFrame:
    """Compute exact ``n_tokens`` and approximate distinct text, word and 1-3-gram counts per field.

    Builds a few HyperLogLog sketches in one pass. N-grams are hashed, never built or shuffled.
    """
    texts = unpivot_text_fields(df, fields)
    tokenized = with_content_words(
        texts, stop_words, tokens=text.word_tokens("text")
    ).select(
        "field", when(isnotnull("text"), xxhash64("text")).alias("text_hash"), "tokens"
    )
    exploded = tokenized.select(
        "*", posexplode_outer("tokens").alias("place", "first")
    ).selectExpr(
        "field",
        "if(coalesce(place, 0) = 0, text_hash, NULL) AS text_hash",
        "first",
        "get(tokens, place + 1) AS second",
        "get(tokens, place + 2) AS third",
    )

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _SKETCH_BITS))

    def estimate_ngrams(*token_cols: str) -> Column:
        return estimate_distinct(when(isnotnull(token_cols[-1]), xxhash64(*token_cols)))

    all_fields = df.sparkSession.range(1).select(
        explode(lit(list(fields))).alias("field")
    )
    n_multiword = estimate_ngrams("first", "second") + estimate_ngrams(
        "first", "second", "third"
    )
    return (
        exploded.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            count("first").alias("n_tokens"),
            estimate_distinct(col("text_hash")).alias("n_texts"),
            estimate_ngrams("first").alias("n_words"),
            (estimate_ngrams("first") + n_multiword).alias("n_terms"),
        )
    )
