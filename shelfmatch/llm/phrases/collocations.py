"""Collocation scoring and ranking for frequent phrases, using exact arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
)

from shelfmatch.llm.joins import skew_aware_join
from shelfmatch.llm.phrases.mining import FrequentPhrases
from shelfmatch.operators.ranking import number_rows
from shelfmatch.sources.workspace import store

SCORE_SCALE = 1_000_000
SUBSUMPTION_PERCENT = 80

_SCORED_COLUMNS = ("phrase", "a", "l", "r", "n", "score")


def score_collocations(
    frequent: FrequentPhrases, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score multi-word phrases by their minimum Dice coefficient over all two-way splits.

    Returns ``lang``, ``phrase``, ``a`` (phrase count), ``l`` and ``r`` (counts of the left and
    right parts), ``n`` (total words in the language) and ``score``, which is 2a / (l + r) in whole
    millionths. Ties go to the first split. A phrase is dropped as subsumed if a longer frequent
    phrase accounts for at least ``subsumption_percent`` of its occurrences.
    """
    counts = frequent.counts.select(_phrase_key(col("phrase")), "count")
    phrases = frequent.counts.where("n_words > 1").withColumnRenamed("count", "a")
    n_words = col("n_words")
    split_index = col("cut")

    # The empty phrase's count is n, so one join looks it up along with both parts.
    parts = array(_words(lit(0), split_index), _words(split_index, n_words), lit(""))
    phrase_parts = (
        phrases.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .select("*", posexplode(parts).alias("side", "part"))
        .select("lang", "phrase", "a", "cut", "side", _phrase_key(col("part")))
    )
    part_counts = [
        expr(f"max(if(side = {i}, count, 0)) AS {name}") for i, name in enumerate("lrn")
    ]
    score = call_function(
        "div", 2 * SCORE_SCALE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    min_scores = (
        skew_aware_join(phrase_parts, counts, "key", col("phrase"))
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*part_counts)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r", "n")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )
    is_subsumed = 100 * _to_decimal("within") >= subsumption_percent * _to_decimal("a")
    return (
        min_scores.join(
            _max_superphrase_counts(phrases).hint("merge"), ["lang", "phrase"], "left"
        )
        .where(isnull("within") | ~is_subsumed)
        .select("lang", *_SCORED_COLUMNS)
    )


def rank_collocations(scored: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` per language: by descending score and count, then phrase bytes."""
    order = [desc("score"), desc("a"), "phrase"]
    return number_rows(store(scored), order, ["lang"], "rank").select(
        "lang", "rank", *_SCORED_COLUMNS
    )


def _max_superphrase_counts(phrases: DataFrame) -> DataFrame:
    """Return, as ``within``, the highest count of any longer phrase containing each subphrase."""
    n_words = col("n_words")
    start = col("start")
    end = col("end")
    return (
        phrases.withColumn("start", explode(sequence(lit(0), n_words - 2)))
        .withColumn("end", explode(sequence(start + 2, n_words)))
        .where(end - start < n_words)
        .groupBy("lang", _words(start, end).alias("phrase"))
        .agg(F.max("a").alias("within"))
    )


def _words(start: Column, end: Column) -> Column:
    return array_join(F.slice(split("phrase", " "), start + 1, end - start), " ")


def _phrase_key(phrase: Column) -> Column:
    """Build a join key from phrase and language. It is unique as phrases contain no line feeds."""
    return concat_ws("\n", phrase, "lang").alias("key")


def _to_decimal(column_name: str) -> Column:
    return col(column_name).cast("decimal(20, 0)")
