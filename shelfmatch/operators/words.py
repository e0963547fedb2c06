"""Build the tokenized corpus used to train word vectors.

A corpus has one row per pair, with a unique ``id`` and its ``tokens`` in their original order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
)

from shelfmatch.functions import text
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import running_sums
from shelfmatch.operators.stopping import with_content_words
from shelfmatch.sources.schemas import TEXT_COLUMNS
from shelfmatch.sources.stop_words import StopWords

UNKNOWN_TOKEN = "UNK"
UNKNOWN_TOKEN_ID = 0


def tokenize_pairs(pairs: DataFrame, stop_words: StopWords) -> DataFrame:
    """Replace query, title and description with their word ``tokens``, removing stop words."""
    tokens = text.word_tokens(concat_ws(" ", *TEXT_COLUMNS))
    return with_content_words(pairs, stop_words, tokens=tokens).drop(*TEXT_COLUMNS)


def explode_tokens(corpus: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per ``token``, with its position in ``place``.

    With a plain ``explode``, Spark would first filter out empty arrays, tokenizing each text twice.
    """
    exploded = corpus.select("*", posexplode_outer("tokens").alias("place", "token"))
    return exploded.where("place IS NOT NULL").drop("tokens")


def token_counts(corpus: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its count in ``n_occurrences``."""
    return (
        explode_tokens(corpus).groupBy("token").agg(count("*").alias("n_occurrences"))
    )


def word_index(corpus: DataFrame) -> DataFrame:
    """Build a vocabulary index of ``word``, ``word_no`` and ``n_occurrences``.

    Words are numbered by descending count, then by first occurrence. The index size is the number
    of distinct tokens, capped at half the total token count. Entry 0 is 'UNK' and represents
    out-of-vocabulary words; its count starts at -1.
    """
    global_position = expr("cast(id AS decimal(20)) * 2147483648 + place")
    counts = (
        explode_tokens(corpus)
        .groupBy(col("token").alias("word"))
        .agg(
            count("*").alias("n_occurrences"),
            F.min(global_position).alias("first_seen"),
        )
    )
    sum_exprs = {"word_no": 1, "covered": col("n_occurrences")}
    ranked = running_sums(counts, [desc("n_occurrences"), "first_seen"], sum_exprs)
    in_vocabulary = expr("word_no < least(word_no_total, covered_total div 2)")
    unknown = ranked.where(~in_vocabulary).selectExpr(
        f"'{UNKNOWN_TOKEN}'",
        f"{UNKNOWN_TOKEN_ID}L",
        "coalesce(sum(n_occurrences), 0) - 1",
    )
    return (
        ranked.where(in_vocabulary)
        .select("word", "word_no", "n_occurrences")
        .union(unknown)
    )


def encode(corpus: DataFrame, index: DataFrame, key: list[str]) -> DataFrame:
    """Return ``key`` and ``word_nos``, the token IDs from a materialized index (0 if unknown)."""
    lookup = LookupTable.measure(index, "word", usage="n_occurrences")
    token_id = coalesce("word_no", lit(UNKNOWN_TOKEN_ID))
    return lookup.translate(corpus, key, col("tokens"), token_id, "word_nos")


def context_counts(
    corpus: DataFrame, column: str = "tokens", window: int = 2
) -> DataFrame:
    """Count ``centre`` and ``context`` co-occurrences within ``window`` positions in the same row.

    The counts are symmetric, so each unordered pair is shuffled once and mirrored afterwards.
    """
    shifted_pairs = [
        arrays_zip(
            col(column).alias("early"),
            F.slice(column, offset + 1, size(column)).alias("late"),
        )
        for offset in range(1, window + 1)
    ]
    pair_counts = (
        corpus.select(inline(concat(*shifted_pairs)))
        .where("late IS NOT NULL")
        .groupBy(
            least("early", "late").alias("low"), greatest("early", "late").alias("high")
        )
        .count()
    )
    return pair_counts.selectExpr(
        "stack(2, low, high, if(low = high, 2, 1) * count, high, low, if(low = high, 0, count))"
        " AS (centre, context, n_occurrences)"
    ).where("n_occurrences > 0")
