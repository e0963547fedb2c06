"""Constants and column expressions for the rating scale: 1 (irrelevant) to 4 (perfect match)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, array_position, col, lit, sequence

RATINGS = (1, 2, 3, 4)
LABEL = "median_relevance"
PROBABILITIES = tuple(f"p{rating}" for rating in RATINGS)
DECISION_SCORES = tuple(f"d{rating}" for rating in RATINGS)

# Lineage column: ids of the pairs a synthetic training row was derived from. Null for real rows.
SOURCES = "sources"


def is_rating(column: str = LABEL) -> Column:
    """Check whether the column's value is within the rating scale."""
    return col(column).between(RATINGS[0], RATINGS[-1])


def all_ratings() -> Column:
    """Return all ratings as an array, so reports can include those absent from the data."""
    return sequence(lit(RATINGS[0]), lit(RATINGS[-1]))


def most_likely_rating(score_cols: Sequence[str] = PROBABILITIES) -> Column:
    """Return the rating with the highest score. Ties go to the lowest rating."""
    scores = array(*score_cols)
    return array_position(scores, array_max(scores)).cast("int")


def expected_rating() -> Column:
    """Return the probability-weighted mean rating."""
    return sum(rating * col(name) for rating, name in zip(RATINGS, PROBABILITIES))


def sources_column(df: DataFrame) -> Column:
    """Return the :data:`SOURCES` column, or null (all rows are real) if ``df`` lacks it."""
    source_ids = col(SOURCES) if SOURCES in df.columns else lit(None)
    return source_ids.cast("array<bigint>").alias(SOURCES)
