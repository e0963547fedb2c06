"""L2-normalized TF-IDF vectors and similarity metrics for query-title pairs.

Pairs have the columns ``query`` and ``product_title``. ``key_cols`` are passed through to the
output; they must form a unique key, and the first one must distribute the rows evenly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    ln,
    sqrt,
    var_pop,
    when,
)

from shelfmatch.functions.ratings import LABEL, RATINGS, is_rating
from shelfmatch.functions.vectors import safe_divide, snap_to_zero
from shelfmatch.operators.tfidf import SIDES, Vocabulary
from shelfmatch.sources.settings import read_settings, write_settings
from shelfmatch.sources.stop_words import StopWords

_OVERLAP_AGGREGATES = (
    "sqrt(sum(query_weight * query_weight)) AS query_length",
    "sqrt(sum(title_weight * title_weight)) AS title_length",
    "sum(query_weight * title_weight) AS product",
    "count(query_weight) AS query_terms",
    "count(title_weight) AS title_terms",
    "count(query_weight * title_weight) AS shared_terms",
)


def term_weights(
    vocabulary: Vocabulary, pairs: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``side``, ``term`` and L2-normalized ``weight`` for each text's vocabulary terms."""
    stack_args = ", ".join(f"'{side}', {side}_weight" for side in SIDES)
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(*key_cols, "side")))
    return (
        vocabulary.raw_weights(pairs, key_cols)
        .selectExpr(
            *key_cols, "term", f"stack({len(SIDES)}, {stack_args}) AS (side, weight)"
        )
        .where("weight IS NOT NULL")
        .select(*key_cols, "side", "term", (col("weight") / norm).alias("weight"))
    )


def term_maps(
    vocabulary: Vocabulary, pairs: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Build a map from term to ``count`` and L2-normalized ``weight`` for each side."""

    def build_term_map(side: str) -> Column:
        weight = f"{side}_weight"
        entry = f"if({weight} IS NULL, NULL, (term, ({side}_count AS count, {weight} AS weight)))"
        raw_map = f"map_from_entries(sort_array(collect_list({entry})))"
        normalized = f"(v.count, v.weight / sqrt(sum({weight} * {weight})) AS weight)"
        return expr(f"transform_values({raw_map}, (k, v) -> {normalized}) AS {side}")

    weights = vocabulary.raw_weights(pairs, key_cols, size=pairs.count())
    return weights.groupBy(*key_cols).agg(*map(build_term_map, SIDES))


def pair_vectors(
    vocabulary: Vocabulary, pairs: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Encode each pair as a sparse vector and compute its cosine and Jaccard similarities.

    ``entries`` holds structs of ``index`` and ``weight``, sorted by index. The vocabulary must be
    numbered. Query terms take the indices 0 to V-1, title terms V to 2V-1.
    """

    def collect_entries(side: str, offset: int) -> str:
        entry = f"struct(term_no + {offset} AS index, {side}_weight AS weight)"
        return f"sort_array(collect_list(if({side}_weight IS NULL, NULL, {entry}))) AS {side}_half"

    def normalize(side: str) -> str:
        return f"transform({side}_half, e -> struct(e.index, e.weight / {side}_length AS weight))"

    entry_aggs = [
        collect_entries("query", 0),
        collect_entries("title", vocabulary.size),
    ]
    return (
        vocabulary.raw_weights(pairs, key_cols, "term_no")
        .groupBy(*key_cols)
        .agg(*map(expr, [*_OVERLAP_AGGREGATES, *entry_aggs]))
        .select(
            *key_cols,
            expr(f"concat({normalize('query')}, {normalize('title')}) AS entries"),
            _cosine().alias("cosine"),
            _jaccard().alias("jaccard"),
        )
    )


def pair_similarities(
    vocabulary: Vocabulary, pairs: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute similarities and distances for each pair; Spark prunes any that are not selected.

    ``text_sim`` is the number of shared terms divided by the sum of the logs of both term counts.
    ``tf_weight`` is the sum of each query word's weight in the title. A text without vocabulary
    terms is the zero vector.
    """
    word_weight = (
        "sum(if(contains(term, ' '), NULL, query_count * title_weight)) AS word_weight"
    )
    squared_norms = expr("int(query_terms > 0) + int(title_terms > 0)")
    distance = sqrt(greatest(squared_norms - 2 * _cosine(), lit(0.0)))
    return (
        vocabulary.raw_weights(pairs, key_cols)
        .groupBy(*key_cols)
        .agg(*map(expr, [*_OVERLAP_AGGREGATES, word_weight]))
        .select(
            *key_cols,
            _cosine().alias("cosine"),
            _jaccard().alias("jaccard"),
            safe_divide("shared_terms", ln("query_terms") + ln("title_terms")).alias(
                "text_sim"
            ),
            snap_to_zero(distance, 1e-6).alias("euclidean"),
            snap_to_zero(1 - _cosine(), 1e-6).alias("cosine_distance"),
            snap_to_zero(1 - _jaccard(), 1e-6).alias("jaccard_distance"),
            safe_divide("word_weight", "title_length").alias("tf_weight"),
        )
    )


def rating_means(similarities: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute each metric's ``mean_*``, ``scaled_mean_*`` and ``boundary_*`` per observed rating.

    Scaled means are divided by the metric's standard deviation over all rated pairs, which is
    derived from the per-rating moments. A boundary is the midpoint to the next rating's mean.
    """
    moments = (
        similarities.where(is_rating())
        .groupBy(col(LABEL).alias("rating"))
        .agg(
            count("*").alias("n_pairs"),
            *[avg(metric).alias(f"mean_{metric}") for metric in metrics],
            *[var_pop(metric).alias(f"variance_{metric}") for metric in metrics],
        )
    )

    def weighted_mean(value: str) -> str:
        return f"sum(n_pairs * ({value})) OVER () / sum(n_pairs) OVER ()"

    # There is only one row per rating at this point, so unpartitioned windows are cheap.
    for metric in metrics:
        mean = f"mean_{metric}"
        stddev = (
            f"sqrt({weighted_mean(f'variance_{metric} + pow({mean} - overall, 2)')})"
        )
        moments = (
            moments.withColumn("overall", expr(weighted_mean(mean)))
            .withColumn("deviation", expr(stddev))
            .withColumn(
                f"scaled_{mean}", expr(f"{mean} / if(deviation > 1e-12, deviation, 1)")
            )
            .withColumn(
                f"boundary_{metric}",
                expr(f"({mean} + lead({mean}) OVER (ORDER BY rating)) / 2"),
            )
        )
    prefixes = ("mean", "scaled_mean", "boundary")
    output_cols = [f"{prefix}_{metric}" for prefix in prefixes for metric in metrics]
    return moments.select("rating", "n_pairs", *output_cols)


def rating_boundaries(cosines: DataFrame) -> dict[int, float]:
    """Map each rating to the midpoint between its mean ``cosine`` and that of the rating below."""
    by_rating = cosines.where(is_rating()).groupBy(col(LABEL).cast("int"))
    means = dict(by_rating.avg("cosine").collect())
    return {r: (means[r - 1] + means[r]) / 2 for r in sorted(means) if r - 1 in means}


def rating_from_boundaries(cosine: Column, boundaries: dict[int, float]) -> Column:
    """Return the highest rating whose boundary ``cosine`` exceeds. Boundaries need not ascend."""
    prediction = lit(RATINGS[0])
    for rating, boundary in sorted(boundaries.items()):
        prediction = when(cosine > boundary, rating).otherwise(prediction)
    return prediction


@dataclass(frozen=True)
class ThresholdModel:
    """Predicts the highest rating whose boundary a pair's cosine similarity exceeds."""

    vocabulary: Vocabulary
    boundaries: dict[int, float]

    @classmethod
    def fit(cls, pairs: DataFrame, stop_words: StopWords) -> "ThresholdModel":
        """Fit the vocabulary and set boundaries midway between adjacent ratings' mean cosines."""
        vocabulary = Vocabulary.fit(pairs, stop_words)
        cosines = pair_similarities(vocabulary, pairs.where(is_rating()), ["id", LABEL])
        return cls(vocabulary, rating_boundaries(cosines))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ThresholdModel":
        """Read a model written by :meth:`save`."""
        settings = read_settings(spark, f"{path}/boundaries")
        boundaries = {int(rating): boundary for rating, boundary in settings.items()}
        return cls(Vocabulary.load(spark, f"{path}/vocabulary"), boundaries)

    def save(self, path: str) -> None:
        """Write the vocabulary and the boundaries to a new directory."""
        self.vocabulary.save(f"{path}/vocabulary")
        write_settings(
            self.vocabulary.terms.sparkSession, f"{path}/boundaries", self.boundaries
        )

    def predict(self, pairs: DataFrame, key_cols: Sequence[str] = ("id",)) -> DataFrame:
        """Return the ``cosine`` and ``prediction`` for each pair."""
        prediction = rating_from_boundaries(col("cosine"), self.boundaries)
        similarities = pair_similarities(self.vocabulary, pairs, key_cols)
        return similarities.select(*key_cols, "cosine", prediction.alias("prediction"))


def _cosine() -> Column:
    return safe_divide("product", expr("query_length * title_length"))


def _jaccard() -> Column:
    return safe_divide("shared_terms", expr("query_terms + title_terms - shared_terms"))
