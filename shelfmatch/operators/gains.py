"""Ranking quality against relevance ratings: normalized discounted cumulative gain (NDCG)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log2, try_divide, when

from shelfmatch.functions.ratings import LABEL, RATINGS
from shelfmatch.operators.ranking import running_sums


def ranking_metrics(
    df: DataFrame, score: Column, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Compute ``n_pairs``, ``dcg``, ``ndcg`` and ``ndcg_at_<k>`` for each group of rated rows.

    Rows are ranked by descending score, with ties broken by ``id``. Ratings map to gains of 0, 1, 3
    and 7, discounted by log2(rank + 1). NDCG is null when the ideal DCG is zero. The ideal ranking
    is derived from the number of rows at or above each rating, so one ranking pass is enough
    regardless of group size.
    """
    indicators = {
        f"from_{rating}": (col(LABEL) >= rating).cast("int") for rating in RATINGS[1:]
    }
    scored_df = df.select(*group_cols, "id", LABEL, score.alias("_score"))
    ranked_df = running_sums(
        scored_df, [desc("_score"), "id"], {"rank": 1} | indicators, group_cols
    )
    rank = col("rank")
    ideal_rating = RATINGS[0] + sum(
        (rank <= col(f"{name}_total")).cast("int") for name in indicators
    )

    def compute_dcg(rating: Column, condition: Column) -> Column:
        return F.sum(
            when(condition, (F.pow(2, rating - RATINGS[0]) - 1) / log2(rank + 1))
        )

    def compute_ndcg(condition: Column) -> Column:
        ndcg = try_divide(
            compute_dcg(col(LABEL), condition), compute_dcg(ideal_rating, condition)
        )
        return when(ndcg > 1, 1.0).otherwise(ndcg)

    return ranked_df.groupBy(*group_cols).agg(
        count("*").alias("n_pairs"),
        compute_dcg(col(LABEL), lit(True)).alias("dcg"),
        compute_ndcg(lit(True)).alias("ndcg"),
        compute_ndcg(rank <= k).alias(f"ndcg_at_{k}"),
    )
