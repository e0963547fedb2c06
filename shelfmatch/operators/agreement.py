"""Agreement metrics between predicted and true ratings.

All functions take rows with ``median_relevance`` and ``prediction`` and group results by the ``by``
columns. Rows are aggregated map-side into a few counters, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    try_element_at,
)

from shelfmatch.functions.ratings import LABEL, all_ratings, is_rating
from shelfmatch.functions.vectors import safe_divide, snap_to_zero

# Sufficient statistics for kappa and RMSE. They are additive across batches.
SUM_EXPRESSIONS = {
    "n_pairs": "1",
    "n_errors": f"int({LABEL} != prediction)",
    "squared_error": f"({LABEL} - prediction) * ({LABEL} - prediction)",
    "true_sum": LABEL,
    "predicted_sum": "prediction",
    "square_sum": f"{LABEL} * {LABEL} + prediction * prediction",
}


def has_valid_ratings() -> Column:
    """Check that the label and the prediction are both valid ratings."""
    return is_rating() & is_rating("prediction")


def tally(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the :data:`SUM_EXPRESSIONS` for each group."""
    sums = [F.sum(expr(sql)).alias(name) for name, sql in SUM_EXPRESSIONS.items()]
    return df.groupBy(*by).agg(*sums)


def scores_from_sums(sums_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive ``n_pairs``, ``n_errors``, ``rmse`` and quadratic weighted ``kappa`` from the sums.

    With quadratic weights, the disagreement expected by chance follows from both raters' sums and
    sums of squares, so no confusion matrix is needed. Kappa is null if that disagreement is 0.
    """
    expected_disagreement = expr(
        "double(cast(n_pairs AS decimal(18)) * cast(square_sum AS decimal(18))"
        " - cast(2 * true_sum AS decimal(18)) * cast(predicted_sum AS decimal(18))) / n_pairs"
    )
    return sums_df.select(
        *by,
        "n_pairs",
        "n_errors",
        expr("sqrt(squared_error / n_pairs) AS rmse"),
        snap_to_zero(1 - try_divide("squared_error", expected_disagreement)).alias(
            "kappa"
        ),
    )


def agreement_scores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pairs``, ``n_errors``, ``rmse`` and quadratic weighted ``kappa`` per group."""
    return scores_from_sums(tally(df, by), by)


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``n_pairs`` per true and predicted rating, with empty cells and marginal totals."""
    cell = struct("true_rating", "predicted_rating")
    counts = (
        df.groupBy(
            *by, col(LABEL).alias("true_rating"), expr("prediction predicted_rating")
        )
        .count()
        .groupBy(*by)
        .agg(map_from_entries(collect_list(struct(cell, "count"))).alias("counts"))
    )
    matrix = (
        counts.withColumn("true_rating", explode(all_ratings()))
        .withColumn("predicted_rating", explode(all_ratings()))
        .withColumn("n_pairs", coalesce(try_element_at("counts", cell), lit(0)))
    )
    return matrix.drop("counts").withColumns(
        {
            "n_true": F.sum("n_pairs").over(Window.partitionBy(*by, "true_rating")),
            "n_predicted": F.sum("n_pairs").over(
                Window.partitionBy(*by, "predicted_rating")
            ),
        }
    )


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed rating.

    Summary rows for accuracy, macro average and weighted average follow the per-rating rows.
    """
    metrics = ("precision_score", "recall_score", "f1_score")
    per_rating = (
        confusion_matrix(df, by)
        .where("true_rating = predicted_rating AND n_true + n_predicted > 0")
        .withColumns(
            {
                "precision_score": safe_divide("n_pairs", "n_predicted"),
                "recall_score": safe_divide("n_pairs", "n_true"),
                "f1_score": expr("2 * n_pairs / (n_true + n_predicted)"),
            }
        )
    )

    def build_row_sql(label: str, score_sql: str, support: str) -> str:
        values = ", ".join(
            f"{score_sql.format(metric)} AS {metric}" for metric in metrics
        )
        return f"struct({label} AS label, {values}, {support} AS support)"

    summaries = [
        build_row_sql("'accuracy'", "sum(n_pairs) / sum(n_true)", "sum(n_true)"),
        build_row_sql("'macro avg'", "avg({})", "sum(n_true)"),
        build_row_sql(
            "'weighted avg'", "sum({} * n_true) / sum(n_true)", "sum(n_true)"
        ),
    ]
    report_rows = concat(
        sort_array(
            collect_list(expr(build_row_sql("string(true_rating)", "{}", "n_true")))
        ),
        array(*map(expr, summaries)),
    )
    return (
        per_rating.groupBy(*by)
        .agg(report_rows.alias("lines"))
        .select(*by, inline("lines"))
    )


def filter_misclassified(df: DataFrame) -> DataFrame:
    """Return misclassified rows. ``is_borderline`` flags 2 vs 3 and 3 vs 4, which raters confuse."""
    borderline_sql = (
        f"abs({LABEL} - prediction) = 1 AND least({LABEL}, prediction) >= 2"
    )
    return df.where(f"{LABEL} != prediction").withColumn(
        "is_borderline", expr(borderline_sql)
    )
