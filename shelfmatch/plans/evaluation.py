"""Model evaluation metrics computed from the prediction log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, explode, isnotnull, lit

from shelfmatch.functions.ratings import (
    DECISION_SCORES,
    LABEL,
    PROBABILITIES,
    expected_rating,
    is_rating,
)
from shelfmatch.functions.vectors import all_finite
from shelfmatch.models import validation, voting
from shelfmatch.operators import agreement, curves, gains
from shelfmatch.operators.ranking import number_rows
from shelfmatch.sources.tables import Tables

_BY_MODEL = ["model"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return agreement.confusion_matrix(
        _load_valid_predictions(spark, data_dir), _BY_MODEL
    )


def agreement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error count, RMSE and quadratic weighted kappa."""
    return agreement.agreement_scores(
        _load_valid_predictions(spark, data_dir), _BY_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 by rating, with accuracy and averages."""
    return agreement.classification_report(
        _load_valid_predictions(spark, data_dir), _BY_MODEL
    )


def misclassified_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's misclassified pairs with their query and title for manual review."""
    output_columns = ["model", "id", "query", "product_title", LABEL, "prediction"]
    predictions = (
        Tables(spark, data_dir)
        .read("scored_pairs")
        .where(agreement.has_valid_ratings())
    )
    return agreement.filter_misclassified(
        predictions.select(*output_columns)
    ).distinct()


def kappa_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics per model and query, ranking queries by descending error count."""
    is_valid = agreement.has_valid_ratings() & isnotnull("query")
    predictions = Tables(spark, data_dir).scored_pairs(is_valid)
    scores = agreement.agreement_scores(predictions, ["model", "query"])
    ranked = number_rows(scores, [desc("n_errors"), "query"], _BY_MODEL, "error_rank")
    return ranked.select(*scores.columns, "error_rank")


def ranking_quality_per_query(
    spark: SparkSession, data_dir: str, depth: int = 10
) -> DataFrame:
    """Compute ranking metrics per model and query against the true ratings.

    Results are ordered by expected rating, rounded to 9 decimal places.
    """
    is_valid = is_rating() & all_finite(*PROBABILITIES) & isnotnull("query")
    predictions = Tables(spark, data_dir).scored_pairs(is_valid)
    return gains.ranking_metrics(
        predictions, F.round(expected_rating(), 9), ["model", "query"], depth
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-rating and micro-averaged average precision from each model's probabilities."""
    counts = curves.thresholds(
        _load_valid_scores(spark, data_dir, PROBABILITIES), PROBABILITIES, _BY_MODEL
    )
    return curves.areas(counts, _BY_MODEL).drop("n_cases", "roc_auc")


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision from histograms, for logs too large to sort."""
    predictions = _load_valid_scores(spark, data_dir, PROBABILITIES)
    return curves.areas(
        curves.binned_thresholds(predictions, PROBABILITIES, _BY_MODEL), _BY_MODEL
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points per model and rating, computed from decision scores."""
    predictions = _load_valid_scores(spark, data_dir, DECISION_SCORES)
    counts = curves.thresholds(predictions, DECISION_SCORES, _BY_MODEL, pooled=False)
    return curves.roc_points(counts, _BY_MODEL).selectExpr(
        "model", "int(target) AS rating", "point_no", "threshold", "fpr", "tpr"
    )


def roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-rating and mean ROC AUC for decision scores and probabilities."""
    decision_df, probability_df = (
        _load_valid_scores(spark, data_dir, score_columns)
        .select("model", LABEL, *score_columns)
        .withColumn("basis", lit(score_type))
        for score_type, score_columns in (
            ("decision", DECISION_SCORES),
            ("probability", PROBABILITIES),
        )
    )
    group_keys = ["model", "basis"]
    counts = curves.thresholds(
        decision_df.union(probability_df), DECISION_SCORES, group_keys, pooled=False
    )
    return (
        curves.areas(counts, group_keys)
        .withColumn("target", explode(array("target", lit("mean"))))
        .groupBy(*group_keys, "target")
        .agg(avg("roc_auc").alias("roc_auc"))
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all precision-recall curve points per model, computed from decision scores."""
    predictions = _load_valid_scores(spark, data_dir, DECISION_SCORES)
    counts = curves.thresholds(predictions, DECISION_SCORES, _BY_MODEL)
    return curves.precision_recall_points(counts, _BY_MODEL)


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's kappa and average precision scores across validation folds."""
    is_valid = agreement.has_valid_ratings() & all_finite(*PROBABILITIES)
    return validation.summarize_folds(
        Tables(spark, data_dir).scored_pairs(is_valid), _BY_MODEL
    )


def soft_vote(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("oversampled", "augmented"),
) -> DataFrame:
    """Predict one rating per pair by soft voting over the given models' logged scores."""
    is_valid = col("model").isin(*models) & all_finite(*PROBABILITIES)
    predictions = Tables(spark, data_dir).read("scored_pairs").where(is_valid)
    ensemble_predictions = voting.soft_vote(predictions, ["id"], models)
    return ensemble_predictions.select(
        "id", "prediction", *PROBABILITIES, *DECISION_SCORES
    )


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).scored_pairs(agreement.has_valid_ratings())


def _load_valid_scores(
    spark: SparkSession, data_dir: str, score_columns: Sequence[str]
) -> DataFrame:
    return Tables(spark, data_dir).scored_pairs(
        is_rating() & all_finite(*score_columns)
    )
