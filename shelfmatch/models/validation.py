"""Cross-validated predictions and their evaluation metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    stddev_pop,
)

from shelfmatch.functions.ratings import DECISION_SCORES, LABEL, PROBABILITIES, RATINGS
from shelfmatch.functions.vectors import snap_to_zero
from shelfmatch.models import svm
from shelfmatch.models.kernel import KernelClassifier, KernelMap, predict_by_index
from shelfmatch.models.logistic import SparseLogistic
from shelfmatch.operators import agreement, curves
from shelfmatch.operators.concurrency import choose_concurrency, run_concurrently
from shelfmatch.operators.ranking import number_rows
from shelfmatch.operators.splits import DEV
from shelfmatch.sources.csv_files import publish_csv, publish_report
from shelfmatch.sources.workspace import materialize, choose_partition_count


def cross_val_predict_kernel(
    points: DataFrame, kernel: KernelMap, num_folds: int, c: float
) -> DataFrame:
    """Replace ``features`` with the kernel classifier's out-of-fold prediction columns."""
    tasks = [svm.SvmTask(c, f"fold != {fold}") for fold in range(num_folds)]
    classifiers = svm.train(points, kernel, tasks)
    scored = points.withColumn("verdict", predict_by_index(classifiers, "fold"))
    return scored.select("*", "verdict.*").drop("features", "verdict")


def cross_val_predict_sparse_logistic(
    df: DataFrame, num_folds: int, c: float = 1.0, max_iterations: int = 500
) -> DataFrame:
    """Replace sparse ``entries`` with an out-of-fold logistic regression ``prediction``."""
    train_filters = [f"fold != {fold}" for fold in range(num_folds)]
    return SparseLogistic.fit(df, train_filters, c, max_iterations).predict(df, "fold")


def cross_val_predict_dense_logistic(
    points: DataFrame, num_folds: int, c: float = 1.0, max_iterations: int = 500
) -> DataFrame:
    """Replace ML-vector ``features`` with an out-of-fold logistic regression ``prediction``.

    The vectors must have a fixed dimension small enough for MLlib.
    """
    spark = points.sparkSession
    fold_sizes = dict(points.groupBy("fold").count().take(num_folds))
    labelled = points.withColumn("label", col(LABEL) - RATINGS[0])
    # Every running fit caches its own copy of the training rows.
    concurrency = min(num_folds, choose_concurrency(sum(fold_sizes.values())))
    labelled = labelled.coalesce(
        choose_partition_count(
            spark, sum(fold_sizes.values()), concurrent_jobs=concurrency
        )
    )

    def fit_predict(fold: int) -> DataFrame:
        held_out = labelled.where(col("fold") == fold)
        train_size = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        if train_size == 0:
            return held_out.withColumn("prediction", lit(0.0)).drop("features")
        # MLlib averages the loss over the rows, so C becomes a penalty of 1 / (C * rows).
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / (c * train_size),
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
            probabilityCol="",
            rawPredictionCol="",
        )
        model = estimator.fit(labelled.where(col("fold") != fold))
        return materialize(model.transform(held_out).drop("features"))

    predictions = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, fit_predict, range(num_folds), concurrency),
    )
    rating = col("prediction").cast("int") + RATINGS[0]
    return predictions.withColumn("prediction", rating).drop("label")


def predict_fold(
    held_out: DataFrame, classifiers: Sequence[KernelClassifier], fold: int
) -> DataFrame:
    """Score a fold's held-out rows with every classifier, each identified by ``model_no``."""
    model_indices = explode(sequence(lit(0), lit(len(classifiers) - 1)))
    return (
        held_out.withColumn("model_no", model_indices)
        .withColumn("verdict", predict_by_index(classifiers, "model_no"))
        .select("model_no", lit(fold).alias("fold"), LABEL, "verdict.*")
    )


def summarize_folds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_folds``, ``score_mean`` and population ``score_std`` over folds per ``metric``.

    The metrics are 'kappa', average precisions 'ap_1' to 'ap_4' and their micro-average 'ap_micro'.
    """
    fold_key = [*by, "fold"]
    kappas = agreement.agreement_scores(predictions, fold_key).selectExpr(
        *by, "'kappa' AS metric", "kappa AS score"
    )
    precisions = curves.areas(
        curves.thresholds(predictions, PROBABILITIES, fold_key), fold_key
    ).selectExpr(*by, "'ap_' || target AS metric", "average_precision AS score")
    return (
        kappas.unionByName(precisions)
        .groupBy(*by, "metric")
        .agg(
            count("score").alias("n_folds"),
            snap_to_zero(avg("score")).alias("score_mean"),
            snap_to_zero(stddev_pop("score")).alias("score_std"),
        )
    )


def fold_scores(
    predictions: DataFrame, by: Sequence[str], aliases: dict[str, str]
) -> DataFrame:
    """Pivot selected :func:`summarize_folds` metrics into ``<alias>_mean`` and ``<alias>_std``."""
    columns = [
        expr(
            f"max(if(metric = '{metric}', score_{statistic}, NULL)) AS {alias}_{statistic}"
        )
        for metric, alias in aliases.items()
        for statistic in ("mean", "std")
    ]
    return summarize_folds(predictions, by).groupBy(*by).agg(*columns)


def write_fold_kappas(
    predictions: DataFrame, output_dir: str, by: Sequence[str] = ()
) -> None:
    """Publish the mean and population standard deviation of kappa across folds."""
    kappas = agreement.agreement_scores(predictions, [*by, "fold"])
    summary = kappas.groupBy(*by).agg(
        avg("kappa").alias("kappa_mean"), stddev_pop("kappa").alias("kappa_std")
    )
    publish_report(summary, f"{output_dir}/fold_kappas")


def build_error_review(
    predictions: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join misclassified dev rows to their text in ``pairs``, ranking frequent confusions first.

    ``n_dev`` counts dev pairs with the same true rating, and ``n_confused`` counts those that also
    have the same prediction.
    """
    dev = predictions.where(col("part") == DEV).select(*by, "id", LABEL, "prediction")
    join_key = [*by, LABEL, "prediction"]
    counts = dev.groupBy(*join_key).agg(count("*").alias("n_confused"))
    counts = counts.withColumn(
        "n_dev", F.sum("n_confused").over(Window.partitionBy(*by, LABEL))
    )
    texts = pairs.select("id", "query", "product_title")
    # Safe to broadcast: at most one row per model, true rating and predicted rating.
    errors = (
        agreement.filter_misclassified(dev)
        .join(broadcast(counts), join_key)
        .join(texts, "id")
    )
    order = [desc("n_confused"), LABEL, "prediction", "id"]
    output_cols = [
        "query",
        "product_title",
        LABEL,
        "prediction",
        "is_borderline",
        "n_dev",
        "n_confused",
    ]
    return number_rows(errors, order, by, "review_no").select(
        *by, "id", "review_no", *output_cols
    )


def write_review_sheet(errors: DataFrame, output_dir: str) -> None:
    """Publish the error review with an empty column for the reviewer's own rating."""
    sheet = errors.withColumn("your_rating", lit(None).cast("int"))
    publish_csv(sheet, f"{output_dir}/review_sheet")


def write_holdout_report(
    predictions: DataFrame,
    pairs: DataFrame,
    output_dir: str,
    by: Sequence[str] = (),
    score_cols: Sequence[str] = DECISION_SCORES,
) -> None:
    """Publish kappa, RMSE and error counts for both splits, and full diagnostics for the dev split.

    Diagnostics include a review sheet of misclassified pairs, with their text from ``pairs``.
    """
    dev = predictions.where(col("part") == DEV)
    counts = curves.thresholds(dev, score_cols, by)
    summaries = {
        "agreement": agreement.agreement_scores(predictions, [*by, "part"]),
        "confusion_matrix": agreement.confusion_matrix(dev, by),
        "classification_report": agreement.classification_report(dev, by),
        "areas": curves.areas(counts, by),
    }
    curve_points = {
        "roc_points": curves.roc_points(counts, by),
        "precision_recall_points": curves.precision_recall_points(counts, by),
    }

    def write(name: str) -> None:
        if name in summaries:
            publish_report(summaries[name], f"{output_dir}/{name}")
        elif name in curve_points:
            publish_csv(curve_points[name], f"{output_dir}/{name}")
        else:
            write_review_sheet(build_error_review(predictions, pairs, by), output_dir)

    run_concurrently(
        predictions.sparkSession,
        write,
        ["errors", *curve_points, *summaries],
        at_once=7,
    )
