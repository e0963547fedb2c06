"""Reproducible shuffles, holdout splits and cross-validation folds of the judged pairs."""

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.draws import DEFAULT_SEED
from shelfmatch.functions.ratings import LABEL, is_rating
from shelfmatch.operators import splits
from shelfmatch.sources.tables import Tables


def shuffle_pairs(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the training pairs into a seeded random order."""
    return splits.shuffle(
        Tables(spark, data_dir).train_pairs().select("id", LABEL), seed
    )


def stratified_holdout(
    spark: SparkSession, data_dir: str, dev_share: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a fraction of the pairs for evaluation, stratified by rating."""
    pairs = Tables(spark, data_dir).rated_pairs().select("id", LABEL)
    return splits.holdout(pairs, dev_share, [LABEL], seed)


def random_holdout(
    spark: SparkSession, data_dir: str, dev_share: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out an exact fraction of all pairs, without stratification."""
    return splits.holdout(
        Tables(spark, data_dir).train_pairs().select("id"), dev_share, seed=seed
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the rated pairs to folds, stratified by rating."""
    return splits.folds(
        Tables(spark, data_dir).rated_pairs().select("id", LABEL), folds, seed=seed
    )


def positional_split(
    spark: SparkSession, data_dir: str, train_share: float = 0.9
) -> DataFrame:
    """Split the pairs in source order: the earlier ones for training, the rest for evaluation."""
    return splits.positional_split(
        Tables(spark, data_dir).train_pairs().select("id"), train_share
    )


def grouped_shuffle_splits(
    spark: SparkSession, data_dir: str, count: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the judgment feed by pair, so judgments of held-out pairs cannot leak into training."""
    feed = Tables(spark, data_dir).read("judgment_feed").where(is_rating())
    judgments = feed.select("feed_id", "id", LABEL).distinct()
    return splits.grouped_splits(judgments, "feed_id", count, seed=seed)
