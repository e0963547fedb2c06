"""Streaming relevance prediction for search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.ratings import PROBABILITIES
from shelfmatch.models.svm import LANDMARKS
from shelfmatch.plans.cleaning import MODEL_TEXT_COLUMNS
from shelfmatch.plans.prediction import SUBMITTED_COLUMNS
from shelfmatch.plans.serving import Scorer, publish
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import AppendTable, VersionedFolder
from shelfmatch.sources.workspace import resolve_output_dir
from shelfmatch.streaming import runner


class LivePredictions:
    """Manages a persisted model, its text-cleaning word lists, and its predictions table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.model = VersionedFolder(spark, f"{location}/model")
        probability_fields = ", ".join(f"{name} double" for name in PROBABILITIES)
        self.table = AppendTable(
            spark,
            f"{location}/predictions",
            f"id bigint, prediction int, {probability_fields}",
        )

    def train_once(self, tables: Tables, landmarks: int = LANDMARKS) -> None:
        """Fit and publish a model, unless one is already published."""
        if not self.model.versions():
            publish(self.model, {"first": Scorer.fit(tables, landmarks)}, "first")

    def follow(self, pairs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume scoring a stream of raw pairs with the published model."""
        scorer = Scorer.load_published(self.model)

        def score_batch(batch_df: DataFrame) -> DataFrame:
            return scorer.rate(batch_df).select(*SUBMITTED_COLUMNS)

        return runner.start(pairs, self.table, score_batch, self.location, interval)

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return self.table.read()


def stream_predict_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Train and persist the kernel model once, then use it to score the test pairs as a stream."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "prediction-stream")
    predictions = LivePredictions(spark, output_dir)
    predictions.train_once(tables, landmarks)
    pairs = runner.replay_as_stream(
        tables, "test_pairs", ["id"], MODEL_TEXT_COLUMNS, output_dir
    )
    predictions.follow(pairs).awaitTermination()
    return predictions.read()
