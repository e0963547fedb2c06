"""Streaming metrics for search quality and model quality.

Both monitors store additive aggregates that are updated incrementally. Each micro-batch is
aggregated by key first and updates only the affected rows. Ratios are computed at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.ratings import LABEL, RATINGS
from shelfmatch.operators import agreement
from shelfmatch.operators.similarity import ThresholdModel
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import KeyedTable, VersionedFolder
from shelfmatch.sources.workspace import resolve_output_dir
from shelfmatch.streaming import runner

_RATING_COUNT_EXPRS = {
    f"n_rating_{rating}": f"count_if(prediction = {rating})" for rating in RATINGS
}


class QuerySatisfaction:
    """Tracks per-query counts of the ratings predicted by the cosine threshold model."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.model = VersionedFolder(spark, f"{location}/model")
        count_fields = ", ".join(f"{name} bigint" for name in _RATING_COUNT_EXPRS)
        schema = f"query string, {count_fields}, cosine_sum double"
        self.totals = KeyedTable(spark, f"{location}/totals", schema, ["query"])

    def train_once(self, tables: Tables) -> None:
        """Fit and save the vocabulary and thresholds, unless a saved model already exists."""

        def fit_and_save(path: str) -> None:
            ThresholdModel.fit(tables.train_pairs(), tables.stop_words()).save(path)

        self.model.ensure("trained", fit_and_save)

    def follow(
        self, pairs_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that scores and aggregates search results."""
        model = ThresholdModel.load(self.spark, self.model.current())
        rating_counts = [
            expr(sql).alias(name) for name, sql in _RATING_COUNT_EXPRS.items()
        ]

        def update_totals(batch_df: DataFrame) -> DataFrame:
            predictions_df = model.predict(batch_df, ["id", "query"])
            increments_df = predictions_df.groupBy("query").agg(
                *rating_counts, F.sum("cosine").alias("cosine_sum")
            )
            return runner.add_to_totals(self.totals, increments_df)

        results_df = pairs_df.where("query IS NOT NULL").select(
            "id", "query", "product_title"
        )
        return runner.start(
            results_df, self.totals, update_totals, self.location, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current rating counts and mean cosine similarity for each query."""
        mean_expr = f"cosine_sum / ({' + '.join(_RATING_COUNT_EXPRS)}) AS mean_cosine"
        return self.totals.read().selectExpr("query", *_RATING_COUNT_EXPRS, mean_expr)


class DailyAgreement:
    """Tracks errors, RMSE and kappa per model and UTC day. Late rows update their event-time day."""

    KEY = ("model", "scored_day")

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        sum_fields = ", ".join(f"{name} bigint" for name in agreement.SUM_EXPRESSIONS)
        schema = f"model string, scored_day date, {sum_fields}"
        self.totals = KeyedTable(spark, f"{location}/totals", schema, self.KEY)

    def follow(
        self, predictions_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of scored pairs, deduplicated by id and model."""
        day_expr = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400))) AS scored_day"
        deduplicated_df = (
            predictions_df.where(agreement.has_valid_ratings() & isnotnull("scored_at"))
            .selectExpr("id", "model", LABEL, "prediction", day_expr)
            .dropDuplicates(["id", "model"])
        )
        daily_totals_df = agreement.tally(deduplicated_df, self.KEY)
        return runner.start(
            daily_totals_df, self.totals, lambda df: df, self.location, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each model and day."""
        return agreement.scores_from_sums(self.totals.read(), self.KEY)


def stream_query_satisfaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the test pairs through the cosine threshold model and maintain per-query totals."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "satisfaction-stream")
    monitor = QuerySatisfaction(spark, output_dir)
    monitor.train_once(tables)
    pairs_df = runner.replay_as_stream(
        tables, "test_pairs", ["id"], ["query", "product_title"], output_dir
    )
    monitor.follow(pairs_df).awaitTermination()
    return monitor.read()


def stream_daily_agreement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the log of scored pairs and compute daily metrics for each model."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "agreement-stream")
    monitor = DailyAgreement(spark, output_dir)
    columns = [LABEL, "prediction", "scored_at"]
    predictions_df = runner.replay_as_stream(
        tables, "scored_pairs", ["id", "model"], columns, output_dir
    )
    monitor.follow(predictions_df).awaitTermination()
    return monitor.read()
