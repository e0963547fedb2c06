"""Streaming text cleaning for incoming judgments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.functions.ratings import LABEL
from shelfmatch.operators.cleaning import CleaningMode, TextCleaner
from shelfmatch.sources.schemas import CLEAN_COLUMNS, CLEAN_TEXT_SCHEMA, TEXT_COLUMNS
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import AppendTable
from shelfmatch.sources.workspace import resolve_output_dir
from shelfmatch.streaming import runner

_PASSTHROUGH_COLUMNS = ("feed_id", "id", LABEL)


class CleanJudgments:
    """The modelling table of cleaned judgments, deduplicated by ``feed_id``. Late data is kept."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        schema = f"feed_id bigint, id bigint, {LABEL} int, {CLEAN_TEXT_SCHEMA}"
        self.table = AppendTable(spark, f"{location}/judgments", schema)

    def follow(
        self,
        feed_df: DataFrame,
        cleaner: TextCleaner,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query that cleans and appends judgments."""

        def clean_batch(batch_df: DataFrame) -> DataFrame:
            return cleaner.clean(batch_df, CleaningMode.FOR_MODEL).select(
                *_PASSTHROUGH_COLUMNS, *CLEAN_COLUMNS
            )

        deduplicated_df = feed_df.select(
            *_PASSTHROUGH_COLUMNS, *TEXT_COLUMNS
        ).dropDuplicates(["feed_id"])
        return runner.start(
            deduplicated_df, self.table, clean_batch, self.location, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the judgments cleaned so far."""
        return self.table.read()


def stream_clean_judgments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the judgment feed, clean it and append it to the modelling table."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "clean-stream")
    feed_df = runner.replay_as_stream(
        tables, "judgment_feed", ["feed_id"], ["id", LABEL, *TEXT_COLUMNS], output_dir
    )
    judgments = CleanJudgments(spark, output_dir)
    judgments.follow(feed_df, TextCleaner.from_tables(tables)).awaitTermination()
    return judgments.read()
