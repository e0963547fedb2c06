"""Stores for judged pairs and term counts, updated incrementally from a judgment feed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from shelfmatch.functions.ratings import is_rating
from shelfmatch.operators.concurrency import run_concurrently
from shelfmatch.operators.tfidf import SIDES, document_frequencies
from shelfmatch.sources import schemas
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.versioned import KeyedTable, VersionedFolder
from shelfmatch.sources.workspace import materialize

_RECENCY_COLUMNS = ("judged_at", "feed_id")
_RECENCY_SCHEMA = "feed_id bigint, judged_at timestamp"
_NULL_RECENCY_EXPRS = ("bigint(NULL) AS feed_id", "timestamp(NULL) AS judged_at")


def rejection_reason() -> Column:
    """Return the reason a judgment is invalid, or null if it is valid."""
    return when(~coalesce(is_rating(), lit(False)), "bad_rating").when(
        isnull("judged_at"), "no_judged_at"
    )


def get_newer_judgments(
    feed: DataFrame, table: KeyedTable, old_cols: Iterable[str]
) -> DataFrame:
    """Return the latest valid judgment for each id, if it is newer than the stored row.

    Judgments are ordered by ``judged_at``, then ``feed_id``, so arrival order and duplicates have
    no effect. The ``old`` struct holds the ``old_cols`` of the stored row and is null for a new id.
    No other stored value columns are read.
    """
    columns = StructType.fromDDL(table.schema).names
    value_cols = [
        column for column in columns if column in feed.columns and column != "id"
    ]
    recency = struct(*_RECENCY_COLUMNS)
    latest_df = materialize(
        feed.where(rejection_reason().isNull())
        .groupBy("id")
        .agg(max_by(struct(*value_cols), recency).alias("latest"))
        .select("id", "latest.*")
    )
    stored_df = table.read_for(latest_df)
    old_df = stored_df.select(
        "id", recency.alias("old_stamp"), struct(*old_cols).alias("old")
    )
    is_newer = isnull("old_stamp.judged_at") | (recency > col("old_stamp"))
    return latest_df.join(old_df, "id", "left").where(is_newer).drop("old_stamp")


class JudgmentStore:
    """Stores the latest judgment for each pair and quarantines invalid feed rows."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{schemas.JUDGED_PAIRS_SCHEMA}, {_RECENCY_SCHEMA}, outcome string"
        self.pairs = KeyedTable(spark, f"{location}/pairs", schema, ["id"])
        rejected_schema = f"{schemas.TABLE_SCHEMAS['judgment_feed']}, reason string"
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", rejected_schema, ["feed_id"]
        )

    def initialize(self, pairs: DataFrame) -> None:
        """Initialize the store from deduplicated judged pairs, unless it already exists."""
        self.pairs.initialize(
            pairs.selectExpr("*", *_NULL_RECENCY_EXPRS, "'kept' AS outcome")
        )

    def merge(self, batch: DataFrame, label: str = "batch") -> None:
        """Upsert a batch from the feed. This operation is idempotent."""
        rejected_df = batch.withColumn("reason", rejection_reason()).where(
            "reason IS NOT NULL"
        )
        steps = [
            lambda: self.quarantine.write(
                rejected_df.dropDuplicates(["feed_id"]), label
            ),
            lambda: get_newer_judgments(batch, self.pairs, ["outcome"]),
        ]
        _, changes = run_concurrently(batch.sparkSession, lambda step: step(), steps)
        outcome = expr(
            "if(old IS NULL OR old.outcome = 'inserted', 'inserted', 'updated')"
        )
        self.pairs.write(changes.withColumn("outcome", outcome).drop("old"), label)


class TermCountStore:
    """Stores the document frequency of every term, with no minimum count, and the source texts.

    A refresh first records the changed pairs and their old texts in a write-ahead log. The entry is
    then applied at most once to each of the counts and texts tables, so an interruption between
    steps loses no data.
    """

    def __init__(self, spark: SparkSession, location: str, stop_words: StopWords):
        texts_schema = (
            f"id bigint, query string, product_title string, {_RECENCY_SCHEMA}"
        )
        self.stop_words = stop_words
        self.texts = KeyedTable(spark, f"{location}/texts", texts_schema, ["id"])
        self.counts = KeyedTable(
            spark,
            f"{location}/counts",
            "term string, initial_df bigint, df bigint",
            ["term"],
        )
        self.log = VersionedFolder(spark, f"{location}/log")

    def initialize(self, pairs: DataFrame) -> None:
        """Compute initial term counts from deduplicated pairs, unless the store already exists."""
        self.texts.initialize(
            pairs.selectExpr("id", *SIDES.values(), *_NULL_RECENCY_EXPRS)
        )
        counts = document_frequencies(self.texts.read(), self.stop_words)
        self.counts.initialize(counts.selectExpr("term", "df AS initial_df", "df"))

    def refresh(self, feed: DataFrame) -> None:
        """Incrementally update term counts for the pairs that the feed inserts or updates."""
        self._catch_up()
        changes = materialize(get_newer_judgments(feed, self.texts, SIDES.values()))
        if not changes.isEmpty():
            self.log.publish(changes.write.parquet)
            self._catch_up()

    def _catch_up(self) -> None:
        """Apply the latest log entry if it is still pending.

        Earlier entries need no replay because each was applied before the next was written.
        """
        log_entries = self.log.versions()
        label = f"refresh{len(log_entries)}"
        if not log_entries or self.texts.folder.holds(label):
            return
        changes = self.log.spark.read.parquet(log_entries[-1].path)
        if not self.counts.folder.holds(label):
            added = changes.selectExpr(*SIDES.values(), "1 AS sign")
            removed = changes.where("old IS NOT NULL").selectExpr("old.*", "-1 AS sign")
            deltas = document_frequencies(
                added.union(removed), self.stop_words, col("sign")
            )
            deltas = materialize(
                deltas.withColumnRenamed("df", "delta").where("delta != 0")
            )
            updated_counts = (
                deltas.join(self.counts.read_for(deltas), "term", "left")
                .fillna(0)
                .selectExpr("term", "initial_df", "df + delta AS df")
            )
            self.counts.write(updated_counts, label)
        self.texts.write(changes.drop("old"), label)
