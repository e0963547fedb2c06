"""Incremental jobs that merge the judgment feed into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from shelfmatch.operators.judgments import JudgmentStore, TermCountStore
from shelfmatch.operators.tfidf import document_count, smooth_idf
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.workspace import resolve_output_dir


def merge_judgments(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the feed into the stored judged pairs, in batches by arrival time.

    Keeps the latest judgment per pair regardless of arrival order. A rerun skips completed batches.
    """
    tables = Tables(spark, data_dir)
    store = JudgmentStore(spark, resolve_output_dir(spark, output, "judgments"))
    store.initialize(tables.train_pairs())

    feed = tables.read("judgment_feed")
    arrival_micros = unix_micros("received_at")
    min_arrival, max_arrival = (
        value or 0
        for value in feed.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    interval = (max_arrival - min_arrival) // batches + 1
    for start in range(min_arrival, max_arrival + 1, interval):
        batch_id = f"{tables.fingerprint('judgment_feed')}_{start}_{interval}"
        if not store.pairs.folder.holds(batch_id):
            bounds = (
                timestamp_micros(lit(bound)) for bound in (start, start + interval - 1)
            )
            store.merge(feed.where(col("received_at").between(*bounds)), batch_id)
    return store.pairs.read()


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None, min_df: int = 7
) -> DataFrame:
    """Update stored document frequencies from the feed and report added, kept and dropped terms.

    ``df_before`` is the document frequency at the time the store was created.
    """
    tables = Tables(spark, data_dir)
    store = TermCountStore(
        spark, resolve_output_dir(spark, output, "term-counts"), tables.stop_words()
    )
    store.initialize(tables.train_pairs())
    store.refresh(tables.read("judgment_feed"))

    was_in_vocab = col("initial_df") >= min_df
    is_in_vocab = col("df") >= min_df
    idf = smooth_idf(col("df"), document_count(store.texts.read()))
    return (
        store.counts.read()
        .where(was_in_vocab | is_in_vocab)
        .select(
            "term",
            col("initial_df").alias("df_before"),
            col("df").alias("df_after"),
            when(is_in_vocab, idf).alias("idf"),
            when(~is_in_vocab, "dropped")
            .when(was_in_vocab, "kept")
            .otherwise("added")
            .alias("status"),
        )
    )
