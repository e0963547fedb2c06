"""Shared streaming utilities: Parquet file sources and idempotent micro-batch writes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.sources import filesystem, schemas
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import AppendTable, KeyedTable
from shelfmatch.sources.workspace import configured, materialize, get_shuffle_partitions

_MAX_FILE_ROWS = 500_000
_FILES_PER_CORE = 4
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_as_stream(
    tables: Tables,
    table: str,
    key_columns: Sequence[str],
    columns: Sequence[str],
    location: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay columns of a stored table as a stream of multiple micro-batches, in table order.

    Spark never splits a file across batches, so the rows are first staged as files of bounded
    size. If the table has changed since the last run, only rows with new keys are appended.
    """
    spark = tables.spark
    landing_dir = f"{location}/landing"
    df = tables.read(table).select(*key_columns, *columns)
    parallelism = spark.sparkContext.defaultParallelism
    row_count = df.count()
    rows_per_file = min(max(math.ceil(row_count / min_batches), 1), _MAX_FILE_ROWS)
    marker = f"{landing_dir}/_landed/{tables.fingerprint(table)}"
    if not filesystem.exists(spark, marker):
        if filesystem.exists(spark, landing_dir):
            existing_keys = (
                spark.read.schema(df.schema).parquet(landing_dir).select(*key_columns)
            )
            df = df.join(existing_keys.distinct(), list(key_columns), "left_anti")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir, mode="append"
        )
        filesystem.create_marker(spark, marker)
    file_count = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    files_per_batch = min(
        max(file_count // min_batches, 1), _FILES_PER_CORE * parallelism
    )
    return read_parquet_stream(spark, landing_dir, table, files_per_batch).select(
        *key_columns, *columns
    )


def start(
    stream: DataFrame,
    sink: AppendTable | KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each transformed micro-batch to the sink exactly once.

    Spark replays any batch it has not committed. Sink versions are labeled with the batch ID, so
    replays are detected. Without a trigger ``interval``, such as '1 minute', the query stops once
    it has processed all available data.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if sink.folder.holds(label):
            # Upstream stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            sink.write(transform(batch_df), label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    sink.folder.claim()
    with configured(stream.sparkSession, _stream_defaults(stream.sparkSession)):
        return writer.option("checkpointLocation", f"{location}/progress").start()


def add_to_totals(totals: KeyedTable, increments: DataFrame) -> DataFrame:
    """Return updated totals for only the keys in ``increments``, summing all non-key columns."""
    sum_columns = [column for column in increments.columns if column not in totals.key]
    increments = materialize(increments)
    stored_totals = totals.read_for(increments).select(
        *totals.key, struct(*sum_columns).alias("stored")
    )
    return increments.join(stored_totals, totals.key, "left").selectExpr(
        *totals.key,
        *[f"{name} + coalesce(stored.{name}, 0) AS {name}" for name in sum_columns],
    )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults for configs unset in the session. A query copies them at startup.

    Duplicates can arrive arbitrarily late, so deduplication state never expires and is kept on
    disk. AQE does not apply to stateful operators, so the default 200 partitions would rarely fit.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
