"""Definitions of document identity, ordering, text and words shared by all operators."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import running_sums
from shelfmatch.sources import filesystem
from shelfmatch.sources.tables import SMALLEST_SPLIT
from shelfmatch.sources.workspace import store

WORD = r"[^\x20\x09-\x0D]+"

# Substituted for null ids so that they sort last.
MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning across all cores if too small to split."""
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if filesystem.get_size_bytes(spark, path) < num_cores * SMALLEST_SPLIT:
        return df.repartition(num_cores)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ordering_id() -> Column:
    """Return ``doc_id`` as a long, with nulls replaced by ``MAX_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def document_key() -> Column:
    """Return a struct of ``id`` and ``digest`` that identifies and orders documents."""
    return struct(ordering_id().alias("id"), xxhash64(text_or_empty()).alias("digest"))


def nest_input_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return docs.select(struct("*").alias("row"), *aliased)


def restore_input_columns(
    df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unnest the input columns. Each output replaces the column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in (outputs or {}).items()}
    return df.select(*columns.values())


def index_by_write_order(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and each row's 1-based ``position`` in write order.

    Spark reads files in arbitrary order, but file numbering and row indices preserve the order of
    the written table. Input that is not read directly from Parquet files is materialized first.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        metadata_columns = {
            "file": metadata["file_path"],
            "row_index": metadata["row_index"],
        }
        df = docs.select(
            "doc_id",
            "text",
            *[column.alias(name) for name, column in metadata_columns.items()],
        )
    except AnalysisException:
        return index_by_write_order(store(docs.select("doc_id", "text")))
    row_counts_df = df.groupBy("file").agg((F.max("row_index") + 1).alias("size"))
    offsets_df = running_sums(row_counts_df, ["file"], {"end": col("size")})
    position = (col("end") - col("size") + col("row_index") + 1).alias("position")
    return (
        LookupTable.measure(offsets_df, "file", "size")
        .join(df)
        .select("doc_id", "text", position)
    )
