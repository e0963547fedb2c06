"""CSV and TSV readers and writers that preserve text fields exactly.

Spark's defaults trim whitespace and escape with backslashes. These options follow RFC 4180
instead: fields with delimiters, quotes or line breaks are quoted, and quotes are doubled.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfmatch.functions.ratings import LABEL
from shelfmatch.sources import csv_splits, schemas
from shelfmatch.sources.versioned import VersionedFolder

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TSV_OPTIONS = {**CSV_OPTIONS, "header": False, "sep": "\t"}


def write_files(
    df: DataFrame, path: str, options: dict = CSV_OPTIONS, by_rating: bool = False
) -> None:
    """Write delimited files to a new directory, optionally partitioned by rating."""
    writer = (
        df.withColumn("rating", col(LABEL)).write.partitionBy("rating")
        if by_rating
        else df.write
    )
    writer.options(**options, emptyValue="", lineSep="\n").csv(path)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: dict = CSV_OPTIONS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a file or directory tree with an explicit schema, filling null strings with ''.

    For a versioned output, only the current version is read. A record that does not match the schema
    fails the job. With ``multi_line``, each file is read by a single task, which suits job output
    with many part files; use :func:`read_csv_parallel` for arbitrarily large files.
    """
    reader = spark.read.schema(schema).options(
        **options,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=not options["header"],
        recursiveFileLookup=True,
    )
    return reader.csv(_resolve_current_path(spark, path)).fillna("")


def read_csv_parallel(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Like :func:`read_files`, but split large files across tasks even with multiline fields.

    Disable ``multi_line`` if no field contains a line break, to save a scan and a materialized copy.
    """
    if not multi_line:
        return read_files(spark, path, schema, multi_line=False)
    return read_numbered_records(spark, path, schema).valid.drop(
        *csv_splits.POSITION_COLUMNS
    )


def read_numbered_records(
    spark: SparkSession, path: str, schema: StructType, strict: bool = True
) -> csv_splits.Records:
    """Read records like :func:`read_csv_parallel`, prepending ``file``, ``record_no`` and ``line_no``."""
    return csv_splits.read_records(
        spark, _resolve_current_path(spark, path), schema, strict
    )


def read_pairs(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV of raw, cleaned or augmented pairs."""
    return read_csv_parallel(
        spark, path, resolve_pair_schema(spark, path, required_columns), multi_line
    )


def resolve_pair_schema(
    spark: SparkSession, path: str, required_columns: Sequence[str] = ()
) -> StructType:
    """Validate the CSV header and return the matching pair schema fields in header order."""
    full_schema = StructType.fromDDL(schemas.PAIR_FILE_SCHEMA)
    lines = spark.read.text(
        _resolve_current_path(spark, path), recursiveFileLookup=True
    )
    header = lines.where("_metadata.file_block_start = 0").first()
    column_names = next(csv.reader([header.value])) if header else full_schema.names
    if unknown := [name for name in column_names if name not in full_schema.names]:
        raise ValueError(f"{path} has the unknown columns {unknown}")
    if missing := [name for name in required_columns if name not in column_names]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return StructType([full_schema[name] for name in column_names])


def publish_csv(df: DataFrame, output_dir: str, by_rating: bool = False) -> str:
    """Replace the CSV output in ``output_dir`` with a new version and return that version's path."""
    folder = VersionedFolder(df.sparkSession, output_dir)
    return folder.publish(lambda path: write_files(df, path, by_rating=by_rating))


def publish_report(summary: DataFrame, output_dir: str) -> str:
    """Publish a small summary as a single sorted, human-readable CSV file."""
    return publish_csv(
        summary.repartition(1).sortWithinPartitions(*summary.columns), output_dir
    )


def _resolve_current_path(spark: SparkSession, path: str) -> str:
    versions = VersionedFolder(spark, path).versions()
    return versions[-1].path if versions else path
