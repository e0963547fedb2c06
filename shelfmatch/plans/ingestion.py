"""CSV ingestion and export of judged pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmatch.sources import csv_files, schemas
from shelfmatch.sources.records import STATUS_OK, parse_judged_records
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import AppendTable, save_table
from shelfmatch.sources.workspace import materialize, resolve_output_dir

_RECORD_METADATA_SCHEMA = "record_id bigint, file_name string, status string"


def ingest_csv_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse uploaded CSV records, store the valid pairs and quarantine the rest with a reason.

    Records already stored under ``output`` are skipped, so a rerun appends only new ones.
    Returns every stored record with its status; the pair columns are null unless the status is 'ok'.
    """
    output_dir = resolve_output_dir(spark, output, "ingestion")
    pairs = AppendTable(
        spark,
        f"{output_dir}/pairs",
        f"{_RECORD_METADATA_SCHEMA}, {schemas.JUDGED_PAIRS_SCHEMA}",
    )
    quarantine = AppendTable(
        spark, f"{output_dir}/quarantine", f"{_RECORD_METADATA_SCHEMA}, record string"
    )

    records = Tables(spark, data_dir).read("csv_records")
    for table in (pairs, quarantine):
        if table.folder.versions():
            records = records.join(table.read(), "record_id", "left_anti")
    parsed = materialize(parse_judged_records(records))
    is_valid = col("status") == STATUS_OK
    pairs.write(parsed.where(is_valid).drop("record"))
    quarantine.write(
        parsed.where(~is_valid).select("record_id", "file_name", "status", "record")
    )
    return pairs.read().unionByName(
        quarantine.read().drop("record"), allowMissingColumns=True
    )


def load_csv(
    spark: SparkSession, data_dir: str, file_name: str, quarantine: str | None = None
) -> DataFrame:
    """Load a CSV of pairs in parallel, adding record numbers and starting line numbers.

    The file may be of any size and order, with or without labels, and may have multiline fields.
    A malformed record fails the job unless a ``quarantine`` path is given. Malformed records are then
    written there with their position, error and raw text, and valid records keep their numbers.
    """
    path = f"{data_dir.rstrip('/')}/{file_name}"
    schema = csv_files.resolve_pair_schema(spark, path)
    records = csv_files.read_numbered_records(
        spark, path, schema, strict=not quarantine
    )
    if quarantine:
        save_table(records.refused, quarantine)
    return records.valid.drop("file")


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training pairs as CSV and read them back as a downstream job would."""
    export_dir = f"{resolve_output_dir(spark, output, 'export')}/train_pairs"
    path = csv_files.publish_csv(
        Tables(spark, data_dir).read("train_pairs"), export_dir
    )
    return csv_files.read_files(spark, path, schemas.JUDGED_PAIRS_SCHEMA)
