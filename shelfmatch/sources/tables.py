"""Readers for the input tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmatch.functions.ratings import is_rating
from shelfmatch.functions.vectors import is_valid_vector
from shelfmatch.sources import csv_files, filesystem, schemas
from shelfmatch.sources.stop_words import StopWords

# Spark's minimum file split size, in bytes.
SMALLEST_SPLIT = 4 << 20


class Tables:
    """Reads ``NAME.parquet``, falling back to ``NAME.csv``, with the table's declared schema.

    A table's files are listed once, so all steps of a job see the same rows. Disable ``multi_line``
    for CSV tables without embedded newlines to save one scan.
    """

    def __init__(self, spark: SparkSession, folder: str, multi_line: bool = True):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.multi_line = multi_line
        self._stop_lists: dict[str | None, StopWords] = {}
        self._scans: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    def read(self, name: str) -> DataFrame:
        """Return all rows of a table, including duplicates."""
        if name not in self._scans:
            location = self._location(name)
            schema = schemas.TABLE_SCHEMAS[name]
            if location.endswith(".csv"):
                self._scans[name] = csv_files.read_csv_parallel(
                    self.spark, location, StructType.fromDDL(schema), self.multi_line
                )
            else:
                self._scans[name] = self.spark.read.schema(schema).parquet(location)
        return self._scans[name]

    def read_spread(self, name: str, *key: str) -> DataFrame:
        """Like :meth:`read`, but repartition across all cores if the table is too small to split."""
        if name not in self._sizes:
            self._sizes[name] = filesystem.get_size_bytes(
                self.spark, self._location(name)
            )
        cores = self.spark.sparkContext.defaultParallelism
        if self._sizes[name] < cores * SMALLEST_SPLIT:
            return self.read(name).repartition(cores, *key)
        return self.read(name)

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes whenever any of the tables is rewritten."""
        return filesystem.fingerprint(
            [
                filesystem.get_fingerprint(self.spark, self._location(name))
                for name in names
            ]
        )

    def train_pairs(self) -> DataFrame:
        """Return the judged pairs, deduplicated by id. Rows sharing an id are exact duplicates."""
        return self.read_spread("train_pairs", "id").dropDuplicates(["id"])

    def rated_pairs(self) -> DataFrame:
        """Return the judged pairs with a valid rating, deduplicated by id."""
        return (
            self.read_spread("train_pairs", "id")
            .where(is_rating())
            .dropDuplicates(["id"])
        )

    def test_pairs(self) -> DataFrame:
        """Return the unlabeled pairs to score."""
        return self.read_spread("test_pairs", "id")

    def scored_pairs(self, condition: Column) -> DataFrame:
        """Return the logged predictions matching ``condition``, deduplicated by id and model."""
        return (
            self.read("scored_pairs").where(condition).dropDuplicates(["id", "model"])
        )

    def rated_vectors(self) -> DataFrame:
        """Return the valid dense pair vectors that also have a valid rating."""
        has_valid_features = is_valid_vector("features", schemas.PAIR_VECTOR_DIM)
        return self.read("pair_vectors").where(is_rating() & has_valid_features)

    def word_vectors(self) -> DataFrame:
        """Return the valid word vectors."""
        return self.read("word_vectors").where(
            is_valid_vector("vector", schemas.WORD_VECTOR_DIM)
        )

    def stop_words(self, list_name: str | None = None) -> StopWords:
        """Return the named stop word list, or the union of all lists if no name is given."""
        if list_name not in self._stop_lists:
            words_df = self.read("stop_words")
            selected_df = (
                words_df.where(col("list_name") == list_name) if list_name else words_df
            )
            self._stop_lists[list_name] = StopWords.of(selected_df)
        return self._stop_lists[list_name]

    def _location(self, name: str) -> str:
        parquet_path = f"{self.folder}/{name}.parquet"
        csv_path = f"{self.folder}/{name}.csv"
        if not filesystem.exists(self.spark, parquet_path) and filesystem.exists(
            self.spark, csv_path
        ):
            return csv_path
        return parquet_path


def union_with_source(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test rows, tagged with a leading ``source`` column."""
    return train.select(lit("train").alias("source"), "*").unionByName(
        test.select(lit("test").alias("source"), "*"), allowMissingColumns=True
    )
