"""Versioned output directories with atomic overwrites and appends.

Every write goes to a new numbered subdirectory and is committed by creating its marker in
``_complete``. An output therefore stays available while a rerun replaces it, an interrupted job
leaves the last committed version readable, and nothing is ever deleted. Each directory supports
only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct
from pyspark.sql.types import StructType

from shelfmatch.operators.lookup import broadcast_budget, estimate_row_bytes
from shelfmatch.sources import filesystem

_MARKER_DIR = "_complete"
_SNAPSHOT_LABEL = "snapshot"
_COMPACTED_LABEL_PREFIX = "pack"
_SEQUENCE_COLUMN = "_sequence"


@dataclass(frozen=True)
class Version:
    """A committed version directory. The label identifies what it was built from."""

    label: str
    path: str


class VersionedFolder:
    """Manages the versions under one output location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._known: list[Version] | None = None
        self._last_number = 0

    def claim(self) -> None:
        """Assume exclusive write access and cache the versions to avoid a listing on every write."""
        self._known, self._last_number = None, self._highest_number()
        self._known = self.versions()

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if self._known is not None:
            return list(self._known)
        names = filesystem.list_child_names(
            self.spark, f"{self.location}/{_MARKER_DIR}"
        )
        return [
            Version(name.partition("-")[2], f"{self.location}/{name}") for name in names
        ]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.location} holds no complete version")
        return versions[-1].path

    def holds(self, label: str) -> bool:
        """Return whether any committed version has the given label."""
        return any(version.label == label for version in self.versions())

    def publish(self, write_fn: Callable[[str], None], label: str = "run") -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        if self._known is None:
            self._last_number = self._highest_number()
        self._last_number += 1
        name = f"{self._last_number:08d}-{label}"
        write_fn(f"{self.location}/{name}")
        filesystem.create_marker(self.spark, f"{self.location}/{_MARKER_DIR}/{name}")
        if self._known is not None:
            self._known.append(Version(label, f"{self.location}/{name}"))
        return f"{self.location}/{name}"

    def ensure(self, label: str, write_fn: Callable[[str], None]) -> str:
        """Reuse the current version if its label matches, otherwise publish a new one."""
        versions = self.versions()
        if versions and versions[-1].label == label:
            return versions[-1].path
        return self.publish(write_fn, label)

    def _highest_number(self) -> int:
        """Return the highest version number, including uncommitted versions."""
        names = filesystem.list_child_names(self.spark, self.location)
        numbers = [name.partition("-")[0] for name in names]
        return max((int(number) for number in numbers if number.isdigit()), default=0)


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Publish the DataFrame as a new Parquet version and read it back from storage."""
    spark = df.sparkSession
    path = VersionedFolder(spark, location).publish(df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version published by :func:`save_table`."""
    return spark.read.parquet(VersionedFolder(spark, location).current())


class AppendTable:
    """An append-only Parquet table with tiered compaction.

    Every ``compact_after`` versions at one level are compacted into one version at the next. This
    limits both the number of directories per read and the number of times a row is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        compact_after: int = 16,
    ):
        self.folder = VersionedFolder(spark, location)
        self.schema = schema
        self.compact_after = compact_after

    def write(self, df: DataFrame, label: str = "run") -> None:
        """Append the rows atomically."""
        self.folder.publish(df.write.parquet, label)
        level = 0
        while (
            len(
                candidates := [
                    v for v in self._live() if _get_compaction_level(v) <= level
                ]
            )
            >= self.compact_after
        ):
            level += 1
            compacted_df = _read_versions(self.folder.spark, self.schema, candidates)
            self.folder.publish(
                compacted_df.write.parquet, f"{_COMPACTED_LABEL_PREFIX}{level}"
            )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return _read_versions(self.folder.spark, self.schema, self._live())

    def _live(self) -> list[Version]:
        """Return the live versions. A compacted version supersedes all earlier lower-level ones."""
        live_versions = []
        for version in self.folder.versions():
            while live_versions and _get_compaction_level(
                live_versions[-1]
            ) < _get_compaction_level(version):
                live_versions.pop()
            live_versions.append(version)
        return live_versions


class KeyedTable:
    """A merge-on-read Parquet table with one row per key.

    An upsert writes only the changed rows. Every ``compact_after`` upserts, the changes are compacted
    into a new snapshot, which is sorted by key to enable data skipping in :meth:`read_for`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self.folder = VersionedFolder(spark, location)
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if not self.folder.versions():
            self._snapshot(df)

    def write(self, df: DataFrame, label: str = "run") -> None:
        """Atomically upsert the rows by key."""
        versions = self.folder.versions()
        self.folder.publish(
            df.withColumn(_SEQUENCE_COLUMN, lit(len(versions))).write.parquet, label
        )
        if len(_split_at_snapshot(versions)[1]) + 1 >= self.compact_after:
            self._snapshot(self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(lambda df: df)

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest rows to join with a materialized batch. May include other keys.

        If the batch's keys fit the broadcast budget, the scan is pruned to their range and filtered
        with a semi join, so only matching rows are shuffled.
        """
        keys_df = batch_df.select(*self.key)
        leading_key = col(self.key[0])
        size_bytes, min_key, max_key = keys_df.agg(
            F.sum(estimate_row_bytes(keys_df)), F.min(leading_key), F.max(leading_key)
        ).first()
        if (size_bytes or 0) > broadcast_budget(self.folder.spark):
            return self.read()
        return self._newest(
            lambda df: df.where(leading_key.between(min_key, max_key)).join(
                broadcast(keys_df), self.key, "left_semi"
            )
        )

    def _snapshot(self, df: DataFrame) -> None:
        self.folder.publish(df.orderBy(*self.key).write.parquet, _SNAPSHOT_LABEL)

    def _newest(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        spark = self.folder.spark
        snapshot, upserts = _split_at_snapshot(self.folder.versions())
        base_df = filter_fn(_read_versions(spark, self.schema, snapshot))
        if not upserts:
            return base_df
        value_columns = [column for column in base_df.columns if column not in self.key]
        changes_df = filter_fn(
            _read_versions(spark, f"{self.schema}, {_SEQUENCE_COLUMN} int", upserts)
        )
        latest_df = (
            changes_df.groupBy(*self.key)
            .agg(max_by(struct(*value_columns), _SEQUENCE_COLUMN).alias("newest"))
            .select(*self.key, "newest.*")
        )
        if snapshot:
            latest_df = latest_df.unionByName(
                base_df.join(changes_df, self.key, "left_anti")
            )
        return latest_df.select(*base_df.columns)


def _get_compaction_level(version: Version) -> int:
    suffix = version.label.removeprefix(_COMPACTED_LABEL_PREFIX)
    return (
        int(suffix)
        if version.label.startswith(_COMPACTED_LABEL_PREFIX) and suffix.isdigit()
        else 0
    )


def _split_at_snapshot(versions: list[Version]) -> tuple[list[Version], list[Version]]:
    """Return the latest snapshot, if any, and the upserts committed after it."""
    for index in reversed(range(len(versions))):
        if versions[index].label == _SNAPSHOT_LABEL:
            return [versions[index]], versions[index + 1 :]
    return [], versions


def _read_versions(
    spark: SparkSession, schema: StructType | str, versions: list[Version]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*[version.path for version in versions])
