"""Helpers for reading sample tables without Spark and comparing results."""

import math
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmatch.cli import jobs
from shelfmatch.definitions import sql_definitions
from shelfmatch.sources.schemas import TABLE_SCHEMAS
from shelfmatch.sources.versioned import VersionedFolder


class Sample:
    """A directory of Parquet tables that can also be read as lists of dicts."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def of_rows(cls, folder: Path, tables: dict[str, list[tuple]]) -> "Sample":
        """Write the given rows, leaving all other tables empty. Requires an active SparkSession."""
        for name, ddl in TABLE_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return cls(folder)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def by_id(self, name: str, key: str = "id") -> dict:
        return {row[key]: row for row in self.rows(name)}

    def stop_words(self, list_name: str | None = None) -> frozenset[str]:
        rows = self.rows("stop_words")
        return frozenset(
            row["word"] for row in rows if list_name in (None, row["list_name"])
        )

    def changed(self, folder: Path, transform) -> "Sample":
        """Copy the dataset to ``folder``, applying ``transform(name, table)`` to each table."""
        folder.mkdir(exist_ok=True)
        for name in TABLE_SCHEMAS:
            pq.write_table(
                transform(name, self.table(name)), folder / f"{name}.parquet"
            )
        return Sample(folder)

    def reversed(self, folder: Path) -> "Sample":
        return self.changed(folder, lambda _, table: table[::-1])


def submit_jobs(run_job, names) -> dict[str, Future]:
    """Run small jobs concurrently and return futures holding each job's result or exception."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys)
        ].append(row)
    return dict(groups)


def read_published_csv(spark, location) -> list[dict]:
    """Read the rows of a published CSV output, inferring the schema."""
    path = VersionedFolder(spark, str(location)).current()
    return collect_rows(
        spark.read.csv(path, header=True, inferSchema=True, escape='"', multiLine=True)
    )


def assert_same_rows(actual, expected: list, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, within float tolerance. Expected rows are dicts or tuples."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    left, right = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(left) == len(right)
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def assert_matches_reference_sql(spark, dataset: Sample, job_name: str) -> None:
    """Assert that the job's output matches its SQL definition run in DuckDB."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{dataset.path}/{table}.parquet'"
            )
        expected = conn.sql(sql_definitions()[job_name]).to_arrow_table()
    actual = jobs()[job_name](spark, dataset.path)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | tuple)])


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
