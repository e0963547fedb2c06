"""Tests that each report with a SQL definition exactly matches that query's result in DuckDB."""

import duckdb
import pytest

from shelfmatch.llm import queries
from tests.llm.corpora import to_sorted_tuples


@pytest.mark.parametrize("name", queries.definitions())
def test_report_matches_sql_definition(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    report_df = getattr(queries, name)(spark, str(data_dir))
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(queries.definitions()[name])
        assert report_df.columns == expected.columns
        assert to_sorted_tuples(report_df) == to_sorted_tuples(expected.fetchall())
