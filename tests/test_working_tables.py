"""Tests that long-running jobs free the disk space used by completed steps."""

from pathlib import Path

import pytest

from shelfmatch.operators.concurrency import choose_concurrency, run_concurrently
from shelfmatch.sources import workspace


def list_checkpoints(spark) -> set[Path]:
    return set(Path(workspace.get_checkpoint_dir(spark)).glob("*/rdd-*"))


def test_materialize_cleans_up_shuffle_files(spark):
    sc = spark.sparkContext
    local_dirs = sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    df = spark.range(100).repartition(3, "id").selectExpr("id % 7 AS rest").distinct()
    materialized_df = workspace.materialize(df)
    assert list_shuffle_files() <= files_before
    assert (
        sorted(materialized_df.collect())
        == sorted(df.collect())
        == [(remainder,) for remainder in range(7)]
    )


def test_run_and_store_keeps_result_and_deletes_worker_thread_checkpoints(spark):
    existing_df = workspace.materialize(spark.range(2))
    checkpoints_before = list_checkpoints(spark)

    def run_step():
        first_df, second_df = run_concurrently(
            spark, workspace.materialize, [existing_df, spark.range(2, 3)]
        )
        return first_df.union(second_df)

    result_df = workspace.run_and_store(run_step)
    assert len(list_checkpoints(spark) - checkpoints_before) == 1
    assert sorted(result_df.collect()) == [(0,), (1,), (2,)]
    assert existing_df.count() == 2


@pytest.mark.parametrize(
    ("rows", "jobs"), [(0, 6), (15_000, 6), (150_000, 2), (1_500_000, 1)]
)
def test_concurrency_decreases_as_row_count_grows(rows, jobs):
    assert choose_concurrency(rows) == jobs
