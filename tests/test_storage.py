"""Tests for versioned outputs, CSV files, the workspace and size-aware lookup joins."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from shelfmatch.operators.lookup import LookupTable
from shelfmatch.plans import ingestion
from shelfmatch.sources import csv_files, workspace
from shelfmatch.sources.tables import Tables
from shelfmatch.sources.versioned import (
    AppendTable,
    KeyedTable,
    VersionedFolder,
    load_table,
    save_table,
)
from tests.support import assert_same_rows, collect_rows


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    save_table(spark.range(5), str(tmp_path))
    save_table(spark.range(2), str(tmp_path))

    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        VersionedFolder(spark, str(tmp_path)).publish(write_then_fail)
    assert load_table(spark, str(tmp_path)).count() == 2
    assert save_table(spark.range(3), str(tmp_path)).count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], compact_after=2
    )
    assert table.read().count() == 0
    expected = {}
    for step, value in enumerate([1, None, 3, 4, None]):
        table.write(
            spark.range(step, step + 3).withColumn("value", lit(value).cast("int"))
        )
        expected |= dict.fromkeys(range(step, step + 3), value)
        assert_same_rows(table.read(), list(expected.items()))
    assert [version.label for version in table.folder.versions()].count("snapshot") == 2


def test_append_table_uses_tiered_compaction(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", compact_after=2)
    for step in range(7):
        table.write(spark.range(step, step + 1, numPartitions=1), f"batch{step}")
        assert sorted(row.id for row in table.read().collect()) == list(range(step + 1))
    labels = {
        path.split("/")[-2].partition("-")[2] for path in table.read().inputFiles()
    }
    assert labels == {"pack2", "pack1", "batch6"} and table.folder.holds("batch0")


def test_read_for_small_batch_filters_table_before_any_shuffle(
    spark, tmp_path, as_if_large, capsys
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.initialize(spark.range(1_000).selectExpr("id", "id AS value"))
    batch_df = spark.range(500, 505, 2).checkpoint()
    as_if_large()
    table.read_for(batch_df).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(id,500)" in plan
        and "LeftSemi" in plan
        and ") Exchange" not in plan
    )

    table.write(spark.range(502, 510).selectExpr("id", "-id AS value"))
    assert_same_rows(table.read_for(batch_df), [(500, 500), (502, -502), (504, -504)])
    as_if_large(budget=1)
    assert table.read_for(batch_df).count() == 1_000


def test_ingestion_is_incremental_and_idempotent(spark, tiny, tmp_path):
    initial_dataset = tiny.changed(tmp_path / "early", lambda _, table: table[:30])
    output = str(tmp_path / "output")
    assert (
        ingestion.ingest_csv_records(spark, initial_dataset.path, output).count() == 30
    )
    expected = collect_rows(ingestion.ingest_csv_records(spark, tiny.path))
    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_csv_records(spark, tiny.path, output), expected
        )

    paths = [
        version.path
        for version in VersionedFolder(spark, f"{output}/quarantine").versions()
    ]
    raw_records = tiny.by_id("csv_records", "record_id")
    rejected = [row for row in expected if row["status"] != "ok"]
    assert_same_rows(
        spark.read.parquet(*paths),
        [
            (*list(row.values())[:3], raw_records[row["record_id"]]["record"])
            for row in rejected
        ],
    )


def test_reads_tables_from_csv_files(spark, tiny, tmp_path):
    pairs_df = Tables(spark, tiny.path).read("test_pairs")
    csv_files.write_files(pairs_df, f"{tmp_path}/test_pairs.csv")
    assert_same_rows(
        Tables(spark, tmp_path).test_pairs(), collect_rows(pairs_df.fillna(""))
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_output_dir_is_under_checkpoint_dir(spark):
    assert workspace.resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_oversized_lookup_broadcasts_hot_keys_and_shuffle_joins_the_rest(
    spark, as_if_large, how
):
    as_if_large(budget=500)
    lookup_df = spark.range(200).selectExpr("id AS key", "id * 2 AS value")
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = LookupTable.measure(lookup_df, "key", usage=df)
    assert [row.key for row in lookup.head.collect()] == [7]
    assert_same_rows(lookup.join(df, how), collect_rows(df.join(lookup_df, "key", how)))


def test_rolling_checkpoint_keeps_only_latest_result(spark):
    checkpoint_dir = Path(workspace.get_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.rglob("part-*"))
    initial_df = workspace.store(spark.range(3))
    checkpoint = workspace.RollingCheckpoint()

    def double_ids(df):
        return workspace.materialize(workspace.store(df.selectExpr("2 * id AS id")))

    result_df = checkpoint.advance(
        double_ids, checkpoint.advance(double_ids, initial_df)
    )
    assert_same_rows(result_df.union(initial_df), [(0,), (4,), (8,), (0,), (1,), (2,)])
    assert (
        len(
            {file.parent for file in set(checkpoint_dir.rglob("part-*")) - files_before}
        )
        == 2
    )
