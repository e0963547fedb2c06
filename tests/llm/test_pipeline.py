"""Tests for each stage of the corpus pipeline."""

import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmatch.llm.documents import read_table
from shelfmatch.sources.workspace import get_checkpoint_dir, store
from tests.llm import test_line_dedup, test_simhash
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)


@pytest.fixture(scope="module")
def outputs(spark, data_root):
    """Return the sample documents followed by each stage's output rows, sorted by doc_id."""
    data_dir = str(data_root / "sf0.01")
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [sorted(df.collect(), key=lambda row: row.doc_id) for df in stage_dfs]


def texts(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_quality_filter_agrees_with_labels(spark, data_root, outputs):
    retained_ids = {row.doc_id for row in outputs[1]}
    eligible_ids = {
        row.doc_id for row in outputs[0] if len(split_words(row.text)) >= 20
    }
    labels = read_table(spark, data_root / "sf0.01", "labels").collect()
    correct = [
        (row.doc_id in retained_ids) == row.quality
        for row in labels
        if row.doc_id in eligible_ids
    ]
    assert set(outputs[1]) < set(outputs[0]) and sum(correct) > 0.98 * len(correct)


def test_removes_duplicate_lines(outputs):
    expected = test_line_dedup.brute_force(texts(outputs[1]), 3)
    assert texts(outputs[2]) == [
        (doc_id, text)
        for (doc_id, _), (text, _, _) in expected.items()
        if split_words(text)
    ]
    assert all(row.n_chars == len(row.text) for row in outputs[2])


def test_keeps_first_document_per_near_duplicate_group(outputs):
    groups = test_simhash.expected_groups(texts(outputs[2]))
    assert [row.doc_id for row in outputs[3]] == sorted({root for _, _, root in groups})


def test_mixing_fills_word_budget(outputs):
    input_words, output_words = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[3:5]
    )
    original_texts = dict(texts(outputs[3]))
    sources = {row.source for row in outputs[3]}
    assert 1.5 * input_words - len(sources) < output_words <= 1.5 * input_words
    assert max(Counter(row.doc_id for row in outputs[4]).values()) == 2
    truncated_rows = set(outputs[4]) - set(outputs[3])
    assert len(truncated_rows) == len({row.source for row in truncated_rows})
    assert all(
        original_texts[row.doc_id].startswith(row.text) for row in truncated_rows
    )


def test_tokenization_round_trips_every_mixed_row(outputs):
    assert to_sorted_tuples(
        (row.doc_id, row.decoded_sha256) for row in outputs[5]
    ) == to_sorted_tuples(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs[4]
    )


def test_tokenized_positions_preserve_mix_order(spark, as_if_large):
    as_if_large()
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "abc"[doc_id % 3])
        for doc_id in range(200)
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, table(spark, rows, ", source string"), ""
    )
    expected = list(enumerate((row.doc_id for row in mixed_df.collect()), 1))
    for docs_df in (store(mixed_df), mixed_df):
        encoded_df = corpus_pipeline.tokenize(spark, docs_df, "")
        assert (
            sorted(map(tuple, encoded_df.select("position", "doc_id").collect()))
            == expected
        )


@pytest.mark.filterwarnings("ignore::shelfmatch.llm.labels.MissingClass")
@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", [3]),
        ("line_dedup", [1, 2, 3]),
        ("simhash_near_dedup", [1, 3]),
        ("source_mixing", [3, 3]),
        ("byte_level_bpe", [1, 2, 3]),
    ],
)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, tmp_path, name, survivors
):
    long_text = generate_text(7, 150_000)
    docs_df = table(
        spark, [(1, None, "s"), (2, "", None), (3, long_text, "s")], ", source string"
    )
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == survivors
    text_and_digest = (long_text, hashlib.sha256(long_text.encode()).hexdigest())
    assert any(value in text_and_digest for row in rows for value in row)


@pytest.mark.filterwarnings("ignore::shelfmatch.llm.labels.MissingClass")
@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, is_empty):
    rows = (
        []
        if is_empty
        else [
            (*row, None)
            for row in with_edge_case_rows([generate_text(1, 40), generate_text(2, 40)])
        ]
    )
    table(spark, rows, ", source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert (
        len(
            {
                file.parent
                for file in set(checkpoint_dir.rglob("part-*")) - existing_files
            }
        )
        == 1
    )
    assert result_df.count() == (0 if is_empty else 6)
    expected_ids = [] if is_empty else [(-1,), (-1,), (-4,), (None,)]
    assert to_sorted_tuples(result_df.distinct().select("doc_id")) == expected_ids
