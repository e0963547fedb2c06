"""Tests for suffix-array deduplication against a brute-force sliding-window scan."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shelfmatch.llm import queries
from shelfmatch.llm.repeats.removal import Layout, remove_repeats
from shelfmatch.llm.repeats.shards import repartition_by_size, suffix_array
from tests.llm.corpora import (
    to_sorted_tuples,
    sort_distinct_documents,
    generate_text,
    load_sample_rows,
    table,
    with_edge_case_rows,
)

SINGLE_ARRAY_LAYOUT = Layout(
    common_above=0, shard_bytes=1, block_bytes=3_000, range_records=900
)
UNSHARDED_LAYOUT = Layout(combine=False, block_bytes=3_000, range_records=900)
MULTI_SHARD_LAYOUT = Layout(
    common_above=3, shard_bytes=700, block_bytes=2_000, range_records=400
)


def brute_force(documents, length):
    """Return the removed spans and retained bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in documents:
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = True
            seen.add(data[start : start + length])
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id, text] = (
            spans.tolist(),
            np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
        )
    return results


def assert_matches_brute_force(spark, rows, length, layout):
    expected = brute_force(sort_distinct_documents(spark, rows), length)
    actual = remove_repeats(table(spark, rows), length, layout).collect()
    assert to_sorted_tuples(
        (r.doc_id, [list(s) for s in r.removed_spans], r.kept_bytes) for r in actual
    ) == (to_sorted_tuples((row[0], *expected[row]) for row in rows))
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in actual)
    assert {row.key for row in actual} == {"extra"}


def make_overlapping_texts():
    original = generate_text(1, 150)
    passage = generate_text(2, 30)
    edited = [
        original[:offset] + "~" + original[offset + 1 :]
        for offset in range(90, 800, 130)
    ]
    with_passage = [
        generate_text(10 + n, 20) + passage + generate_text(30 + n, 9) for n in range(6)
    ]
    edge_cases = [
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        "é" * 120,
        "ab" * 70,
        "\x00" * 130,
    ]
    return [
        original,
        original,
        *edited,
        *with_passage,
        passage[:70],
        passage[70:],
        *edge_cases,
    ]


@given(st.lists(st.integers(1, 3), max_size=70))
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "layout", [Layout(), SINGLE_ARRAY_LAYOUT, UNSHARDED_LAYOUT, MULTI_SHARD_LAYOUT]
)
def test_every_layout_removes_the_same_bytes(spark, layout):
    assert_matches_brute_force(
        spark, with_edge_case_rows(make_overlapping_texts()), 100, layout
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_with_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 400))) for _ in range(20)]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts), length, SINGLE_ARRAY_LAYOUT
    )


def test_handles_very_long_texts_and_many_duplicates(spark):
    long_text = generate_text(3, 60_000)
    texts = [
        long_text,
        "a" * 300_000,
        long_text[100_000:250_000] + "!" + long_text[:40_000],
    ]
    texts += [generate_text(4, 40)] * 200
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, Layout())


def test_repartition_balances_bytes_and_splits_only_hot_keys(spark):
    is_common = "id % 100 = 0"
    regions_df = spark.range(40_000).selectExpr(
        "id",
        "id AS digest",
        "0 AS start",
        f"if({is_common}, 16000, 100) AS size",
        f"xxhash64(if({is_common}, -1, id div 4)) AS home",
        f"{is_common} AS is_common",
    )
    partitioned_pdf = (
        repartition_by_size(regions_df)
        .withColumn("part", spark_partition_id())
        .toPandas()
    )
    sizes = partitioned_pdf.groupby("part")["size"].sum()
    assert (
        len(partitioned_pdf) == 40_000
        and len(sizes) == 4
        and sizes.max() < 1.3 * sizes.mean()
    )
    assert (
        partitioned_pdf[~partitioned_pdf.is_common]
        .groupby("home")["part"]
        .nunique()
        .max()
        == 1
    )


def test_text_is_decoded_from_retained_bytes(spark):
    rows = [(1, "abcé"), (2, "xabcè"), (3, None)]
    result_df = remove_repeats(table(spark, rows), length=4).select("doc_id", "text")
    assert to_sorted_tuples(result_df) == [(1, "abcé"), (2, "x�"), (3, None)]


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def test_report_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = brute_force(load_sample_rows(data_dir), 100)
    report_df = queries.repeated_passages(spark, str(data_dir)).select(
        "doc_id", "n_spans", "kept_sha256"
    )
    assert to_sorted_tuples(report_df) == to_sorted_tuples(
        (doc_id, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for (doc_id, _), (spans, retained_bytes) in expected.items()
    )
