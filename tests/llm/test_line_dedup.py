"""Tests for line deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfmatch.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tests.llm.corpora import (
    to_sorted_tuples,
    sort_distinct_documents,
    table,
    with_edge_case_rows,
    split_words,
)


def brute_force(documents, window):
    seen, results = set(), {}
    for doc_id, text in documents:
        lines, removed = text.split("\n") if text else [], set()
        for start in range(len(lines) - window + 1):
            content = "\n".join(lines[start : start + window])
            if content in seen and split_words(content):
                removed.update(range(start, start + window))
            seen.add(content)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            deduplicated if removed else text,
            len(lines),
            len(removed),
        )
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force_on_random_and_edge_case_texts(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "é", "", " ", "a\r", "ab"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(120)]
    long_text = "\n".join(str(i % 20_000 * (i % 7 > 0)) for i in range(50_000))
    rows = with_edge_case_rows([*texts, long_text])
    expected = brute_force(sort_distinct_documents(spark, rows), window)
    actual = remove_repeated_lines(table(spark, rows), window)
    assert to_sorted_tuples(
        actual.select("doc_id", "text", "n_lines", "n_removed_lines")
    ) == to_sorted_tuples((row[0], *expected[row]) for row in rows)


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\na\nb\nc\ny\nb\nc\nd")]
    actual = remove_repeated_lines(table(spark, rows)).where("doc_id = 2").first()
    assert (actual.text, to_sorted_tuples(actual.removed_lines)) == (
        "x\ny",
        [(1, 8), (9, 12)],
    )


def test_drops_only_emptied_documents_and_updates_n_chars(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nnew"), (4, None), (5, "")]
    docs = table(spark, rows).withColumn("n_chars", lit(-1))
    actual = deduplicate_lines(docs)
    assert actual.dtypes == docs.dtypes
    assert to_sorted_tuples(actual.select("doc_id", "text", "n_chars")) == [
        (1, "a\nb\nc", -1),
        (3, "new", 3),
        (4, None, -1),
        (5, "", -1),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
