"""Tests for source mixing against hand-computed targets and fair queuing properties."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, xxhash64

from shelfmatch.llm import queries
from shelfmatch.llm.mixing import Mix
from tests.llm.corpora import to_sorted_tuples, table, with_edge_case_rows, split_words

# Ten-word documents: 3,000 words in source "B", 600 in "a", 100 in "é" and 300 with a null source.
SOURCES = ["B"] * 300 + ["a"] * 60 + ["é"] * 10 + [None] * 30
ROWS = [(doc_id, f"{doc_id} " * 10, source) for doc_id, source in enumerate(SOURCES)]


def create_source_df(spark, rows):
    return table(spark, rows, ", source string")


def totals_by_source(mix):
    totals_df = (
        mix.usage().groupBy("source", "target").agg(F.sum("taken"), F.max("copies"))
    )
    return {row[0]: row[1:] for row in totals_df.collect()}


def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large):
    as_if_large(budget=100)
    mix = Mix.plan(
        create_source_df(spark, ROWS), (3, 1, 2), budget_share=1.5, max_passes=2
    )
    assert totals_by_source(mix) == {
        "B": (pytest.approx(4_000), 4_000, 2),
        "a": (1_200, 1_200, 2),
        "é": (200, 200, 2),
        None: (600, 600, 2),
    }


def test_every_prefix_matches_weights_regardless_of_partitioning(spark, as_if_large):
    docs_df = create_source_df(spark, ROWS)
    weights = {"B": 3, "a": 2, None: 1, "absent": 5}
    mixed_df = Mix.plan(docs_df, weights, budget_share=0.3).apply(docs_df)
    order = [(row.doc_id, row.source) for row in mixed_df.collect()]
    assert mixed_df.columns == docs_df.columns and len(order) == len(set(order)) == 120
    for length in range(1, 121):
        counts = Counter(source for _, source in order[:length])
        assert all(
            abs(counts[name] - length * weights[name] / 6) <= 1
            for name in ("B", "a", None)
        )
    assert order != sorted(order, key=lambda row: row[0])

    as_if_large()
    repartitioned_df = create_source_df(spark, ROWS[::-1]).repartition(5)
    remixed_df = Mix.plan(repartitioned_df, weights, budget_share=0.3).apply(
        repartitioned_df
    )
    assert [(row.doc_id, row.source) for row in remixed_df.collect()] == order


def test_edge_case_rows_with_budget_exceeding_all_caps(spark):
    rows = [(*row, "s") for row in with_edge_case_rows(["a b", "word " * 200_000])] + [
        (900, "", "void")
    ]
    docs_df = create_source_df(spark, rows)
    mix = Mix.plan(docs_df, (1,), budget_share=5, max_passes=2)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in set(rows)]
    assert to_sorted_tuples(
        mix.usage().select("doc_id", "size", "taken")
    ) == to_sorted_tuples((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert to_sorted_tuples(mix.apply(docs_df).select("doc_id")) == to_sorted_tuples(
        [(doc_id,) for doc_id, size in sizes if size] * 2
    )


def test_handles_empty_table_and_rejects_negative_weights(spark):
    docs_df = create_source_df(spark, [])
    mix = Mix.plan(docs_df, (1,))
    assert mix.usage().collect() == mix.apply(docs_df).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Mix.plan(docs_df, {"a": -1})


def simulate_fair_queue(queues, targets):
    """Dequeue documents by earliest virtual finish time until every source meets its target."""
    served, schedule = dict.fromkeys(queues, 0), []

    def peek_next(source):
        doc_id, size = queues[source][0]
        end_offset = min(served[source] + size, int(targets[source]))
        return end_offset / targets[source], doc_id, end_offset - served[source], source

    while pending := [
        source for source in queues if served[source] < int(targets[source])
    ]:
        _, doc_id, word_count, source = min(map(peek_next, pending))
        schedule.append((doc_id, word_count))
        served[source] += word_count
        queues[source].pop(0)
    return schedule


def test_oversized_document_does_not_starve_its_source(spark):
    rows = [(doc_id, "ab\tc \n" * 50, "xy"[doc_id % 2]) for doc_id in range(600)]
    rows.append((600, " é😀" * 80_001, "x"))
    docs_df = create_source_df(spark, rows).withColumn("n_chars", F.length("text"))
    mix = Mix.plan(docs_df, {"x": 1, "y": 1}, 0.8, 2)
    targets = dict.fromkeys("xy", 140_001 * 0.4)
    assert {name: taken for name, (_, taken, _) in totals_by_source(mix).items()} == {
        "x": 56e3,
        "y": 56e3,
    }

    entries = mix.sizes.withColumn("pass_no", explode(lit([1, 2])))
    entries = entries.orderBy("pass_no", xxhash64(lit(0), "pass_no", "key")).collect()
    queues = {
        s: [(e.doc_id, e.size) for e in entries if e.queue.source == s] for s in targets
    }
    mixed_rows = mix.apply(docs_df).collect()
    assert [
        (row.doc_id, len(split_words(row.text))) for row in mixed_rows
    ] == simulate_fair_queue(queues, targets)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)


def test_every_source_meets_its_target_on_sample_data(spark, data_root):
    report_df = queries.source_mix(spark, str(data_root / "sf0.001"))
    sources = (
        report_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    _, sizes, targets, taken = zip(*sorted(sources))
    weights, low, high = (
        [(3, 1, 2)[i % 3] for i in range(len(sizes))],
        0,
        2 * sum(sizes),
    )
    for _ in range(80):
        shares = [
            min(2 * size, weight * (low + high) / 2)
            for size, weight in zip(sizes, weights)
        ]
        is_under_budget = sum(shares) < 1.5 * sum(sizes)
        low, high = (
            ((low + high) / 2, high) if is_under_budget else (low, (low + high) / 2)
        )
    assert targets == pytest.approx(shares) and taken == pytest.approx(shares, abs=1)
    assert report_df.where("taken > 2 * size").isEmpty()
