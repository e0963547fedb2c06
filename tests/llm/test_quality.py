"""Tests for quality signals against brute-force counts and the classifier on held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.batches import Words
from shelfmatch.llm.documents import read_table
from shelfmatch.llm.labels import MissingClass
from shelfmatch.llm.quality import (
    QualityModel,
    fit_platt_scaling,
    evaluate_quality,
    filter_by_quality,
)
from shelfmatch.llm.text_signals import BUCKET_BITS, COUNT_COLUMNS
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    load_sample_rows,
    table,
    with_edge_case_rows,
    split_words,
)

ZERO_WEIGHT_MODEL = QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)


def brute_force(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed, not failed


def test_counts_and_rules_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a\n", "<é>\t", "\n", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    threshold_text = " ".join(map(str, [*range(9), *range(100, 142), *range(9)]))
    rows = with_edge_case_rows(
        [
            *texts,
            threshold_text,
            generate_text(1, 19),
            generate_text(1, 20),
            generate_text(2, 200_000),
        ]
    )
    evaluated_df = evaluate_quality(table(spark, rows), ZERO_WEIGHT_MODEL)
    assert to_sorted_tuples(
        evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    ) == to_sorted_tuples((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(docs_df, labels_df.where("doc_id % 3 > 0"), max_rows=250)
    rows = (
        evaluate_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.97
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
    assert (
        np.mean([(row.quality_probability - row.quality) ** 2 for row in rows]) < 0.05
    )


def test_platt_scaling_recovers_coefficients_and_handles_perfect_separation():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * margins))).astype(float)
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.15)
    assert fit_platt_scaling(np.array([-1.0, 1]), np.array([0.0, 1])) == pytest.approx(
        (np.log(2), 0)
    )


def test_falls_back_to_rules_without_usable_labels(spark):
    docs_df = table(
        spark, with_edge_case_rows([generate_text(1, 30), generate_text(2, 5)])
    )
    labels = [
        (-4, 1),
        (-4, 1),
        (-1, 0),
        (-1, 1),
        (2, None),
        (5, 7),
        (None, 0),
        (999, 0),
    ]
    with pytest.warns(MissingClass, match="1 good and 0 bad"):
        model = QualityModel.fit(
            docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
        )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(filtered_df.select("doc_id")) == [
        (-1,),
        (-4,),
        (-4,),
        (None,),
        (None,),
    ]


def test_empty_table(spark):
    docs_df = table(spark, [])
    with pytest.warns(MissingClass):
        model = QualityModel.fit(
            docs_df, spark.createDataFrame([], "doc_id long, quality int")
        )
    assert evaluate_quality(docs_df, model).collect() == []


def test_probabilities_match_reference_ngram_hashing():
    def hash_to_bucket(ngram):
        value = 1
        for item in ngram:
            value = (value + item) * 0x9E3779B1 % 2**32
        return value >> 32 - BUCKET_BITS

    def predict_probability(text):
        code_points = [*map(ord, text)]
        word_hashes = [zlib.crc32(word.encode()) for word in split_words(text)]
        ngram_specs = [
            (code_points, 2),
            (code_points, 3),
            (word_hashes, 1),
            (word_hashes, 2),
        ]
        counts = Counter(
            hash_to_bucket(seq[i : i + n])
            for seq, n in ngram_specs
            for i in range(len(seq) - n + 1)
        )
        margin = sum(
            model.weights[key] * (n / counts.total()) ** 0.5
            for key, n in counts.items()
        )
        return 1 / (1 + np.exp(-margin - model.intercept))

    model = QualityModel(np.random.default_rng(0).normal(size=1 << BUCKET_BITS), 0.3)
    texts = pa.array([generate_text(1, 90), "", "a", "é 😀 é 😀", generate_text(2, 5)])
    expected = [predict_probability(text) for text in texts.to_pylist()]
    assert model.probabilities(texts, Words.of(texts)) == pytest.approx(expected)


def test_trains_with_only_four_negative_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    passing_df = (
        evaluate_quality(docs_df, ZERO_WEIGHT_MODEL)
        .where("kept")
        .join(labels_df, "doc_id")
        .checkpoint()
    )
    negatives_df = passing_df.where("quality = 0").orderBy("doc_id").limit(4)
    model = QualityModel.fit(
        docs_df, passing_df.where("quality = 1").union(negatives_df)
    )
    rows = evaluate_quality(
        passing_df.join(negatives_df, "doc_id", "left_anti"), model
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.6


def test_report_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    report = queries.quality_verdicts(spark, str(data_dir)).collect()
    assert to_sorted_tuples(row[:-2] for row in report) == to_sorted_tuples(
        (doc_id, *brute_force(text)[:-1]) for doc_id, text in load_sample_rows(data_dir)
    )
    assert all(
        r.kept == (not r.base_failed and r.quality_probability >= 0.5) for r in report
    )
    assert any(not (row.kept or row.base_failed) for row in report)
