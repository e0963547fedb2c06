"""Test evaluation metrics against worked examples, and approximations against exact values."""

import numpy as np
import pytest
import regex
from shelfmatch.operators import agreement
from shelfmatch.plans import evaluation, exploration
from shelfmatch.sources.schemas import TEXT_COLUMNS
from tests.support import assert_same_rows, collect_rows

# Confusion matrices (rows are true ratings) with their known error count, RMSE and kappa.
WORKED_EXAMPLES = [
    (
        [[35, 14, 8, 5], [19, 57, 25, 40], [8, 34, 42, 98], [6, 17, 42, 566]],
        316,
        0.783064,
        0.653517,
    ),
    (
        [[49, 20, 3, 5], [13, 68, 31, 36], [6, 29, 59, 80], [7, 34, 81, 495]],
        345,
        0.816898,
        0.651356,
    ),
    (
        [[46, 15, 7, 9], [21, 68, 37, 22], [9, 39, 65, 61], [13, 29, 89, 486]],
        351,
        0.846484,
        0.636654,
    ),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (example_id, label + 1, prediction + 1)
        for example_id, (matrix, *_) in enumerate(WORKED_EXAMPLES)
        for (label, prediction), count in np.ndenumerate(matrix)
        for _ in range(count)
    ]
    return spark.createDataFrame(
        rows, "example int, median_relevance int, prediction int"
    )


def test_agreement_scores_match_worked_examples(verdicts):
    expected = [
        (example_id, 1016, *scores)
        for example_id, (_, *scores) in enumerate(WORKED_EXAMPLES)
    ]
    assert_same_rows(
        agreement.agreement_scores(verdicts, ["example"]), expected, tolerance=1e-6
    )


def test_classification_report_matches_worked_example(verdicts):
    expected = [
        ("1", 0.51, 0.56, 0.54, 62),
        ("2", 0.47, 0.40, 0.43, 141),
        ("3", 0.36, 0.23, 0.28, 182),
        ("4", 0.80, 0.90, 0.84, 631),
        ("accuracy", 0.69, 0.69, 0.69, 1016),
        ("macro avg", 0.53, 0.52, 0.52, 1016),
        ("weighted avg", 0.66, 0.69, 0.67, 1016),
    ]
    report_df = agreement.classification_report(verdicts.where("example = 0"))
    assert_same_rows(report_df, expected, tolerance=0.005)


def test_approx_average_precision_is_close_to_exact(spark, sample):
    approx_df = evaluation.approx_ranking_areas(spark, sample.path).drop(
        "n_cases", "roc_auc"
    )
    assert_same_rows(
        approx_df, collect_rows(evaluation.average_precision(spark, sample.path)), 0.005
    )


def test_approx_corpus_profile_is_close_to_exact(spark, sample):
    stop_words = sample.stop_words()
    profile = {
        row[0]: row[1:]
        for row in exploration.approx_corpus_profile(spark, sample.path).collect()
    }
    assert profile.keys() == set(TEXT_COLUMNS)
    for field, (n_tokens, *estimates) in profile.items():
        texts = [
            pair[field] for pair in sample.rows("test_pairs") if pair[field] is not None
        ]
        tokenized = [regex.findall(r"[\p{L}\p{N}_]+", text.lower()) for text in texts]
        tokenized = [
            tuple(word for word in words if word not in stop_words)
            for words in tokenized
        ]
        ngrams = {
            w[i : i + n]
            for w in tokenized
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        }
        exact = [len(set(texts)), sum(len(ngram) == 1 for ngram in ngrams), len(ngrams)]
        assert n_tokens == sum(map(len, tokenized))
        assert estimates == pytest.approx(exact, rel=0.03, abs=2)
