"""Test TF-IDF, similarities, retrieval and the latent space against dense Python references."""

import math
import random

import numpy as np
import pytest
from shelfmatch.operators.tfidf import Vocabulary, plain_tfidf
from shelfmatch.sources import stop_words
from tests import brute_force


@pytest.fixture(scope="module")
def train(sample):
    return list(sample.by_id("train_pairs").values())


@pytest.fixture(scope="module")
def tfidf(sample, train):
    return brute_force.Tfidf(train, sample.stop_words())


def brute_force_best_titles(tfidf, pairs):
    query_vectors, title_vectors = (
        {pair[column]: tfidf.vector(pair[column]) for pair in pairs}
        for column in ("query", "product_title")
    )
    expected = []
    for query, query_vec in query_vectors.items():
        cosines = {
            title: brute_force.dot(query_vec, title_vec)
            for title, title_vec in title_vectors.items()
        }
        ranked = sorted(
            (-round(score, 9), title) for title, score in cosines.items() if score > 0
        )
        expected += [
            (query, rank, title, cosines[title])
            for rank, (_, title) in enumerate(ranked[:10], 1)
        ]
    return expected


def test_tfidf_weights_match_worked_example(spark):
    texts = [
        "cute cat home",
        "cute cat dog is",
        "cute cat dog is than",
        "cute cat cat is home",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    weights = {row.word: row.weight for row in plain_tfidf(docs_df, "text").collect()}
    expected = {
        "cute": 0,
        "cat": 0,
        "is": 0,
        "home": 0.2877,
        "dog": 0.2877,
        "than": 0.6931,
    }
    assert weights == pytest.approx(expected, abs=1e-4)
