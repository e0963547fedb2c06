"""Tests for word vector training, nearest-word search and document vectors."""

from itertools import combinations

import numpy as np
import pytest

from shelfmatch.functions.matrices import normalize_rows
from shelfmatch.operators.embeddings import learn_word_vectors
from shelfmatch.plans import word_vectors
from shelfmatch.sources.versioned import load_table
from tests import brute_force
from tests.support import assert_same_rows, group_rows, collect_rows


def load_valid_vectors(dataset):
    vectors = {
        row["word"]: np.array(row["vector"]) for row in dataset.rows("word_vectors")
    }
    return {
        word: vector
        for word, vector in vectors.items()
        if np.isfinite(vector).sum() == 256
    }


def test_trained_vectors_are_more_similar_for_words_in_same_query(
    spark, sample, tmp_path
):
    rows = collect_rows(
        word_vectors.train_word_vectors(spark, sample.path, str(tmp_path))
    )
    assert_same_rows(load_table(spark, f"{tmp_path}/word_vectors"), rows, tolerance=0)
    vectors = {row["word"]: np.array(row["vector"]) for row in rows}
    vocabulary = [
        row.word for row in word_vectors.word_index(spark, sample.path).collect()
    ]
    assert sorted(row["word"] for row in rows) == sorted(vocabulary)
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    stop_words = sample.stop_words()
    tokenized_queries = [
        sorted(vectors.keys() & brute_force.index_tokens(query, stop_words))
        for query in {pair["query"] for pair in sample.rows("train_pairs")}
    ]
    cooccurring_pairs = {
        pair for words in tokenized_queries for pair in combinations(words, 2)
    }
    all_pairs = combinations({word for words in tokenized_queries for word in words}, 2)
    cooccurring_similarity, baseline_similarity = (
        np.mean([vectors[a] @ vectors[b] for a, b in pairs])
        for pairs in (cooccurring_pairs, all_pairs)
    )
    assert cooccurring_similarity > baseline_similarity + 0.1


def test_words_without_contexts_still_get_unit_vectors(spark):
    corpus_df = spark.sql(
        "SELECT id, if(id < 6, array('alone'), array()) AS tokens FROM range(8)"
    )
    rows = collect_rows(learn_word_vectors(corpus_df, width=4))
    assert {row["word"]: np.linalg.norm(row["vector"]) for row in rows} == {"UNK": 1}


def test_approx_nearest_words_has_correct_cosines_and_high_recall(spark, sample):
    vectors = {
        word: vector
        for word, vector in load_valid_vectors(sample).items()
        if vector.any()
    }
    word_to_index = {word: index for index, word in enumerate(vectors)}
    unit_vectors = normalize_rows(np.array(list(vectors.values())))
    neighbours_by_word = group_rows(
        collect_rows(word_vectors.approx_nearest_words(spark, sample.path)), "word"
    )
    assert neighbours_by_word.keys() == vectors.keys()
    for word, rows in neighbours_by_word.items():
        rows.sort(key=lambda row: row["neighbour_no"])
        neighbour_indices = [word_to_index[row["neighbour"]] for row in rows]
        assert len({word_to_index[word], *neighbour_indices}) == 9
        assert np.allclose(
            [row["cosine"] for row in rows],
            unit_vectors[neighbour_indices] @ unit_vectors[word_to_index[word]],
        )
    hits = []
    for word in list(vectors)[::40]:
        kth_cosine = np.sort(
            np.delete(
                unit_vectors @ unit_vectors[word_to_index[word]], word_to_index[word]
            )
        )[-8]
        hits += [row["cosine"] > kth_cosine - 1e-6 for row in neighbours_by_word[word]]
    assert np.mean(hits) > 0.95


def test_vectors_separate_topics_when_rows_are_split_into_blocks(spark):
    rng = np.random.default_rng(0)
    texts = [[f"{topic}{n}" for n in rng.integers(30, size=12)] for topic in "ab" * 100]
    corpus_df = spark.createDataFrame(enumerate(texts), "id long, tokens array<string>")
    vectors = dict(learn_word_vectors(corpus_df, width=8, row_contexts=10).collect())
    topic_a, topic_b = (
        np.array([v for word, v in vectors.items() if word[0] == x]) for x in "ab"
    )
    assert (topic_a @ topic_a.T).min() > 0.5 > np.abs(topic_a @ topic_b.T).max()


@pytest.mark.parametrize("large", [False, True])
def test_document_vectors_and_cosines_match_reference(spark, tiny, as_if_large, large):
    if large:
        as_if_large(budget=40_000)
    pairs = list(tiny.by_id("train_pairs").values())
    vectors = load_valid_vectors(tiny)
    tfidf = brute_force.Tfidf(pairs, tiny.stop_words(), min_df=3)
    mean_idf = np.mean(list(tfidf.idf.values()))

    def get_idf_weighted_vectors(text):
        words = brute_force.index_tokens(text, tfidf.stop_words)
        weighted_vectors = [
            tfidf.idf.get(word, mean_idf) * vectors.get(word, vectors["UNK"])
            for word in words
        ]
        return np.array(weighted_vectors).reshape(-1, 256)

    expected_means, expected_cosines = [], []
    for pair in pairs:
        query = get_idf_weighted_vectors(pair["query"])
        title = get_idf_weighted_vectors(pair["product_title"])
        count = len(query) + len(title)
        sums = np.array([query.sum(axis=0), title.sum(axis=0)])
        expected_means.append(
            (pair["id"], count, (sums.sum(axis=0) / max(count, 1)).tolist())
        )
        expected_cosines.append((pair["id"], float(np.dot(*normalize_rows(sums)))))
    assert_same_rows(
        word_vectors.idf_document_vectors(spark, tiny.path), expected_means
    )
    assert_same_rows(
        word_vectors.document_vector_cosine(spark, tiny.path), expected_cosines
    )
