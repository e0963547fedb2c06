"""Tests for the language model: exact counts, normalized probabilities and held-out scores."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm import language_model, queries
from shelfmatch.llm.language_model import LanguageModel, LanguageModelConfig, word_class
from shelfmatch.llm.log_bilinear import LogBilinear, Trigrams
from tests.llm.corpora import generate_text, table, with_edge_case_rows, split_words
from tests.support import assert_same_rows

SMALL_SETTINGS = LanguageModelConfig(
    own_words=10, word_classes=5, rounds=2, broadcast_words=25
)


def reference_tokenize(text):
    return [*(word.encode().lower() for word in split_words(text)), "end"]


@pytest.fixture
def network():
    model = LogBilinear.untrained(np.full(7, 1 / 7), 3, seed=0)
    return model.with_values(np.random.default_rng(0).normal(0, 0.5, len(model.values)))


def test_probabilities_sum_to_one_for_every_context(network):
    all_trigrams = Trigrams(*np.array(list(product(range(7), repeat=3))).T)
    probabilities = np.exp(
        network.log_probabilities(all_trigrams, network.log_normalisers())
    )
    assert probabilities.reshape(-1, 7).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_gradient_matches_finite_differences(network):
    batch = Trigrams(*np.random.default_rng(1).integers(7, size=(3, 12)))
    noise = np.array([1, 1, 4])
    log_noise = np.linspace(-2, 0, 7, dtype=np.float32)

    def log_likelihood(params):
        model = network.with_values(params)
        predicted = (
            model.contexts[batch.near] @ model.near
            + model.contexts[batch.far] @ model.far
        )
        logits = predicted.astype(float) @ model.targets.T + model.bias - log_noise
        positive_loss = np.logaddexp(0, -logits[np.arange(12), batch.target])
        return -positive_loss.sum() - np.logaddexp(0, logits[:, noise]).sum()

    params = network.values
    deltas = np.eye(len(network.values)) * 0.01
    expected = [
        (log_likelihood(params + delta) - log_likelihood(params - delta)) / 0.02
        for delta in deltas
    ]
    assert network.gradient(batch, noise, log_noise) == pytest.approx(
        expected, abs=2e-3
    )


def test_contexts_do_not_cross_document_boundaries():
    far, near, _ = Trigrams.of(np.array([5, 6, 0, 0, 7, 0]), np.array([3, 1, 2]))
    assert (far.tolist(), near.tolist()) == ([0, 0, 5, 0, 0, 0], [0, 5, 6, 0, 0, 7])


def test_counts_are_exact_for_broadcast_and_joined_words(spark):
    train_rows = with_edge_case_rows(
        [generate_text(1, 300), generate_text(2, 200), "long" * 40, "the " * 150_000]
    )
    eval_rows = [*train_rows, (500, generate_text(3, 200) + " " + "long" * 40)]
    eval_rows += [(600 + i, f"{'long' * 40} unseen " * i) for i in range(200)]
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    total = counts.total() + len(counts) + 1
    model = LanguageModel.fit(table(spark, train_rows), SMALL_SETTINGS)
    actual = model.score(table(spark, eval_rows))
    assert model.n_tokens == counts.total()
    assert actual.where("score < 0 AND NOT isnan(score)").count() == len(eval_rows)
    expected = [
        (
            doc_id,
            len(freqs),
            sum(c > 0 for c in freqs),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for doc_id, text in eval_rows
        for freqs in [[counts[token] for token in reference_tokenize(text)]]
    ]
    assert_same_rows(actual.drop("score"), expected)


def test_class_mass_sums_smoothed_word_counts(spark):
    text = generate_text(4, 400).lower()
    model = LanguageModel.fit(table(spark, [(1, text)]), SMALL_SETTINGS)
    top_words = model.lexicon.words[: SMALL_SETTINGS.own_words].to_pylist()
    rare_counts = {
        word: n + 1
        for word, n in Counter(split_words(text)).items()
        if word not in top_words
    }
    classes = word_class(pa.array(list(rare_counts)), SMALL_SETTINGS.word_classes)
    assert model.masses[1:6] == pytest.approx(
        1 + np.bincount(classes, list(rare_counts.values()))[1:]
    )


def test_word_order_is_learned(spark):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(9)] * 12
    train_rows = [(i, " ".join(cycle[rng.randrange(9) :][:90])) for i in range(300)]
    model = LanguageModel.fit(table(spark, train_rows), SMALL_SETTINGS)
    eval_rows = [(1, " ".join(cycle)), (2, " ".join(rng.sample(cycle, len(cycle))))]
    ordered, shuffled = sorted(model.score(table(spark, eval_rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.fit(table(spark, []), SMALL_SETTINGS)
    row = model.score(table(spark, [(1, "a b")])).first()
    assert tuple(row) == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(1 / 6)))
    assert model.score(table(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    report = queries.language_model_scores(spark, str(data_root / "sf0.01"))
    rows = report.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_model_is_independent_of_partitioning_and_batch_size(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(language_model, "_MIN_SHARD_TOKENS", 2_000)
    monkeypatch.setattr(language_model, "_SLAB_BYTES", 1_500)
    docs = table(spark, [(i, generate_text(i, 80)) for i in range(150)])
    expected = (
        LanguageModel.fit(docs.coalesce(1), SMALL_SETTINGS)
        .score(docs.coalesce(1))
        .collect()
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    actual = LanguageModel.fit(docs.repartition(8), SMALL_SETTINGS).score(
        docs.repartition(8)
    )
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_scores_match_reference_softmax(spark):
    texts = [generate_text(1, 300), generate_text(2, 40), "", "never seen"]
    counts = Counter(reference_tokenize(texts[0]))
    model = LanguageModel.fit(table(spark, [(0, texts[0])]), SMALL_SETTINGS)
    net = model.network
    top_words = model.lexicon.words[: SMALL_SETTINGS.own_words].to_pylist()

    def get_symbol(token):
        if token == "end" or token.decode() in top_words:
            return (
                0
                if token == "end"
                else 1 + SMALL_SETTINGS.word_classes + top_words.index(token.decode())
            )
        return word_class(pa.array([token]), SMALL_SETTINGS.word_classes)[0]

    def score(text):
        far, near, total = 0, 0, 0.0
        for token in reference_tokenize(text):
            predicted = net.contexts[near] @ net.near + net.contexts[far] @ net.far
            exp_logits = np.exp(net.targets @ predicted + net.bias)
            symbol = get_symbol(token)
            in_class_prob = (counts[token] + 1) / model.masses[symbol]
            far = near
            near = symbol
            total = total + math.log10(
                exp_logits[symbol] / exp_logits.sum() * in_class_prob
            )
        return total

    actual = model.score(table(spark, list(enumerate(texts)))).select("doc_id", "score")
    assert_same_rows(actual, list(enumerate(map(score, texts))), tolerance=1e-5)
