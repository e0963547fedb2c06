"""Toxicity: sentence splitting and noisy-OR against reference results, and held-out accuracy.

The insults in these tests are made-up words.
"""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm import queries
from shelfmatch.llm.documents import read_table
from shelfmatch.llm.labels import MissingClass
from shelfmatch.llm.toxicity import ToxicityModel, mask_offending_sentences
from shelfmatch.llm.toxicity.noisy_or import NoisyOr, batch_statistics
from shelfmatch.llm.toxicity.sentences import (
    MAX_SENTENCE_LENGTH,
    Sentences,
    build_char_class_table,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    table,
    with_edge_case_rows,
)

INSULTS = ["Zorblak", "zorblaks", "quűmpf", "vrex"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document(seed):
    """Return a text and its toxic sentence, or None. Every third seed gets an insult."""
    rng = random.Random(seed)
    lines = generate_text(seed, 12 * (2 + seed % 7)).split("\n")
    if seed % 3:
        return " ".join(lines), None
    index = rng.randrange(len(lines))
    lines[index] = lines[index].replace(" ", f" {rng.choice(INSULTS)} ", 1)
    return " ".join(lines), lines[index].removesuffix(".")


def create_training_tables(spark):
    """Return the documents and their labels, including three flipped and some invalid labels."""
    docs_df = table(
        spark, with_edge_case_rows([make_document(seed)[0] for seed in range(300)])
    )
    labels = [(3 * n - 4, int((n % 3 == 0) != (n % 100 == 50))) for n in range(2, 300)]
    labels += [labels[0], (None, 1), (-4, None), (-1, 0), (-1, 1), (5_000, 1), (896, 7)]
    return docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(*create_training_tables(spark))


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = ["Él said 3.5 times: no! Really?Yes… 😀 ok\nnext。終", "", "?!", "w " * 130]
    sentences = Sentences.of(pa.array(texts), build_char_class_table())
    assert [texts[index][start:end] for index, start, end in zip(*sentences[:3])] == [
        *["Él said 3.5 times: no", "Really?Yes", "ok", "next", "終"],
        *[" ".join("w" * MAX_SENTENCE_LENGTH), "w w"],
    ]
    assert sentences.distinct.take(sentences.codes[:3]).to_pylist() == [
        "él".encode(),
        b"said",
        b"3",
    ]


def test_loss_and_gradient_match_reference_noisy_or():
    bags = [[[0], [0, 2]], [], [[1]], [[1, 2], [2], [0]], []]
    labels = [1, 1, 0, 0, 0]

    def loss(params):
        total = 0
        for bag, label in zip(bags, labels):
            probs = [
                1 / (1 + math.exp(-params[3] - params[features].sum()))
                for features in bag
            ]
            clean_prob = 0.9 * math.prod(1 - prob for prob in probs)
            total -= math.log(1 - clean_prob if label else clean_prob)
        return total

    params = np.array([1.5, 0.2, 0.7, -2.0])
    batch = pa.record_batch({"label": labels, "sentences": bags})
    stats = batch_statistics(NoisyOr(params[:3], params[3], 0.1), batch)
    gradient = [
        (loss(params + step) - loss(params - step)) / 2e-5 for step in np.eye(4) * 1e-5
    ]
    assert stats.loss == pytest.approx(loss(params)) and stats.slope == pytest.approx(
        gradient
    )


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    held_out = {seed: make_document(seed) for seed in range(1_000, 1_150)}
    scored_df = model.score(
        table(spark, [(doc_id, held_out[doc_id][0]) for doc_id in held_out])
    )
    for row in scored_df.collect():
        expected = held_out[row.doc_id][1]
        flagged = [row.text[span.start : span.end] for span in row.offending_sentences]
        assert (row.is_toxic, flagged) == (
            (True, [expected]) if expected else (False, [])
        )


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = generate_text(5, 200_000)
    toxic_texts = [
        f"{long_text} VREX",
        f"{long_text.replace('.', '').replace(chr(10), ' ')} vrex",
        "Vrex. Vrex.",
    ]
    rows = with_edge_case_rows(["plain", long_text, *toxic_texts])
    scored_df = model.score(table(spark, rows))
    assert to_sorted_tuples(
        scored_df.select("doc_id", "is_toxic", "found")
    ) == to_sorted_tuples(
        (doc_id, text in toxic_texts, "extra") for doc_id, text in rows
    )
    short_df = scored_df.where("text IS NULL OR text IN ('', 'Vrex. Vrex.')").orderBy(
        "text"
    )
    null_row, empty_row, repeated_row = short_df.collect()
    first, second = repeated_row.offending_sentences
    assert null_row.toxicity == empty_row.toxicity == pytest.approx(model.scorer.leak)
    assert first.score == second.score
    assert 1 - repeated_row.toxicity == pytest.approx(
        (1 - model.scorer.leak) * (1 - first.score) ** 2
    )


def test_masks_only_offending_sentences(spark, model):
    long_text = generate_text(5, 50_000)
    expected = {"😀 É fine. You vrex! Bye.\nVrex": "😀 É fine. *! Bye.\n*"}
    expected[f"{long_text}\nvrex"] = f"{long_text}\n*"
    rows = with_edge_case_rows(["plain", *expected])
    masked_df = mask_offending_sentences(model.score(table(spark, rows)), "*")
    assert to_sorted_tuples(
        model.score(masked_df).select("doc_id", "text", "is_toxic", "found")
    ) == to_sorted_tuples(
        (doc_id, expected.get(text, text), False, "extra") for doc_id, text in rows
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    docs_df = table(
        spark,
        with_edge_case_rows([make_document(seed)[0] for seed in range(1_000, 1_020)]),
    )
    assert loaded.score(docs_df).collect() == model.score(docs_df).collect()


def test_fit_is_independent_of_partitioning(spark, model):
    refitted = ToxicityModel.fit(
        *[df.repartition(5) for df in create_training_tables(spark)]
    )
    assert (
        refitted.cues == model.cues
        and (refitted.scorer.weights == model.scorer.weights).all()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_warns_on_missing_class(spark, rows):
    with pytest.warns(MissingClass, match="0 toxic"):
        model = ToxicityModel.fit(
            table(spark, rows), spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
        )
    scored = model.score(table(spark, rows)).collect()
    assert [row.is_toxic for row in scored] == [False] * len(rows)


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    report_df = queries.toxicity_scores(spark, str(data_dir))
    rows = report_df.join(
        read_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (0.5 <= row.score <= 1) == bool(row[4]) for row in rows)
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 1])
        > 0.88
    )
    assert (
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == 0])
        < 0.02
    )
