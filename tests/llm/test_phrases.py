"""Tests for phrase mining against brute-force n-gram counts and exact collocation scores."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfmatch.llm.hashing import BloomFilter, hash_strings
from shelfmatch.llm.phrases import (
    FrequentPhrases,
    Sampling,
    rank_collocations,
    score_collocations,
)
from shelfmatch.llm.phrases.occurrences import Pieces
from tests.llm.corpora import to_sorted_tuples, table, with_edge_case_rows

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def brute_force_counts(rows):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 4, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def expected_frequent_rows(counts, min_count):
    n_words = {key: len(re.findall("[^ ]+", key[1])) for key in counts}
    return [
        (*key, n_words[key], count)
        for key, count in counts.items()
        if count >= min_count
    ]


def expected_ranked_rows(counts, min_count):
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    scored = []
    for (lang, phrase), count in candidates.items():
        words, splits = phrase.split(" "), []
        for k in range(1, len(words)):
            left, right = (
                counts[lang, " ".join(part)] for part in (words[:k], words[k:])
            )
            splits.append((2_000_000 * count // (left + right), k, left, right))
        score, _, left, right = min(splits)
        if not any(
            other_lang == lang
            and longer != phrase
            and f" {phrase} " in f" {longer} "
            and 5 * longer_count >= 4 * count
            for (other_lang, longer), longer_count in candidates.items()
        ):
            scored.append((lang, phrase, count, left, right, counts[lang, ""], score))
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    lang_offsets = {row[0]: i for i, row in reversed(list(enumerate(scored)))}
    return [
        (row[0], i - lang_offsets[row[0]] + 1, *row[1:]) for i, row in enumerate(scored)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    parts = [
        "a ",
        "A ",
        "b\t",
        "c  ",
        "é ",
        "É ",
        "😀 ",
        "￿ ",
        "x\xa0y ",
        "new york city ",
        ".",
    ]
    parts += ["d,", "e\x0b", "f!"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(160)]
    doc_rows = with_edge_case_rows([*texts, "la " * 900_000])
    return [(*row, rng.choice(["en", "en", "", "und", None])) for row in doc_rows]


@pytest.mark.parametrize(
    ("sampling", "passes"),
    [
        (Sampling(share=1.0), [1]),
        (Sampling(share=0.0), [4]),
        (
            Sampling(share=0.4, lowering=1.5, filter_bytes=64, bucket_bytes=400_000),
            [2, 3, 4],
        ),
    ],
)
def test_counts_are_exact_for_any_sampling_and_filter_config(
    spark, rows, sampling, passes
):
    frequent = FrequentPhrases.mine(
        table(spark, rows, ", lang string"), 5, sampling=sampling
    )
    assert to_sorted_tuples(frequent.counts) == to_sorted_tuples(
        expected_frequent_rows(brute_force_counts(rows), 5)
    )
    assert len(frequent.failures) in passes and frequent.failures[-1] == 0


def test_pass_counts_only_candidates_and_their_negative_border(spark):
    def build_filter(*phrases):
        hashes = Pieces.of("en", pa.array(phrases)).piece_hashes().view(np.int64)
        return BloomFilter.of(
            spark.createDataFrame(pa.table({"hash": hashes})), 999, 4_096
        )

    def get_counted_phrases(*filters):
        return sorted(pieces.tally(pieces.to_count(4, filters))["phrase"].to_pylist())

    pieces = Pieces.of("en", pa.array(["a b c d. c a"]))
    candidates = build_filter("a", "b", "c", "a b")
    assert get_counted_phrases(candidates) == [
        b"a",
        b"a b",
        b"b",
        b"b c",
        b"c",
        b"c a",
        b"d",
    ]
    assert get_counted_phrases(candidates, build_filter("b c", "d")) == [
        b"a b c",
        b"c d",
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = hash_strings(pa.array(np.arange(1_000_000)).cast(pa.string()))
    members_df = spark.createDataFrame(pa.table({"hash": hashes[::2].view(np.int64)}))
    matches = BloomFilter.of(members_df, 500_000, 1 << 20).holds(hashes)
    assert matches[::2].all() and matches[1::2].mean() < 0.02


def test_ranking_matches_brute_force_on_scores_subphrases_and_ties(spark, rows):
    counts = brute_force_counts(rows)
    large_counts = {
        "": 2**63 - 1,
        "p": 2**62 + 1,
        "q": 2**62 - 2,
        "p q": 2**61 + 7,
        "q p": 2**61 + 7,
    }
    counts.update({("huge", phrase): count for phrase, count in large_counts.items()})
    frequent = FrequentPhrases(
        spark.createDataFrame(expected_frequent_rows(counts, 5), COUNTS_SCHEMA), (0,)
    )
    assert to_sorted_tuples(
        rank_collocations(score_collocations(frequent))
    ) == to_sorted_tuples(expected_ranked_rows(counts, 5))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, ". .", "de")]]
)
def test_returns_no_phrases_when_input_has_no_words(spark, rows):
    frequent = FrequentPhrases.mine(table(spark, rows, ", lang string"))
    assert rank_collocations(score_collocations(frequent)).collect() == []
