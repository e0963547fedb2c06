"""Shared assertions that every rating model's predictions must satisfy."""

import numpy as np
import pytest

from shelfmatch.functions.ratings import PROBABILITIES
from tests import brute_force
from tests.support import Sample


def assert_valid_predictions(rows: list[dict]) -> None:
    probabilities = np.array(
        [[row[column] for column in PROBABILITIES] for row in rows]
    )
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert {row["prediction"] for row in rows} <= {1, 2, 3, 4}


def assert_sensible_test_ratings(rows: list[dict], sample: Sample) -> None:
    """Assert that each test pair has exactly one valid prediction and the ratings are plausible.

    Pairs with identical cleaned text must get identical predictions. Titles containing every
    query token must average more than one rating point above titles containing none.
    """
    pairs = sample.by_id("test_pairs")
    clean_text = brute_force.Cleaner(sample).for_model
    assert sorted(row["id"] for row in rows) == sorted(pairs)
    assert_valid_predictions(rows)

    predictions_by_text = {}
    full_match_ratings = []
    no_match_ratings = []
    for row in rows:
        query, title = (
            clean_text(pairs[row["id"]][column])
            for column in ("query", "product_title")
        )
        prediction = tuple(row.values())[1:]
        assert predictions_by_text.setdefault((query, title), prediction) == prediction
        shared_tokens = set(query.split()) & set(title.split())
        if not shared_tokens:
            no_match_ratings.append(row["prediction"])
        elif shared_tokens == set(query.split()):
            full_match_ratings.append(row["prediction"])
    assert np.mean(full_match_ratings) > np.mean(no_match_ratings) + 1
