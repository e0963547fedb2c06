"""Tests that run jobs on a small synthetic dataset and check hand-computed results."""

from datetime import UTC, datetime
from math import sqrt

import pytest

from shelfmatch.cli import jobs
from tests.support import Sample


def march_timestamp(day: int) -> datetime:
    return datetime(2025, 3, day, 23, 30, tzinfo=UTC)


def make_prediction_row(pair_id, model, fold, query, label, prediction, p1, day):
    """Build a prediction row whose probabilities and scores are split between ratings 1 and 4."""
    scores = (p1, 0.0, 0.0, 1 - p1)
    return (
        pair_id,
        model,
        fold,
        query,
        "t",
        label,
        prediction,
        *scores,
        *scores,
        march_timestamp(day),
    )


def zero_pad(*values: float, width: int) -> list[float]:
    return [*values, *[0.0] * (width - len(values))]


TABLES = {
    "train_pairs": [
        (1, "red cup", "Cup", "the cup", 4, 0.0),
        (1, "red cup", "Cup", "the cup", 4, 0.0),
        (2, "red cup", "mug", None, 2, 0.5),
        (5, "Red, cup", "the cup", None, 4, 0.0),
        (7, "mug", "Cup", "a mug", None, None),
    ],
    "test_pairs": [(9, " ", "red pot cup", None)],
    "stop_words": [("the", "basic"), ("a", "basic")],
    "word_vectors": [
        ("cup", zero_pad(3, 4, width=256)),
        ("pot", zero_pad(4, 3, width=256)),
        ("UNK", zero_pad(width=256)),
        ("lid", zero_pad(-1, width=256)),
    ],
    "pair_vectors": [
        (1, 4, zero_pad(3, 4, width=32) + zero_pad(3, width=32)),
        (2, 1, zero_pad(7, 4, width=32) + zero_pad(width=32)),
        (3, 1, [1.0]),
    ],
    "scored_pairs": [
        make_prediction_row(1, "augmented", 0, "x", 1, 1, 0.75, 1),
        make_prediction_row(2, "augmented", 0, "x", 4, 4, 0.25, 1),
        make_prediction_row(3, "augmented", 1, "y", 4, 3, 0.5, 2),
        make_prediction_row(1, "oversampled", 0, "x", None, 1, 0.25, 2),
        make_prediction_row(4, "augmented", 1, "y", 1, 3, 0.25, 1),
        make_prediction_row(1, "augmented", 0, "x", 1, 1, 0.75, 1),
    ],
    "judgment_feed": [
        (1, 2, "new", "mug", None, 3, 0.0, march_timestamp(5), march_timestamp(5)),
        (2, 8, "jar", None, None, 1, 0.0, march_timestamp(6), march_timestamp(6)),
        (
            3,
            5,
            "off the scale",
            None,
            None,
            9,
            0.0,
            march_timestamp(7),
            march_timestamp(7),
        ),
        (4, 2, "late", "mug", None, 1, 0.0, march_timestamp(4), march_timestamp(9)),
    ],
}


@pytest.fixture(scope="module")
def handful(spark, tmp_path_factory):
    return Sample.of_rows(tmp_path_factory.mktemp("handful"), TABLES)


def test_late_and_duplicate_rows_update_daily_totals_once(spark, handful, tmp_path):
    jobs()["stream_daily_agreement"](spark, handful.path, str(tmp_path))
    batch_paths = sorted((tmp_path / "totals").glob("*-batch*"))
    batch_dfs = [
        spark.read.parquet(str(path)).select("scored_day", "n_pairs")
        for path in batch_paths
    ]
    assert [[(row[0].day, row[1]) for row in df.collect()] for df in batch_dfs] == [
        [(1, 2)],
        [(2, 1)],
        [(1, 3)],
    ]
