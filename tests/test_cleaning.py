"""Test the cleaning jobs against a Python reference, along with their CSV input and output."""

import csv
from collections import Counter

import pytest

from shelfmatch.operators.cleaning import CleaningMode
from shelfmatch.plans import cleaning
from shelfmatch.sources.schemas import CLEAN_COLUMNS, JUDGED_COLUMNS, TEXT_COLUMNS
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_published_csv


def cleaned(row, clean_fn):
    return [clean_fn(row[column]) for column in TEXT_COLUMNS]


def test_model_cleaning_matches_reference(spark, sample, tmp_path):
    clean_fn = brute_force.Cleaner(sample).for_model
    expected = [
        (source, row["id"], row.get("median_relevance"), *cleaned(row, clean_fn))
        for source in ("train", "test")
        for row in sample.by_id(f"{source}_pairs").values()
    ]
    assert_same_rows(
        cleaning.clean_pairs_for_model(spark, sample.path, str(tmp_path)), expected
    )
    assert tuple(read_published_csv(spark, tmp_path / "train")[0]) == (
        *JUDGED_COLUMNS,
        *CLEAN_COLUMNS,
    )


@pytest.mark.parametrize("large", [False, True])
def test_stem_first_cleaning_matches_reference(spark, tiny, as_if_large, large):
    if large:
        as_if_large()
    clean_fn = brute_force.Cleaner(tiny).stem_first
    expected = [
        (source, row["id"], *cleaned(row, clean_fn))
        for source in ("train", "test")
        for row in tiny.rows(f"{source}_pairs")
    ]
    assert_same_rows(cleaning.clean_pairs_stem_first(spark, tiny.path), expected)


def test_stem_vocabulary(spark, sample):
    rows = collect_rows(cleaning.stem_vocabulary(spark, sample.path))
    forms_per_stem = Counter(brute_force.porter(row["token"]) for row in rows)
    token_counts = dict(
        cleaning.lemmatize_vocabulary(spark, sample.path)[
            "token", "n_occurrences"
        ].collect()
    )
    expected = [
        (
            token,
            brute_force.porter(token),
            count,
            forms_per_stem[brute_force.porter(token)],
        )
        for token, count in token_counts.items()
    ]
    assert_same_rows(rows, expected)


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_clean_csv_writes_next_to_input_and_overwrites_on_rerun(spark, tiny, tmp_path):
    input_path = tmp_path / "upload.csv"
    write_csv(
        input_path, JUDGED_COLUMNS, [(1, "The Boxes", 'a "b",\nwolves', "", 4, "")] * 2
    )
    assert_same_rows(
        cleaning.clean_csv(spark, tiny.path, str(input_path)),
        [(1, "The Boxes", 'a "b",\nwolves', "", 4, None, "box", "b wolf", "")],
    )

    write_csv(input_path, JUDGED_COLUMNS[:4], [(2, "hopping", "x", "y")])
    cleaning.clean_csv(
        spark, tiny.path, str(input_path), mode=CleaningMode.FOR_AUGMENTATION
    )
    assert_same_rows(
        read_published_csv(spark, tmp_path / "preprocessed_upload.csv"),
        [(2, "hopping", "x", "y", "hopping", "x", "y")],
    )
