"""Fuzz tests for text processing on thousands of random, fully synthetic strings."""

import random

import pyarrow as pa
import pytest

from shelfmatch.functions.text import folded_tokens, remove_stop_words
from shelfmatch.plans import cleaning
from shelfmatch.sources.schemas import TEXT_COLUMNS
from shelfmatch.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *'""",,,\\\r\n\t  #\'<>@.-%_a1é́’\x00\x01\x1f\x85\xa0 　﻿ㄱ漢™🎁',
    *["http://", "a@b.c", "%2f", "The", "ponies", "ing", "null", "\r\n", '""'],
]
FIELDS = [
    "1",
    "4",
    '"3"',
    "",
    '""',
    "0.5",
    "x y",
    '"a,b"',
    '"a""b"',
    '"\n"',
    '"',
    'a"',
    "\r",
    " 1",
]


@pytest.fixture(scope="module")
def jumbled(tiny, tmp_path_factory):
    rng = random.Random(11)

    def generate_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9)))

    def generate_record() -> str:
        weights = range(len(FIELDS), 0, -1)
        return ",".join(rng.choices(FIELDS, weights, k=rng.choice([5, 6, 6])))

    def fuzz_table(name: str, table: pa.Table) -> pa.Table:
        if name in ("train_pairs", "test_pairs"):
            rows = [{"id": i, "median_relevance": 1 + i % 4} for i in range(3_000)]
            rows = [
                row | {column: generate_text() for column in TEXT_COLUMNS}
                for row in rows
            ]
        elif name == "csv_records":
            rows = [
                {"record_id": i, "file_name": "f", "record": generate_record()}
                for i in range(9_000)
            ]
        else:
            return table
        return pa.Table.from_pylist(rows, table.schema)

    return tiny.changed(tmp_path_factory.mktemp("jumbled"), fuzz_table)


def test_cleaning_for_models(spark, jumbled):
    clean = brute_force.Cleaner(jumbled).for_model
    expected = [
        (source, row["id"], *(clean(row[column]) for column in TEXT_COLUMNS))
        for source in ("train", "test")
        for row in jumbled.rows(f"{source}_pairs")
    ]
    cleaned_df = cleaning.clean_pairs_for_model(spark, jumbled.path)
    assert_same_rows(cleaned_df.drop("median_relevance"), expected)


def test_index_tokens(spark, jumbled):
    stop_words = jumbled.stop_words()
    expected = [
        (row["id"], brute_force.index_tokens(row["query"], stop_words))
        for row in jumbled.rows("test_pairs")
    ]
    pairs_df = Tables(spark, jumbled.path).test_pairs()
    tokens = remove_stop_words(folded_tokens("query"), stop_words)
    assert_same_rows(pairs_df.select("id", tokens), expected)
