"""Tests for chunked BPE encoding against unchunked tiktoken, and for round-trip decoding."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import bpe, queries
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_text,
    load_sample_rows,
    table,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'ll",
    "l",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "a",
    "é",
    "漢",
    "😀",
    "1",
    "!",
    "\xa0",
    "՘",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def whole(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)),
    st.integers(1, 9),
    st.integers(0, 9),
)
@settings(max_examples=500, deadline=None, database=None)
def test_chunked_encoding_matches_unchunked(vocabulary, whole, parts, size, overlap):
    text = "".join(parts)
    chunks = [
        vocabulary.boundaries(
            text[pos : pos + size + overlap], pos, pos + size >= len(text)
        )
        for pos in range(0, len(text), size)
    ]
    ids = vocabulary.encode_pieces(text, vocabulary.stitch(text, chunks))
    assert np.frombuffer(ids, np.int32).tolist() == whole(text)


@pytest.mark.parametrize("sizes", [(50, 8), (bpe.CHUNK_CHARS, bpe.OVERLAP_CHARS)])
def test_round_trips_edge_case_and_long_texts(spark, vocabulary, whole, sizes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(30, 300)))
        for _ in range(40)
    ]
    long_runs = "ab" * 40_000 + " " * 999 + "c"
    rows = with_edge_case_rows(
        [generate_text(1, 30_000), *texts, "<|endoftext|>", long_runs]
    )
    actual = bpe.decode(bpe.encode(table(spark, rows), vocabulary, *sizes), vocabulary)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, whole(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    assert vocabulary.decode(pa.array([[lead_byte_id], [], None])).to_pylist() == [
        b"\xc3",
        b"",
        b"",
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.ranks)]]))


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_report_matches_tiktoken_on_sample_data(spark, data_root, whole):
    expected = []
    for doc_id, text in load_sample_rows(data_root / "sf0.001"):
        ids = np.array(whole(text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        queries.token_round_trip(spark, str(data_root / "sf0.001"))
    ) == to_sorted_tuples(expected)
