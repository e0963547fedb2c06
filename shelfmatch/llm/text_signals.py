"""Extract quality filter features from a batch of texts: raw counts and hashed n-grams."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmatch.functions.matrices import SparseRows
from shelfmatch.llm import batches
from shelfmatch.llm.batches import Words
from shelfmatch.llm.documents import WORD

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

BUCKET_BITS = 17
CHARACTER_GRAMS = (2, 3)
WORD_GRAMS = (1, 2)

# Fibonacci hashing: odd multipliers near 2^32 / phi and 2^64 / phi spread out consecutive values.
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def count_signals(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute every count in :data:`COUNT_COLUMNS` for each text."""
    data, offsets = batches.raw_bytes(words.distinct)
    symbol_counts = batches.segment_sums(np.isin(data, list(SYMBOLS)), np.diff(offsets))
    char_counts = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": words.lengths,
        "word_chars": batches.segment_sums(char_counts[words.codes], words.lengths),
        "n_symbols": batches.segment_sums(symbol_counts[words.codes], words.lengths),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def hash_ngrams(texts: pa.Array, words: Words) -> SparseRows:
    """Return a unit vector of hashed n-gram features for each text.

    Each value is the square root of the fraction of the text's n-grams in that hash bucket.
    """
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    word_hashes = [
        zlib.crc32(word) for word in words.distinct.cast(pa.binary()).to_pylist()
    ]
    keys = np.concatenate(
        _ngram_keys(code_points, pc.utf8_length(texts).to_numpy(), CHARACTER_GRAMS)
        + _ngram_keys(
            np.array(word_hashes, np.uint32)[words.codes], words.lengths, WORD_GRAMS
        )
    )
    keys.sort()
    run_starts = batches.run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    rows = keys[run_starts] >> BUCKET_BITS
    buckets = keys[run_starts] & ((1 << BUCKET_BITS) - 1)
    lengths = np.bincount(rows, minlength=len(texts))
    frequencies = counts / np.repeat(batches.segment_sums(counts, lengths), lengths)
    return SparseRows(lengths, buckets.astype(np.int32), np.sqrt(frequencies))


def _ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, sizes: tuple[int, ...]
) -> list[np.ndarray]:
    """Return one array of keys per n-gram size, excluding n-grams that cross text boundaries.

    A key holds the text index in its high bits and the hash bucket in its low bits.
    """
    row_bits = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << BUCKET_BITS, lengths
    )
    hashes = np.ones(len(tokens) + 1, np.uint32)
    keys = []
    for size in range(1, max(sizes) + 1):
        hashes = (hashes[:-1] + tokens[size - 1 :]) * _HASH_MULTIPLIER_32
        if size in sizes:
            start_rows = row_bits[: len(hashes)]
            end_rows = row_bits[size - 1 :]
            keys.append(
                (start_rows | hashes >> (32 - BUCKET_BITS))[start_rows == end_rows]
            )
    return keys


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    codes = lines.indices.to_numpy()
    rows = batches.segment_ids(lines_by_text.value_lengths().to_numpy())
    has_word = pc.match_substring_regex(lines.dictionary, WORD).to_numpy(
        zero_copy_only=False
    )
    keys = np.sort((rows << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    """Count the words covered by a window that occurs more than once in the same text.

    Candidate windows are found by hash, then verified by comparing their words exactly.
    """
    window_counts = np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    starts = batches.ragged_range(
        batches.lengths_to_offsets(words.lengths)[:-1], window_counts
    )
    rows = batches.segment_ids(window_counts)
    codes = words.codes.astype(np.uint64)
    hashes = rows.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER_64 + codes[starts + offset]
    is_candidate = _is_duplicated(hashes)
    starts, rows = starts[is_candidate], rows[is_candidate].astype(np.int32)

    exact_keys = np.column_stack(
        [rows, *[words.codes[starts + offset] for offset in range(REPEAT_WINDOW)]]
    )
    starts = starts[
        _is_duplicated(exact_keys.view(f"S{4 * (REPEAT_WINDOW + 1)}").ravel())
    ]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return batches.segment_sums(is_covered, words.lengths)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
