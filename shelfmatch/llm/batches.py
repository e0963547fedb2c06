"""Helpers for processing Arrow text batches as NumPy arrays on executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 12


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its classes, so executors need not import them."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of :func:`raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract one binary value for each (start, length) pair."""
    return to_binaries(data[ragged_range(starts, lengths)], lengths_to_offsets(lengths))


def batch_slices(offsets: np.ndarray, max_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices spanning at most ``max_size``; an oversized row gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + BATCH_ROWS)
        yield slice(start, end)
        start = end


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return the :func:`batch_slices` for an array of texts."""
    return batch_slices(raw_bytes(texts)[1], max_bytes)


def rebatch_texts(
    arrays: Iterable[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Rebatch a stream of texts so that batch boundaries do not depend on how the input is split."""
    pending = []
    for array in arrays:
        texts = pa.concat_arrays([*pending, array])
        batches = [
            texts[batch_slice] for batch_slice in text_batch_slices(texts, max_bytes)
        ]
        yield from batches[:-1]
        pending = batches[-1:]
    yield from pending


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str | DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on one size-limited batch of texts at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_batch_slices(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


class Words(NamedTuple):
    """Dictionary-encoded texts: distinct words, a code per occurrence, and word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(non_empty), segment_sums(
        non_empty, token_lists.value_lengths().to_numpy()
    )
