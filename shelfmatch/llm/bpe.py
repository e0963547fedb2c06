"""Byte-level BPE encoding over overlapping chunks, and decoding.

Text is split into overlapping chunks that are pre-tokenized independently. A chunk that starts
inside a pre-token has incorrect leading boundaries, but resynchronizes at the first boundary it
shares with the preceding text. Chunks are stitched there, and the pre-tokens are then encoded.
"""

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from shelfmatch.llm.arrays import let
from shelfmatch.llm.batches import (
    lengths_to_offsets,
    raw_bytes,
    share,
    batch_slices,
    to_binaries,
)
from shelfmatch.llm.documents import text_or_empty

# The pre-tokenization pattern used to build the public 50,000-entry vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# The end of a chunk can truncate a pre-token and split a contraction in two.
_UNSTABLE_PIECES = 2
_PIECE_CACHE_SIZE = 200_000
_MAX_CACHED_PIECE_CHARS = 32


class Vocabulary:
    """A BPE vocabulary: byte tokens, their ranks (also their ids), and a pre-tokenization pattern.

    The pattern must match at every position in a text and have no capture groups or lookbehinds.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self._unassigned = self._find_unassigned()

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Vocabulary":
        """Read a file of base64 tokens and ranks; the folder defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def boundaries(self, chunk: str, start: int = 0, is_last: bool = True) -> list[int]:
        """Return ``start`` and the end offsets of the pre-tokens that later text cannot change."""
        pieces = self.pattern.findall(self._as_classified(chunk))
        stable_pieces = pieces if is_last else pieces[:-_UNSTABLE_PIECES]
        return list(accumulate(map(len, stable_pieces), initial=start))

    def stitch(self, text: str, chunk_boundaries: Iterable[Sequence[int]]) -> list[int]:
        """Merge ordered per-chunk boundaries into the boundaries of the full text.

        If a pre-token extends past the overlap, the text is rescanned until it realigns with a chunk.
        """
        text, stitched = self._as_classified(text), [0]
        for offsets in chunk_boundaries:
            while stitched[-1] < offsets[-1]:
                index = bisect_left(offsets, stitched[-1])
                if offsets[index] == stitched[-1]:
                    stitched += offsets[index + 1 :]
                else:
                    stitched.append(self.pattern.match(text, stitched[-1]).end())
        return stitched

    def encode_pieces(self, text: str, boundaries: Sequence[int]) -> bytes:
        """Encode the pre-tokens between the boundaries as packed 32-bit token ids."""
        cache = self._piece_ids
        return b"".join([cache[text[start:end]] for start, end in pairwise(boundaries)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = raw_bytes(tokens)
        return to_binaries(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

    @cached_property
    def _piece_ids(self) -> "_PieceIds":
        return _PieceIds(self._merger(r"(?s).+"))

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _find_unassigned(self) -> np.ndarray:
        """Flag code points that are letters or numbers in ``regex`` but not yet in tiktoken."""
        code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
        all_chars = code_points.tobytes().decode("utf-32-le")
        unassigned = np.zeros(0x110000, bool)
        alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
        encoder = self._merger(r"[\p{L}\p{N}]")
        unknown_chars = set(alphanumerics) - set(
            encoder.decode(encoder.encode_ordinary(alphanumerics))
        )
        unassigned[[ord(char) for char in unknown_chars]] = True
        return unassigned

    def _as_classified(self, text: str) -> str:
        """Replace letters and numbers unknown to tiktoken with '?' to match its pre-tokenization."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unassigned = self._unassigned.take(code_points)
        if not unassigned.any():
            return text
        return (
            np.where(unassigned, ord("?"), code_points)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )


class _PieceIds(dict):
    """A bounded, lazily populated cache from pre-tokens to their packed token ids."""

    def __init__(self, encoder: tiktoken.Encoding):
        super().__init__()
        self._merge = encoder.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merge(piece)).tobytes()
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``token_ids`` for every row, including duplicates.

    The ids match tiktoken's for any chunk size and overlap. Special tokens are not recognised, and
    null or empty text produces no ids. Chunks of long texts are distributed across the cluster;
    single-chunk texts need no stitching and are not shuffled.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunks must be positive, and their overlap must not be negative"
        )
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def find_boundaries(
        chunks: pa.Array, starts: pa.Array, is_last_flags: pa.Array
    ) -> pa.Array:
        rows = zip(chunks, starts.to_pylist(), is_last_flags.to_pylist())
        return _unpack_int_lists(
            array(
                "i", broadcast_vocab.value.boundaries(chunk.as_py(), start, is_last)
            ).tobytes()
            for chunk, start, is_last in rows
        )

    @arrow_udf("array<int>")
    def stitch_and_encode(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        def encode_text(text: str, offsets: pa.ListScalar) -> bytes:
            vocab = broadcast_vocab.value
            if not offsets.is_valid:
                return vocab.encode_pieces(text, vocab.boundaries(text))
            chunk_boundaries = (
                chunk.values.to_numpy().tolist() for chunk in offsets.values
            )
            return vocab.encode_pieces(text, vocab.stitch(text, chunk_boundaries))

        return _unpack_int_lists(
            encode_text(text.as_py(), offsets)
            for text, offsets in zip(texts, boundaries)
        )

    texts_df = docs.select(struct(*keep).alias("kept"), text_or_empty().alias("text"))
    is_long = length("text") > chunk_chars
    scanned_chunk = struct(
        "start",
        substring("chunk", 1, chunk_chars).alias("own"),
        find_boundaries("chunk", "start", "is_last").alias("boundaries"),
    )
    multi_chunk_df = (
        _split_into_chunks(texts_df.where(is_long), chunk_chars, overlap_chars)
        .withColumn("scanned", scanned_chunk)
        .groupBy("kept", "digest", "copies")
        .agg(sort_array(collect_list("scanned")).alias("chunks"))
        .select(
            "kept",
            array_join("chunks.own", "").alias("text"),
            col("chunks.boundaries").alias("scans"),
            "copies",
        )
    )
    single_chunk_df = texts_df.where(~is_long).select(
        "kept", "text", lit(1).alias("copies")
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df, allowMissingColumns=True)
        .select("kept", "copies", stitch_and_encode("text", "scans").alias("token_ids"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("kept.*", "token_ids")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated raw bytes of each row's ``token_ids``.

    A null array decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    broadcast_vocab = share(encoded_df.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = batch_slices(ids.offsets.to_numpy())
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(ids[batch_slice]) for batch_slice in slices]
        )

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def pack_ids(encoded_df: DataFrame) -> DataFrame:
    """Add ``packed_ids``, the ``token_ids`` as little-endian 32-bit integers."""

    @arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return to_binaries(
            np.asarray(ids.flatten(), "<i4"), 4 * lengths_to_offsets(lengths)
        )

    return encoded_df.withColumn("packed_ids", pack("token_ids"))


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per chunk of each distinct document, with the document's input row count.

    Each text is split in a single pass, because every ``substring`` call would scan from the start.
    """
    parts_per_chunk = 1 + -(-overlap_chars // chunk_chars)

    def add_overlap(parts: Column) -> Column:
        return transform(
            parts,
            lambda _, index: struct(
                (index * chunk_chars).alias("start"),
                array_join(F.slice(parts, index + 1, parts_per_chunk), "")
                .substr(1, chunk_chars + overlap_chars)
                .alias("chunk"),
                (index == size(parts) - 1).alias("is_last"),
            ),
        )

    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    return (
        texts_df.select(
            "kept", xxhash64("text").alias("digest"), let(parts, add_overlap).alias("c")
        )
        .select("kept", "digest", inline("c"))
        .groupBy("kept", "digest", "start", "chunk", "is_last")
        .agg(count("*").alias("copies"))
    )


def _unpack_int_lists(packed: Iterable[bytes]) -> pa.Array:
    values, offsets = bytearray(), [0]
    for row in packed:
        values += row
        offsets.append(len(values) // 4)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(values, np.int32))
