"""Sentence segmentation and feature extraction for a batch of texts.

A feature (cue) is the 64-bit hash of a lowercased word, a word bigram, or a word's first few bytes,
which act as a stem shared by its inflected forms.
"""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmatch.llm import batches
from shelfmatch.llm.hashing import chain, hash_strings, mix64

# Line breaks and East Asian terminators always end a sentence. The other terminators must be
# followed by a non-word character.
SENTENCE_BREAK_CHARS = "\n\r  。！？"
SENTENCE_TERMINATORS = ".!?…؟।"
STEM_BYTES = range(4, 9)
MAX_SENTENCE_LENGTH = 128

_GAP, _LETTER, _STOP, _BREAK = range(4)


def build_char_class_table() -> np.ndarray:
    """Classify every code point as a word character, a sentence delimiter or neither."""
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    char_classes = np.fromiter(
        (_LETTER if category in "LMN" else _GAP for category in categories), np.uint8
    )
    char_classes[list(map(ord, SENTENCE_TERMINATORS))] = _STOP
    char_classes[list(map(ord, SENTENCE_BREAK_CHARS))] = _BREAK
    return char_classes


class Sentences(NamedTuple):
    """Tokenized sentences, each with a ``text`` index and ``start``/``end`` code point offsets.

    Words are dictionary-encoded in order: ``codes`` indexes into ``distinct``, and ``sentence``
    holds each word's sentence index.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    distinct: pa.Array
    codes: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class_table: np.ndarray) -> "Sentences":
        """Split texts into sentences using the table from :func:`build_char_class_table`.

        A sentence spans from its first word to its last. Runs of more than
        :data:`MAX_SENTENCE_LENGTH` words are split into multiple sentences.
        """
        joined = "\n".join(["", *texts.to_pylist(), ""])
        char_classes = char_class_table[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ]
        in_word = char_classes == _LETTER
        word_starts, word_ends = (
            1 + np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        is_boundary = (char_classes[:-1] == _BREAK) | (
            (char_classes[:-1] == _STOP) & ~in_word[1:]
        )
        run_starts = batches.run_starts(
            np.cumsum(is_boundary, dtype=np.int32)[word_starts]
        )
        word_positions = batches.ragged_range(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(word_starts))
        )
        is_first_word = word_positions % MAX_SENTENCE_LENGTH == 0
        sentence_starts = word_starts[is_first_word]
        sentence_ends = word_ends[np.roll(is_first_word, -1)]
        text_offsets = 1 + batches.lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + 1
        )
        text_ids = np.searchsorted(text_offsets, sentence_starts, "right") - 1

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_boundaries = np.append(
            0, byte_offsets[np.column_stack([word_starts, word_ends]).ravel()]
        )
        words = batches.to_binaries(data, word_boundaries).take(
            np.arange(1, len(word_boundaries), 2)
        )
        encoded = words.dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string())).cast(
            pa.binary()
        )
        spans = (
            sentence_starts - text_offsets[text_ids],
            sentence_ends - text_offsets[text_ids],
        )
        return cls(
            text_ids,
            *spans,
            vocabulary,
            encoded.indices.to_numpy(),
            np.cumsum(is_first_word) - 1
        )

    def cues(
        self, known_features: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every feature occurrence.

        If ``known_features`` is given, only those features are included.
        """
        word_ids, features = self._word_cues()
        bigram_starts = np.flatnonzero(self.sentence[1:] == self.sentence[:-1])
        bigrams = chain(
            features[self.codes[bigram_starts]], features[self.codes[bigram_starts + 1]]
        )
        (word_ids, features), (bigram_starts, bigrams) = _filter_known_features(
            known_features, word_ids, features
        ), _filter_known_features(known_features, bigram_starts, bigrams)

        counts = np.bincount(word_ids, minlength=len(self.distinct))
        indices = batches.ragged_range(
            batches.lengths_to_offsets(counts)[self.codes], counts[self.codes]
        )
        sentence_ids = np.append(
            np.repeat(self.sentence, counts[self.codes]), self.sentence[bigram_starts]
        )
        return sentence_ids, np.append(
            features[np.argsort(word_ids, kind="stable")][indices], bigrams
        )

    def matches(self, known_features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct pairs of sentence index and index into ``known_features``."""
        sentence_ids, features = self.cues(known_features)
        keys = np.unique(
            sentence_ids << 32 | pc.index_in(features, known_features).to_numpy()
        )
        return keys >> 32, keys & 0xFFFFFFFF

    def _word_cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return vocabulary indices and feature hashes: all whole words in order, then prefixes."""
        lengths = pc.binary_length(self.distinct).to_numpy()
        data, offsets = batches.raw_bytes(self.distinct)
        prefixes = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))[
            offsets[:-1]
        ]
        word_ids = [np.arange(len(lengths))]
        features = [hash_strings(self.distinct)]
        for prefix_length in STEM_BYTES:
            word_ids.append(np.flatnonzero(lengths >= prefix_length))
            features.append(mix64(prefixes[word_ids[-1]] << (64 - 8 * prefix_length)))
        return np.concatenate(word_ids), np.concatenate(features)


def _filter_known_features(
    known_features: pa.Array | None, source_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = features.view(np.int64)
    selection = (
        slice(None)
        if known_features is None
        else pc.is_in(features, known_features).to_numpy(zero_copy_only=False)
    )
    return source_ids[selection], features[selection]
