"""Find and count phrase occurrences in a single-language batch of texts."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmatch.functions.matrices import to_lists
from shelfmatch.llm import batches
from shelfmatch.llm.hashing import BloomFilter, chain, hash_strings

# Both kinds of delimiter end a word. A phrase cannot cross a segment delimiter.
WORD_DELIMITERS = b" \t"
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_IN_WORD, _WORD_END, _PIECE_END = range(3)
_BYTE_KINDS = bytes(
    (
        _PIECE_END
        if byte in SEGMENT_DELIMITERS
        else _WORD_END if byte in WORD_DELIMITERS else _IN_WORD
    )
    for byte in range(256)
)
_SLAB_BYTES = 1 << 21

# One boolean mask per phrase length (1, 2, ... words), true where a selected phrase starts.
Marks = list[np.ndarray]


def batch_by_language(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Split rows of ``lang`` and binary ``text`` into single-language batches."""
    for batch in record_batches:
        languages = batch["lang"].dictionary_encode()
        codes = languages.indices.to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(codes, kind="stable")
        groups = np.split(order, batches.run_starts(codes[order])[1:])
        for lang, rows in zip(languages.dictionary.to_pylist(), groups):
            for row_slice in batches.batch_slices(
                batches.lengths_to_offsets(sizes[rows]), _SLAB_BYTES
            ):
                yield lang, batch["text"].take(rows[row_slice])


class Pieces(NamedTuple):
    """Tokenised text segments. For each word in order, ``codes`` holds its index in the
    ``distinct`` vocabulary, ``hashes`` its language-specific hash, and ``piece`` its segment id.
    """

    distinct: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: pa.Array) -> "Pieces":
        """Lowercase ASCII letters and split the texts into segments and words."""
        data, offsets = batches.raw_bytes(texts)
        delimited = np.insert(data, offsets, SEGMENT_DELIMITERS[0]).tobytes().lower()
        byte_kinds = np.frombuffer(delimited.translate(_BYTE_KINDS), np.uint8)
        in_word = byte_kinds == _IN_WORD
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        word_bytes = np.frombuffer(delimited, np.uint8)[in_word]
        words = batches.to_binaries(
            word_bytes, batches.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = words.indices.to_numpy()
        hashes = chain(hash_strings(pa.array([lang])), hash_strings(words.dictionary))
        segment_ids = np.cumsum(byte_kinds == _PIECE_END, dtype=np.int32)[starts]
        return cls(words.dictionary, codes, hashes[codes], segment_ids)

    def phrase_hashes(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the phrase of length ``n_words`` at each start position."""
        hashes = self.hashes[starts]
        for offset in range(1, n_words):
            hashes = chain(hashes, self.hashes[starts + offset])
        return hashes

    def piece_hashes(self) -> np.ndarray:
        """Hash each segment as a single phrase."""
        starts = batches.run_starts(self.piece)
        lengths = np.diff(starts, append=len(self.piece))
        hashes = np.empty(len(starts), np.uint64)
        for n_words in np.unique(lengths):
            hashes[lengths == n_words] = self.phrase_hashes(
                starts[lengths == n_words], n_words
            )
        return hashes

    def to_count(
        self, max_words: int, candidate_filters: Sequence[BloomFilter]
    ) -> Marks:
        """Return masks of the phrases newly selected by the last filter (all, if there is none).

        A phrase is counted once both its prefix and its suffix, each one word shorter, are
        candidates. This selects exactly the candidates and their negative border. The first filter
        holds the candidates from the sample, and each later one holds the failures of a pass.
        """
        selected, candidates = [np.ones(len(self.codes), bool)], []
        for n_words in range(1, max_words):
            is_candidate = (
                self._among(selected[-1], n_words, candidate_filters[0])
                if candidate_filters
                else selected[-1]
            )
            candidates.append(is_candidate)
            selected.append(self._extended(is_candidate))
        newly_selected = selected
        for failure_filter in candidate_filters[1:]:
            for n_words in range(1, max_words):
                candidates[n_words - 1] |= self._among(
                    newly_selected[n_words - 1], n_words, failure_filter
                )
            expanded = [selected[0], *map(self._extended, candidates)]
            newly_selected, selected = [
                curr & ~prev for curr, prev in zip(expanded, selected)
            ], expanded
        return newly_selected

    def tally(self, masks: Marks) -> pa.Table:
        """Return ``phrase``, ``hash`` and ``count`` for each distinct phrase the masks select."""
        count_tables = []
        for n_words, starts in enumerate(map(np.flatnonzero, masks), 1):
            word_codes = {
                f"word {offset}": self.codes[starts + offset]
                for offset in range(n_words)
            }
            occurrences = pa.table(
                word_codes | {"hash": self.phrase_hashes(starts, n_words)}
            )
            counts = occurrences.group_by(
                list(word_codes), use_threads=False
            ).aggregate([("hash", "min"), ([], "count_all")])
            decoded_words = [self.distinct.take(counts[name]) for name in word_codes]
            columns = [
                pc.binary_join_element_wise(*decoded_words, b" "),
                *counts.columns[n_words:],
            ]
            count_tables.append(pa.table(columns, ["phrase", "hash", "count"]))
        return pa.concat_tables(count_tables)

    def holding(self, masks: Marks) -> pa.Array:
        """Return each segment that contains a selected phrase as a separate text."""
        word_mask = np.isin(self.piece, self.piece[np.any(masks, axis=0)])
        lengths = np.unique(self.piece[word_mask], return_counts=True)[1]
        return pc.binary_join(
            to_lists(self.distinct.take(self.codes[word_mask]), lengths), b" "
        )

    def _among(
        self, mask: np.ndarray, n_words: int, bloom_filter: BloomFilter
    ) -> np.ndarray:
        in_filter = mask.copy()
        in_filter[mask] = bloom_filter.holds(
            self.phrase_hashes(np.flatnonzero(mask), n_words)
        )
        return in_filter

    def _extended(self, mask: np.ndarray) -> np.ndarray:
        """Select the phrases one word longer whose prefix and suffix are both in ``mask``."""
        extended_mask = np.zeros_like(mask)
        extended_mask[:-1] = mask[:-1] & mask[1:] & (self.piece[:-1] == self.piece[1:])
        return extended_mask
