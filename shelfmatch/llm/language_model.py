"""Text scoring with a neural language model and a unigram baseline.

A text is tokenised into its ASCII-lowercased words plus one end-of-text token. The network predicts
symbols: the end token, each of the most frequent words, and classes that group all other words by
suffix. Within a class, a word's probability is proportional to its corpus count plus one, and all
unseen words are treated as a single unknown word, so every context's probabilities sum to 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from shelfmatch.functions.matrices import to_lists
from shelfmatch.llm import batches
from shelfmatch.llm.batches import Words
from shelfmatch.llm.documents import document_key, text_or_empty
from shelfmatch.llm.joins import skew_aware_join
from shelfmatch.llm.log_bilinear import BOUNDARY, LogBilinear, Trainer, Trigrams
from shelfmatch.operators.summation import sum_partitions
from shelfmatch.sources.workspace import store

_SLAB_BYTES = 4 << 20
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_LENGTH = 64
_BINS_PER_DOUBLING = 16

# Shards per training round, adjusted if the shard size would fall outside these token limits.
_DEFAULT_SHARDS = 16
_MIN_SHARD_TOKENS = 200_000
_MAX_SHARD_TOKENS = 8_000_000


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network architecture and training settings.

    ``broadcast_words`` limits how many word counts are broadcast and must be at least ``own_words``.
    Counts for rarer words come from a shuffle join, so it does not affect the scores. To bound the
    broadcast size in bytes, words over 64 bytes always use the join and map to their word class.
    """

    own_words: int = 1_536
    word_classes: int = 511
    width: int = 16
    rounds: int = 4
    seed: int = 0
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts in descending order, and the word-to-symbol mapping."""

    words: pa.Array
    counts: np.ndarray
    own_words: int
    word_classes: int

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Tokenise and encode texts.

        Returns the words, each distinct word's vocabulary index (-1 if absent) and each token's symbol.
        """
        words = Words.of(pc.ascii_lower(texts))
        vocab_indices = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        has_own_symbol = (vocab_indices >= 0) & (vocab_indices < self.own_words)
        classes = word_class(words.distinct, self.word_classes)
        symbols = np.where(
            has_own_symbol, 1 + self.word_classes + vocab_indices, classes
        ).astype(np.uint16)
        return (
            words,
            vocab_indices,
            np.insert(symbols[words.codes], np.cumsum(words.lengths), BOUNDARY),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its corpus statistics. ``counts`` has the count ``n`` of each ``word``."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: Vocabulary
    masses: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
    ) -> "LanguageModel":
        """Count words and train on every token of every row, including duplicate rows.

        A null or empty text is a single end token, and long texts are not truncated. Empty input
        gives a uniform distribution over symbols. The model depends only on the rows and the
        config, not on row order or partitioning.
        """
        if not config.own_words <= min(
            config.broadcast_words, 0xFFFF - config.word_classes
        ):
            raise ValueError(
                "own_words must not exceed broadcast_words, nor the symbols 16 bits"
            )
        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        n_texts = texts.count()
        counts = store(_count_words(texts, config.word_classes))
        class_stats = counts.groupBy("class").agg(F.sum("n"), count("*")).collect()
        top_words = _most_frequent_words(counts, config.broadcast_words)
        shortlist = top_words[: config.own_words]
        vocab = Vocabulary(
            top_words["word"].combine_chunks(),
            top_words["n"].to_numpy(),
            len(shortlist),
            config.word_classes,
        )

        # A symbol's mass is the sum of its words' add-one smoothed counts, including the unknown word.
        shortlist_masses = shortlist["n"].to_numpy() + 1.0
        masses = np.concatenate(
            [[n_texts + 1.0], np.ones(config.word_classes), shortlist_masses]
        )
        for symbol, token_count, distinct_count in class_stats:
            masses[symbol] += token_count + distinct_count
        np.subtract.at(masses, shortlist["class"].to_numpy(), shortlist_masses)

        n_tokens = n_texts + sum(token_count for _, token_count, _ in class_stats)
        n_distinct = min(n_texts, 1) + sum(
            distinct_count for _, _, distinct_count in class_stats
        )
        network = _train(texts, n_tokens, vocab, masses / masses.sum(), config)
        return cls(counts, n_texts, n_tokens, n_distinct, vocab, masses, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``n_known`` counts the tokens seen in training. Both scores are the log10 probability of
        the whole text: ``score`` under the model, and ``base_score`` under an add-one smoothed
        unigram baseline. A null or empty text is a single end token, and duplicate rows are kept.

        A word outside the broadcast vocabulary can still be a hot key if it is very long or was
        rare in training. The join then salts its occurrences across several tasks.
        """
        partial_scores = store(self._score_with_common_counts(docs))
        rare_words = partial_scores.select("row", inline("rare_words"))
        term_freq = col("times")
        rare_totals = (
            skew_aware_join(
                rare_words, self.counts.select("word", "n"), "word", col("row")
            )
            .groupBy("row")
            .agg(
                F.sum(term_freq).alias("n_rare"),
                F.sum(term_freq * log1p("n")).alias("log_rare"),
            )
        )
        log_counts = col("log_common") + col("log_rare")
        log_total = col("n_tokens") * math.log(self.n_tokens + self.n_distinct + 1)
        return (
            partial_scores.join(rare_totals, "row", "left")
            .fillna({"n_rare": 0, "log_rare": 0.0})
            .select(
                "doc_id",
                "n_tokens",
                (col("n_common") + col("n_rare")).alias("n_known"),
                ((log_counts - log_total) / math.log(10)).alias("base_score"),
                ((log_counts + col("log_per_mass")) / math.log(10)).alias("score"),
            )
        )

    def _score_with_common_counts(self, docs: DataFrame) -> DataFrame:
        """Compute each row's partial sums from the broadcast vocabulary and list the words outside it."""
        tables = (
            self.lexicon,
            self.network,
            self.network.log_normalisers(),
            np.log(self.masses),
        )
        broadcast_tables = batches.share(docs.sparkSession, tables)
        n_end_tokens = self.n_texts

        def score_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
            vocab, network, normalisers, log_masses = broadcast_tables.value
            words, vocab_indices, symbols = vocab.read(rows["text"])
            lengths = words.lengths + 1
            log_probs = network.log_probabilities(
                Trigrams.of(symbols, lengths), normalisers
            )
            log_counts = np.log1p(np.append(vocab.counts, 0)[vocab_indices])[
                words.codes
            ]
            is_rare = (vocab_indices < 0)[words.codes]
            n_rare = batches.segment_sums(is_rare, words.lengths)
            columns = {
                "doc_id": rows["doc_id"],
                "n_tokens": lengths,
                "n_common": words.lengths - n_rare + min(n_end_tokens, 1),
                "log_common": batches.segment_sums(log_counts, words.lengths)
                + math.log1p(n_end_tokens),
                "log_per_mass": batches.segment_sums(
                    log_probs - log_masses[symbols], lengths
                ),
                "rare_words": _word_counts_per_text(
                    Words(words.distinct, words.codes[is_rare], n_rare)
                ),
            }
            return pa.record_batch(columns)

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(score_batch, _split_batches(record_batches))

        schema = (
            "doc_id long, n_tokens long, n_common long, log_common double, log_per_mass double,"
            " rare_words array<struct<word: string, times: long>>"
        )
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        scored_df = texts.mapInArrow(score_partition, schema)
        return scored_df.withColumn("row", monotonically_increasing_id())


def word_class(words: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each word a 1-based class by hashing its suffix bytes."""
    data, offsets = batches.raw_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        positions = offsets[1:] - from_end
        suffixes = suffixes * 257 + data.take(positions, mode="clip") * (
            positions >= offsets[:-1]
        )
    return (1 + (suffixes * 2_654_435_761 >> 16) % n_classes).astype(np.int32)


def _split_batches(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        yield from (
            batch[row_slice]
            for row_slice in batches.text_batch_slices(batch["text"], _SLAB_BYTES)
        )


def _word_counts_per_text(words: Words) -> pa.Array:
    """Return each text's distinct words with their occurrence counts in ``times``."""
    keys, term_freqs = np.unique(
        batches.segment_ids(words.lengths) << 32 | words.codes, return_counts=True
    )
    fields = [words.distinct.take(keys & 0xFFFFFFFF), pa.array(term_freqs)]
    lengths = np.bincount(keys >> 32, minlength=len(words.lengths))
    return to_lists(pa.StructArray.from_arrays(fields, ["word", "times"]), lengths)


def _count_words(texts: DataFrame, n_classes: int) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(record_batches):
            words, counts = pc.value_counts(
                batches.split_words(pc.ascii_lower(rows["text"]))[0]
            ).flatten()
            yield pa.record_batch(
                {"word": words, "class": word_class(words, n_classes), "n": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, class int, n long"
    )
    return partial_counts.groupBy("word", "class").agg(F.sum("n").alias("n"))


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words short enough to broadcast, breaking ties by word.

    A count histogram filters out most other words first, so tasks need not each send ``limit`` rows.
    """
    words = counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    count_bin = floor(_BINS_PER_DOUBLING * log2("n"))
    min_bin = 0
    n_covered = 0
    for min_bin, bin_size in sorted(
        words.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (n_covered := n_covered + bin_size) >= limit:
            break
    return (
        words.where(count_bin >= min_bin)
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _train(
    texts: DataFrame,
    n_tokens: int,
    vocab: Vocabulary,
    frequencies: np.ndarray,
    config: LanguageModelConfig,
) -> LogBilinear:
    """Train for one epoch, split into rounds that each use a random subset of the texts.

    A document's hash determines its round, its shard in that round and its position in the shard.
    """
    broadcast_vocab = batches.share(texts.sparkSession, vocab)

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _split_batches(record_batches):
            words, _, symbols = broadcast_vocab.value.read(rows["text"])
            packed = batches.to_binaries(
                symbols, 2 * batches.lengths_to_offsets(words.lengths + 1)
            )
            yield pa.record_batch({"symbols": packed, "ticket": rows["ticket"]})

    doc_hash = xxhash64(lit(config.seed), "key").alias("ticket")
    encoded_df = store(
        texts.select("text", doc_hash).mapInArrow(
            encode_partition, "symbols binary, ticket long"
        )
    )
    tokens_per_round = max(n_tokens, 1) / config.rounds
    preferred_shards = min(
        _DEFAULT_SHARDS, math.ceil(tokens_per_round / _MIN_SHARD_TOKENS)
    )
    n_shards = max(preferred_shards, math.ceil(tokens_per_round / _MAX_SHARD_TOKENS))
    shard_id = floor(pmod("ticket", config.rounds * n_shards) / config.rounds).cast(
        "int"
    )
    network = LogBilinear.untrained(frequencies, config.width, config.seed)
    for round_index in range(config.rounds):
        rows = (
            encoded_df.where(pmod("ticket", config.rounds) == round_index)
            .repartitionById(n_shards, shard_id)
            .sortWithinPartitions("ticket", "symbols")
        )
        network = _train_and_average(
            rows, network, frequencies, [config.seed, round_index]
        )
    return network


def _train_and_average(
    rows: DataFrame, network: LogBilinear, frequencies: np.ndarray, seed: list[int]
) -> LogBilinear:
    """Train one model replica per partition and average the parameters, weighted by token count."""

    def train_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        trainer = Trainer(network, frequencies, rng)
        for chunk in batches.rebatch_texts(
            (batch["symbols"] for batch in record_batches), _SLAB_BYTES
        ):
            data, offsets = batches.raw_bytes(chunk)
            trainer.learn(Trigrams.of(data.view(np.uint16), np.diff(offsets) // 2))
        return np.append(trainer.model.values, 1.0) * trainer.seen

    weighted_sums = sum_partitions(rows, train_partition, len(network.values) + 1)
    return (
        network.with_values(weighted_sums[:-1] / weighted_sums[-1])
        if weighted_sums[-1]
        else network
    )
