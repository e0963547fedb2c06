"""Exact frequent phrase mining (Toivonen, "Sampling large databases for association rules").

1. Count the phrases in a sample. Those that reach a lowered threshold become *candidates*.
2. In one pass over all texts, count the candidates and their *negative border*: non-candidates
   whose subphrases are all candidates. Every other phrase contains a border phrase, so it is
   infrequent if the whole border is. The border is detected on the fly and never enumerated.
3. A frequent border phrase is a *failure*. Add the failures to the candidates and count the new
   border phrases in another pass. Repeat until a pass has no failures.

Candidates are broadcast as Bloom filters of bounded size. A false positive only widens the border,
and phrases are grouped by their bytes, so neither sampling nor hash collisions affect the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, regexp_count

from shelfmatch.functions.draws import uniform
from shelfmatch.functions.matrices import to_lists
from shelfmatch.llm import batches
from shelfmatch.llm.documents import text_or_empty
from shelfmatch.llm.hashing import BloomFilter
from shelfmatch.llm.phrases.occurrences import Pieces, batch_by_language
from shelfmatch.sources.workspace import configured, repartition_by_key, store

UNKNOWN_LANGUAGE = "und"
MIN_COUNT = 30
MAX_WORDS = 4

_PACKED_COUNTS_SCHEMA = "bucket long, lang string, phrases binary, counts binary"
_MERGE_THRESHOLD_PHRASES = 1 << 20
_PASS_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Each pass stores its result, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class Sampling:
    """Performance tuning options, which never affect the result.

    ``share`` is the fraction of documents sampled. A phrase becomes a candidate if its sample
    count reaches ``min_count * share * lowering``. Each Bloom filter is capped at ``filter_bytes``.
    Counts are aggregated in hash buckets, one per ``bucket_bytes`` of text.
    """

    share: float = 0.1
    lowering: float = 0.6
    filter_bytes: int = 32 << 20
    bucket_bytes: int = 4 << 20
    seed: int = 0


@dataclass(frozen=True)
class FrequentPhrases:
    """The result of frequent phrase mining.

    ``counts`` has ``lang``, ``phrase``, ``n_words`` and ``count`` for every frequent phrase,
    including single words and the empty phrase, whose count is the total word count.
    ``failures`` holds the number of border phrases found to be frequent in each pass.
    """

    counts: DataFrame
    failures: tuple[int, ...]

    @classmethod
    def mine(
        cls,
        docs: DataFrame,
        min_count: int = MIN_COUNT,
        max_words: int = MAX_WORDS,
        sampling: Sampling = Sampling(),
    ) -> "FrequentPhrases":
        """Find phrases of up to ``max_words`` that occur at least ``min_count`` times per ``lang``.

        ASCII letters are lowercased. Words are split on spaces and tabs, and no phrase crosses a
        line break or any of ``.,;:!?``. Overlapping occurrences and duplicate rows are counted.
        A null language becomes 'und'. Null and empty texts have no words, and an empty table has
        no phrases. Each text is processed whole by a single task, however long it is.
        """
        if min_count < 1 or max_words < 1:
            raise ValueError("min_count and max_words must be positive")
        lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
        columns = [lang, text_or_empty().cast("binary").alias("text")]
        is_sampled = (
            uniform(lit(sampling.seed), "doc_id", text_or_empty()) < sampling.share
        )
        texts = docs.select(*columns)
        sample = docs.where(is_sampled).select(*columns)
        total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
        miner = _PhraseMiner(
            max_words, 1 + total_bytes // sampling.bucket_bytes, sampling.filter_bytes
        )
        is_extendable = col("n_words").between(1, max_words - 1)

        with configured(docs.sparkSession, _PASS_SPARK_CONF):
            # Maximum-length phrases cannot be extended, so they need not be candidates.
            sample_min_count = max(
                math.ceil(min_count * sampling.share * sampling.lowering), 1
            )
            candidates = miner.count(sample, [], sample_min_count, max_words - 1).where(
                is_extendable
            )
            candidate_filters = [miner.filter_of(candidates)]
            pass_results = [miner.count(texts, candidate_filters, min_count, max_words)]
            candidate_keys = candidates.select("lang", "phrase").hint("merge")
            failures = store(
                pass_results[0]
                .where(is_extendable)
                .join(candidate_keys, ["lang", "phrase"], "left_anti")
            )
            failure_counts = [failures.count()]
            while failure_counts[-1]:
                # Every later failure contains a current one, so each pass can prune the input.
                candidate_filters.append(miner.filter_of(failures))
                texts = miner.narrow(texts, candidate_filters)
                pass_results.append(
                    miner.count(texts, candidate_filters, min_count, max_words)
                )
                failures = pass_results[-1].where(is_extendable)
                failure_counts.append(failures.count())
        return cls(reduce(DataFrame.union, pass_results), tuple(failure_counts))


@dataclass(frozen=True)
class _PhraseMiner:
    """Runs the mining passes over ``lang`` and ``text`` rows, storing the result of each."""

    max_words: int
    buckets: int
    filter_bytes: int

    def count(
        self,
        texts: DataFrame,
        candidate_filters: Sequence[Broadcast],
        min_count: int,
        max_words: int,
    ) -> DataFrame:
        """Count the phrases selected for this pass and keep those that reach ``min_count``.

        Counts are pre-aggregated, so a very common phrase is shuffled only once per batch. Most
        border phrases occur once, so each batch's phrases are packed into one row per bucket.
        """

        def compute_partial_counts(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = [broadcast.value for broadcast in candidate_filters]
            for lang, text_batch in batch_by_language(record_batches):
                segments = Pieces.of(lang, text_batch)
                masks = segments.to_count(max_words, filters)
                counts = segments.tally(masks)
                word_total = pa.table(
                    [[b""], [0], [int(masks[0].sum())]], schema=counts.schema
                )
                yield _pack_counts(
                    lang, pa.concat_tables([counts, word_total]), self.buckets
                )

        def merge_counts(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials = []
            for packed_batch in record_batches:
                partials.append(_unpack_counts(packed_batch))
                if sum(map(len, partials[1:])) > max(
                    len(partials[0]), _MERGE_THRESHOLD_PHRASES
                ):
                    partials = [_sum_counts(partials)]
            yield from _sum_counts(partials).filter(
                pc.field("count") >= min_count
            ).to_batches()

        by_bucket = repartition_by_key(
            texts.mapInArrow(compute_partial_counts, _PACKED_COUNTS_SCHEMA), "bucket"
        ).groupBy("bucket")
        totals = by_bucket.applyInArrow(
            merge_counts, "lang string, phrase binary, count long"
        )
        phrase = col("phrase").cast("string")
        n_words = regexp_count(phrase, lit("[^ ]+")).alias("n_words")
        return store(totals.select("lang", phrase.alias("phrase"), n_words, "count"))

    def filter_of(self, phrases: DataFrame) -> Broadcast:
        """Build and broadcast a Bloom filter from a stored table of phrases."""

        def hash_phrases(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_by_language(record_batches):
                yield pa.record_batch(
                    {"hash": Pieces.of(*batch).piece_hashes().view(np.int64)}
                )

        texts = phrases.select("lang", col("phrase").cast("binary").alias("text"))
        hashes = texts.mapInArrow(hash_phrases, "hash long")
        bloom_filter = BloomFilter.of(hashes, phrases.count(), self.filter_bytes)
        return batches.share(phrases.sparkSession, bloom_filter)

    def narrow(
        self, texts: DataFrame, candidate_filters: Sequence[Broadcast]
    ) -> DataFrame:
        """Keep only the text segments that contain a phrase selected for this pass."""

        def filter_segments(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = [broadcast.value for broadcast in candidate_filters]
            for lang, text_batch in batch_by_language(record_batches):
                segments = Pieces.of(lang, text_batch)
                matched = segments.holding(segments.to_count(self.max_words, filters))
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(matched)), "text": matched}
                )

        return store(texts.mapInArrow(filter_segments, "lang string, text binary"))


def _pack_counts(lang: str, phrase_counts: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Serialise to one row per bucket, with newline-delimited phrases and packed uint32 counts."""
    bucket_ids = (phrase_counts["hash"].to_numpy() % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    ordered = phrase_counts.take(np.argsort(bucket_ids, kind="stable"))
    nonempty_buckets, lengths = np.unique(bucket_ids, return_counts=True)
    counts = ordered["count"].to_numpy().astype(np.uint32)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int64),
            "lang": pa.repeat(lang, len(nonempty_buckets)),
            "phrases": pc.binary_join(
                to_lists(ordered["phrase"].combine_chunks(), lengths), b"\n"
            ),
            "counts": batches.to_binaries(
                counts, counts.itemsize * batches.lengths_to_offsets(lengths)
            ),
        }
    )


def _unpack_counts(packed_batch: pa.RecordBatch) -> pa.Table:
    phrases = pc.split_pattern(packed_batch["phrases"], b"\n")
    counts = (
        batches.raw_bytes(packed_batch["counts"])[0].view(np.uint32).astype(np.int64)
    )
    lang = packed_batch["lang"].take(phrases.value_parent_indices())
    return pa.table({"lang": lang, "phrase": phrases.flatten(), "count": counts})


def _sum_counts(partial_counts: Sequence[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(partial_counts).group_by(
        ["lang", "phrase"], use_threads=False
    )
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
