"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from xxhash import xxh64_intdigest

from shelfmatch.llm import batches
from shelfmatch.llm.components import salted_join, find_component_roots
from shelfmatch.llm.documents import (
    MAX_ID,
    document_key,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.llm.pivot_search import spanning_links
from shelfmatch.sources.workspace import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle is consecutive words joined by spaces. Every
    occurrence of a shingle counts. A text with fewer than ``shingle_words`` words forms a single
    shingle. A null text or a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return batches.batched_text_udf(compute, "long")(coalesce(text, lit("")))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; texts without
    words get no special treatment. A connected component's id is its smallest document id, and is
    null only if all of its ids are null.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    component_id = when(col("root.id") < MAX_ID, col("root.id")).otherwise(
        col("doc_id")
    )
    return components_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, the earliest document, per component of :func:`group_near_duplicates`."""
    groups = _assign_components(docs, shingle_words, max_distance).groupBy("root")
    earliest_keys = groups.agg(F.min("key").alias("key")).select("key.*")
    # Joining on the struct would require casting the stored key and shuffling the texts again.
    return restore_input_columns(
        nest_input_columns(docs, id=document_key().id, digest=document_key().digest)
        .dropDuplicates(earliest_keys.columns)
        .join(earliest_keys.hint("shuffle_hash"), earliest_keys.columns)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and component ``root``.

    Fingerprints are deduplicated before the search.
    """
    fingerprinted_df = store(
        docs.select(
            document_key().alias("key"),
            "doc_id",
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = store(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("key.id").alias("id"))
    )
    roots = (
        distinct_fingerprints.select(
            "fingerprint", struct("id", "fingerprint").alias("node")
        )
        .join(
            find_component_roots(spanning_links(distinct_fingerprints, max_distance)),
            "node",
            "left",
        )
        .select("fingerprint", coalesce("root", "node").alias("root"))
    )
    return salted_join(fingerprinted_df, roots, "fingerprint", col("key"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = batches.segment_ids(counts) * 256
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = np.packbits(
            2 * (histogram @ byte_to_bits) > counts[:, None]
        )
    return pa.array(majority_bits.view(np.int64).ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles in each text."""
    words, lengths = batches.split_words(pc.ascii_lower(texts))
    word_bytes, offsets = batches.raw_bytes(
        pc.binary_join_element_wise(words.cast("string"), "", " ")
    )
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = batches.ragged_range(batches.lengths_to_offsets(lengths)[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_words), counts)
    data = word_bytes.tobytes()
    spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    hashes = [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans]
    return np.array(hashes, np.uint64), counts
