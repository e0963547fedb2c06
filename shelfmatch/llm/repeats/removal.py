"""Remove repeated substrings from documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from shelfmatch.llm.arrays import merge_ranges
from shelfmatch.llm.documents import (
    document_key,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelfmatch.llm.repeats.difference_cover import BLOCK_BYTES, find_duplicate_windows
from shelfmatch.llm.repeats.regions import (
    COMMON_ANCHOR_THRESHOLD,
    find_candidate_regions,
)
from shelfmatch.llm.repeats.sample_sort import RANGE_RECORDS
from shelfmatch.llm.repeats.shards import SHARD_BYTES, find_repeats_in_shards
from shelfmatch.sources.workspace import configured, store

REPEAT_BYTES = 100

# Each step writes its output to a table, so its shuffle files can be deleted once it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Layout:
    """Settings that control how the work is partitioned. They never affect the result.

    Disabling ``combine`` skips shard-local deduplication, so the distributed suffix array resolves
    every match, at many times the shuffle volume. Setting ``common_above=0`` also disables the
    pre-filtering of candidate windows.
    """

    combine: bool = True
    common_above: int = COMMON_ANCHOR_THRESHOLD
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = BLOCK_BYTES
    range_records: int = RANGE_RECORDS


def remove_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, layout: Layout = Layout()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs earlier.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one.
    Substrings may overlap, never cross document boundaries, and are matched against the original
    input. Texts shorter than ``length`` bytes are unchanged.

    Returns every row with ``n_bytes``, ``n_removed``, ``removed_spans`` (the maximal removed byte
    ranges, as ``start`` and exclusive ``end``) and ``kept_bytes``. ``text`` is replaced by the kept
    bytes, with U+FFFD for any partially removed character. A null text counts as zero bytes and
    stays null. Duplicate rows each receive their document's result.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    key = document_key()
    data = col("data")
    spans = col("spans")
    cleaned_df = (
        nest_input_columns(docs, id=key.id, digest=key.digest)
        .join(
            _find_spans_to_remove(docs, length, layout).hint("shuffle_hash"),
            ["id", "digest"],
            "left",
        )
        .withColumn(
            "data", coalesce(col("row.text").cast("string"), lit("")).cast("binary")
        )
        .withColumn("spans", coalesce(spans, array()))
        .withColumn("kept", _remove_spans(data, spans))
    )
    text = make_valid_utf8(col("kept").cast("string"))
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.end - span.start
    )
    return restore_input_columns(
        cleaned_df,
        {
            "text": when(size(spans) == 0, col("row.text")).otherwise(text),
            "n_bytes": F.length(data).cast("long"),
            "n_removed": n_removed.cast("long"),
            "removed_spans": spans,
            "kept_bytes": col("kept"),
        },
    )


def _find_spans_to_remove(docs: DataFrame, length: int, layout: Layout) -> DataFrame:
    keyed_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    texts = keyed_df.select("key.*", "text")
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        regions = store(find_candidate_regions(texts, length, layout.common_above))
        merged_spans = merge_ranges(collect_list(struct("start", "end"))).alias("spans")
        return store(
            _find_duplicates_in_regions(regions, length, layout)
            .groupBy("id", "digest")
            .agg(merged_spans)
        )


def _find_duplicates_in_regions(
    regions: DataFrame, length: int, layout: Layout
) -> DataFrame:
    def find_global_duplicates(candidates: DataFrame) -> DataFrame:
        return find_duplicate_windows(
            candidates, length, layout.block_bytes, layout.range_records
        )

    if not layout.combine:
        return find_global_duplicates(regions)
    shard_spans = store(find_repeats_in_shards(regions, length, layout.shard_bytes))
    local_duplicates = shard_spans.where("text IS NULL").drop("text")
    return local_duplicates.unionByName(
        find_global_duplicates(shard_spans.where("text IS NOT NULL"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casts between binary and string are lossless."""
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
