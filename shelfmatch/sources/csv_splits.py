"""Parallel reader for multiline CSV files, using multiple tasks per file.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether a newline ends a record. The number of preceding quotes resolves this: escaped quotes come
in pairs, so a newline is inside a quoted field if and only if that number is odd.

Files are read as plain text, split according to Spark's file source settings. The first pass
computes statistics per split for both possible start states, inside and outside quotes. Prefix sums
of these give each split's start position, and the second pass assembles its lines into records.
Only fragments of records that cross a boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfmatch.functions.matrices import to_lists
from shelfmatch.sources.records import with_fields
from shelfmatch.sources.workspace import store

POSITION_COLUMNS = ("file", "record_no", "line_no")
MAX_RECORD_BYTES = 64 << 20

_HEADER_RECORD_NO = -1
_SPLIT_STATS_SCHEMA = "file string, start long, split long, lines long, odd long, outside long, inside long"
_FRAGMENT_SCHEMA = (
    "file string, record_no long, line_no long, record string, is_whole boolean"
)


class _ParsePosition(NamedTuple):
    """Parser state at the start of a line: quote state, line number and next record number."""

    inside: int
    line_no: int
    record_no: int


class Records(NamedTuple):
    """Parsed records (``valid``) and rejected ones (``refused``) with their ``problem`` and raw text."""

    valid: DataFrame
    refused: DataFrame


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Records:
    """Read a file or directory tree into materialized tables, with :data:`POSITION_COLUMNS` first.

    ``record_no`` is a record's 0-based index in its file, and ``line_no`` is its 1-based start line.
    Every file must start with a header matching the schema. Blank lines between records are skipped,
    and a trailing carriage return is allowed. Empty fields become '' for strings and null for
    numbers. Records with a misplaced quote, a wrong field count or an invalid number are rejected;
    in ``strict`` mode they fail the job with the line number.

    All lines between two stray quotes look like one record. To keep a single task from collecting
    much of a file, the job always fails if a record spans whole splits totalling more than
    ``max_record_bytes``. It also always fails on an unclosed quote or a mismatched header.
    """
    block_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    ]
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select("value", *block_columns[:2], xxhash64(*block_columns))
    lines_df = lines_df.toDF("line", "file", "start", "split")
    start_positions = spark.sparkContext.broadcast(
        _get_split_start_positions(lines_df, max_record_bytes)
    )

    def assemble_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        positions = {}
        for split_id, batch in _iter_split_batches(batches):
            if split_id not in start_positions.value:
                raise RuntimeError(
                    "the files were split differently in the two passes; try again"
                )
            fragments, positions[split_id] = _pieces(
                batch,
                _ParsePosition(
                    *positions.get(split_id, start_positions.value[split_id])
                ),
            )
            yield fragments

    fragments_df = store(
        _parse_records(
            lines_df.mapInArrow(assemble_fragments, _FRAGMENT_SCHEMA), schema, strict
        )
    )
    sorted_fragments = sort_array(collect_list(struct("line_no", "record")))
    reassembled_df = (
        fragments_df.where("NOT is_whole")
        .groupBy("file", "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_fragments.record, "\n").alias("record"),
        )
        .withColumn("is_whole", lit(True))
    )
    complete_df = fragments_df.where("is_whole").union(
        store(_parse_records(reassembled_df, schema, strict))
    )
    records_df = complete_df.where(col("record_no") != _HEADER_RECORD_NO)
    return Records(
        records_df.where("problem IS NULL").select(*POSITION_COLUMNS, "values.*"),
        records_df.where("problem IS NOT NULL").select(
            *POSITION_COLUMNS, "problem", "record"
        ),
    )


def _get_split_start_positions(
    lines_df: DataFrame, max_record_bytes: int
) -> dict[int, tuple[int, int, int]]:
    """Return the parser state at the start of each split.

    Only a few numbers per split are collected, and the driver already lists every split anyway.
    """

    def compute_split_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in groupby(
            _iter_split_batches(batches), key=lambda item: item[0]
        ):
            line_count = 0
            quote_parity = 0
            record_counts = np.zeros(2, np.int64)
            for _, batch in split_batches:
                in_quotes = _compute_quote_states(batch["line"], quote_parity)
                record_counts += np.bincount(
                    in_quotes[:-1][_non_empty_mask(batch["line"])], minlength=2
                )
                line_count = line_count + len(batch)
                quote_parity = in_quotes[-1]
            stats = dict(
                zip(
                    ("lines", "odd", "outside", "inside"),
                    (line_count, quote_parity, *record_counts),
                )
            )
            metadata = {
                "file": batch["file"][0].as_py(),
                "start": batch["start"][0].as_py(),
            }
            yield pa.RecordBatch.from_pylist([metadata | {"split": split_id} | stats])

    positions = {}
    splits = sorted(
        lines_df.mapInArrow(compute_split_stats, _SPLIT_STATS_SCHEMA).collect()
    )
    for file, file_splits in groupby(splits, key=lambda split: split.file):
        in_quotes, line_no, record_no, first_boundaries = 0, 1, _HEADER_RECORD_NO, {}
        for split in file_splits:
            if in_quotes:
                start, line = first_boundaries.setdefault(
                    record_no, (split.start, line_no)
                )
                if split.start - start > max_record_bytes:
                    error = f"is within a record of over {max_record_bytes} bytes"
                    raise ValueError(
                        f"{file}, line {line} {error}; look for a stray quote above"
                    )
            positions[split.split] = in_quotes, line_no, record_no
            record_no += split.inside if in_quotes else split.outside
            in_quotes, line_no = in_quotes ^ split.odd, line_no + split.lines
        if in_quotes:
            raise ValueError(f"{file} has a quote that is never closed")
    return positions


def _iter_split_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slice batches at split boundaries and yield ``(split_id, batch)`` in input order."""
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        for start, end in pairwise(
            [0, *1 + np.flatnonzero(split_ids[1:] != split_ids[:-1]), len(batch)]
        ):
            yield int(split_ids[start]), batch[start:end]


def _compute_quote_states(lines: pa.Array, initial_state: int) -> np.ndarray:
    """Return the quote state (1 if inside a quoted field) before each line and after the last."""
    return (
        np.cumsum(
            np.append(initial_state, pc.count_substring(lines, '"')), dtype=np.int64
        )
        % 2
    )


def _non_empty_mask(lines: pa.Array) -> np.ndarray:
    return ~pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(
        zero_copy_only=False
    )


def _pieces(
    batch: pa.RecordBatch, position: _ParsePosition
) -> tuple[pa.RecordBatch, _ParsePosition]:
    """Return the batch's records and the next position. The first and last records may be partial."""
    in_quotes = _compute_quote_states(batch["line"], position.inside)
    starts = np.append(0, 1 + np.flatnonzero(in_quotes[1:-1] == 0))
    ends = np.append(starts[1:], len(batch))
    is_record_start = (in_quotes[starts] == 0) & _non_empty_mask(batch["line"])[starts]
    fragments = {
        "file": batch["file"].take(starts),
        "record_no": position.record_no + np.cumsum(is_record_start) - 1,
        "line_no": position.line_no + starts,
        "record": pc.binary_join(to_lists(batch["line"], ends - starts), "\n"),
        "is_whole": is_record_start & (in_quotes[ends] == 0),
    }
    next_position = _ParsePosition(
        in_quotes[-1],
        position.line_no + len(batch),
        position.record_no + is_record_start.sum(),
    )
    return (
        pa.record_batch(fragments).filter(is_record_start | (in_quotes[starts] == 1)),
        next_position,
    )


def _parse_records(
    fragments_df: DataFrame, schema: StructType, strict: bool
) -> DataFrame:
    """Parse complete records into ``values`` or a ``problem``. Rows without values keep their raw text."""
    record = col("record")
    is_whole = col("is_whole")
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    validated_df = with_fields(fragments_df, stripped).withColumn(
        "problem", when(is_whole, _first_validation_error(schema))
    )
    is_valid = is_whole & isnull("problem")
    values = struct(
        *[
            _cast_field(index, field).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )
    is_fatal = is_whole & ((col("record_no") == _HEADER_RECORD_NO) | lit(strict))
    fatal_error = raise_error(
        format_string("%s, line %d: %s", "file", "line_no", "problem")
    )
    return validated_df.select(
        *POSITION_COLUMNS,
        "is_whole",
        "problem",
        when(is_valid, values).when(is_fatal, fatal_error).alias("values"),
        when(~is_valid, record).alias("record"),
    )


def _cast_field(index: int, field: StructField) -> Column:
    return get("_fields", index).try_cast(field.dataType)


def _first_validation_error(schema: StructType) -> Column:
    """Return the first schema validation error for ``_fields``, or null if the record is valid."""
    fields = col("_fields")
    expected_header = ",".join(schema.names)
    header_error = when(
        ~fields.eqNullSafe(lit(schema.names)), f"the header is not {expected_header}"
    )
    error = when(col("record_no") == _HEADER_RECORD_NO, header_error).when(
        ~size(fields).eqNullSafe(len(schema)), f"not a record of {len(schema)} fields"
    )
    for index, column in enumerate(schema):
        if not isinstance(column.dataType, StringType):
            cast_failed = (get(fields, index) != "") & isnull(
                _cast_field(index, column)
            )
            error = error.when(cast_failed, f"bad {column.name}")
    return error
