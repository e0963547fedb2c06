"""Removal of runs of lines that the corpus has held before, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfmatch.llm.arrays import let, merge_ranges, places
from shelfmatch.llm.documents import (
    WORD,
    document_key,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)

WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove every line that lies in a window of consecutive lines which also occurs earlier.

    Lines end at line feeds and compare exactly. Windows overlap and are judged on the input;
    earlier means in an earlier document or further up in the same one. A window of blank lines is
    layout and never counts, and a text with fewer lines than a window stays as it is.

    Returns every row with ``text`` replaced by the remaining lines (null stays null), and with
    ``n_lines`` (0 for an empty text), ``n_removed_lines`` and ``removed_lines``, the maximal
    removed runs as ``start`` and exclusive ``end``. Repeated rows each get their document's result.

    Only the first place of each window is gathered, by an aggregation that combines on the map
    side, and a document's other windows are its repeats. So no window's occurrences ever meet.
    """
    gone = aggregate("removed", lit(0), lambda total, run: total + run.end - run.start)
    return restore_input_columns(
        _strip_duplicate_windows(docs, window),
        {
            "text": col("text"),
            "n_lines": size("lines").cast("long"),
            "n_removed_lines": gone.cast("long"),
            "removed_lines": col("removed"),
        },
    )


def deduplicate_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """The rows with the texts of :func:`remove_repeated_lines`, and no further columns.

    Documents that lose all their words go. A column ``n_chars`` follows the texts that changed.
    """
    text = col("text")
    untouched = size("removed") == 0
    outputs = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        outputs["n_chars"] = when(untouched, col("row.n_chars")).otherwise(length)
    return restore_input_columns(
        _strip_duplicate_windows(docs, window).where(untouched | text.rlike(WORD)),
        outputs,
    )


def _strip_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """The wrapped rows with their ``lines``, the ``removed`` runs and the remaining ``text``."""
    if window < 1:
        raise ValueError("a window has at least one line")

    def outcome(lines: Column, removed: Column) -> Column:
        gone = flatten(transform(removed, lambda run: places(run.start, run.end)))
        left = array_except(places(lit(0), size(lines)), gone)
        rest = array_join(transform(left, lambda i: lines[i]), "\n")
        text = when(size(removed) == 0, col("row.text")).otherwise(rest)
        return struct(
            lines.alias("lines"), removed.alias("removed"), text.alias("text")
        )

    def cut(lines: Column) -> Column:
        removed = _duplicate_line_ranges(lines, col("firsts"), window)
        return let(removed, lambda bound: outcome(lines, bound))

    # As a generator, the cut is computed once, however many filters and columns use it.
    return (
        nest_input_columns(docs, key=document_key())
        .join(
            _first_window_occurrences(docs, window).hint("shuffle_hash"), "key", "left"
        )
        .select("row", inline(transform(array(_split_lines(col("row.text"))), cut)))
    )


def _first_window_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """For each document, the starts of the windows that occur nowhere earlier."""
    lines = col("lines")

    def hashed(start: Column) -> Column:
        # Two hashes give 128 bits, enough to tell apart the windows of any corpus.
        content = array_join(F.slice(lines, start + 1, window), "\n")
        high = xxhash64(content)
        low = xxhash64(lit(1), content)
        return struct(start.alias("start"), high.alias("high"), low.alias("low"))

    return (
        docs.select(
            document_key().alias("key"), _split_lines(text_or_empty()).alias("lines")
        )
        .select("key", inline(transform(_window_starts(lines, window), hashed)))
        .groupBy("high", "low")
        .agg(F.min(struct("key", "start")).alias("first"))
        .groupBy(col("first.key").alias("key"))
        .agg(collect_list("first.start").alias("firsts"))
    )


def _duplicate_line_ranges(lines: Column, firsts: Column, window: int) -> Column:
    repeats = array_except(_window_starts(lines, window), coalesce(firsts, array()))
    return merge_ranges(
        transform(
            repeats, lambda at: struct(at.alias("start"), (at + window).alias("end"))
        )
    )


def _window_starts(lines: Column, window: int) -> Column:
    def has_word(start: Column) -> Column:
        return exists(places(start, start + window), lambda i: lines[i].rlike(WORD))

    return F.filter(places(lit(0), size(lines) - window + 1), has_word)


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())
