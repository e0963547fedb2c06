"""Array expressions that run in near-linear time in the length of the array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    ceil,
    explode,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def places(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if ``end <= start``."""
    return when(end > start, sequence(start, end - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        num_levels = ceil(log2(size(initial) + 1)).cast("int")
        return aggregate(places(lit(0), num_levels), initial, scan_step)

    return let(values.cast("array<int>"), scan)


def merge_ranges(ranges: Column) -> Column:
    """Sort and merge overlapping or adjacent structs of ``start`` and exclusive ``end``."""

    def merge_sorted(ordered: Column, max_ends: Column) -> Column:
        count = size(ordered)

        def is_boundary(i: Column) -> Column:
            return when((i == 0) | (i == count), True).otherwise(
                ordered[i].start > max_ends[i - 1]
            )

        indices = places(lit(0), count)
        return zip_with(
            F.filter(indices, lambda i: is_boundary(i)),
            F.filter(indices, lambda i: is_boundary(i + 1)),
            lambda a, b: struct(
                ordered[a].start.alias("start"), max_ends[b].alias("end")
            ),
        )

    return let(
        sort_array(ranges),
        lambda ordered: let(
            prefix_scan(ordered.end, greatest), lambda ends: merge_sorted(ordered, ends)
        ),
    )


def mask_ranges(text: Column, ranges: Column, mask: str) -> Column:
    """Replace each contiguous span of code points covered by ``ranges`` with ``mask``."""

    def apply_mask(chars: Column, spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(transform(places(start, end), lambda i: chars[i]), "")

        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(chars))
        return array_join(zip_with(starts, ends, slice_text), mask)

    masked_text = let(
        split(text, ""),
        lambda chars: let(merge_ranges(ranges), lambda spans: apply_mask(chars, spans)),
    )
    # Spark cannot run a Python UDF whose argument contains these nested lambdas. Unlike a plain
    # expression, a generator such as explode is never inlined into the next operator.
    return explode(array(when(size(ranges) > 0, masked_text).otherwise(text)))
