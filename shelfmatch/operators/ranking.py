"""Skew-resistant row numbers and running sums.

A plain window sends each group to one task, and a global ordering sends every row to one task.
Here the rows are range-partitioned evenly, and each partition is summed in the pass that sorts it.
A group that holds a third of all rows just spans more partitions. Offsets are then joined in to
include earlier partitions and exclude earlier groups, so the rows are shuffled only once.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.types import IntegralType

from shelfmatch.operators.lookup import LookupTable
from shelfmatch.sources.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in the lowest 33 bits.
_PARTITION_ID_STRIDE = 1 << 33

Sums = Mapping[str, Column | int]


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Sums,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum and a group total, ``<name>_total``, for each entry of ``sums``.

    ``order_by`` must uniquely order the rows within a group. Nulls count as zero.
    """
    # Range boundaries are sampled, so materialize them before two branches depend on them.
    partitioned = materialize(
        df.repartitionByRange(*groups, *order_by)
        .sortWithinPartitions(*groups, *order_by)
        .withColumn("_place", monotonically_increasing_id())
        .withColumns(
            {
                f"_{name}_in_range": _partition_running_sum(df, value)
                for name, value in sums.items()
            }
        )
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return _window_running_sums(partitioned.coalesce(1), sums, groups).drop(
            *partitioned.drop(*df.columns).columns
        )

    # Wrapping the group columns in a struct makes the join null-safe.
    group_key = (struct(*groups) if groups else lit(0)).alias("group")
    join_key = struct(group_key, expr(f"_place div {_PARTITION_ID_STRIDE} AS range"))
    partitioned = partitioned.withColumn("_part", join_key)
    offsets = _range_offsets(partitioned, sums)
    if groups:
        joined = LookupTable.measure(
            materialize(offsets), "_part", usage="_part_rows"
        ).join(partitioned)
    else:
        # Safe to broadcast: there is at most one row per shuffle partition.
        joined = partitioned.join(broadcast(offsets), "_part")
    sum_exprs = [
        (f"_{name}_in_range + _{name}_offset AS {name}", f"{name}_total")
        for name in sums
    ]
    return joined.select(
        *df.columns, *[expr(sql) for pair in sum_exprs for sql in pair]
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Number each group's rows from 1 and add the group's size as ``<name>_total``."""
    return running_sums(df, order_by, {name: 1}, groups)


def top_per_group(
    df: DataFrame,
    groups: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies a small limit before the shuffle, so a skewed group sends only ``limit`` rows from
    each task.
    """
    ranked = df.withColumn(
        name, row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    return ranked.where(col(name) <= limit)


def first_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, using map-side aggregation."""
    other_cols = [column for column in df.columns if column not in {*groups, *order_by}]
    return (
        df.groupBy(*groups)
        .agg(F.min(struct(*order_by, *other_cols)).alias("_first"))
        .select(*groups, "_first.*")
        .select(*df.columns)
    )


def _partition_running_sum(df: DataFrame, value: Column | int) -> Column:
    """Return the running sum of ``value`` within each partition."""
    if isinstance(value, int):
        return value * (col("_place") % _PARTITION_ID_STRIDE + 1)

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = None
        for values in batches:
            sums = pc.cumulative_sum(values.fill_null(0), start=running_total)
            running_total = sums[-1]
            yield sums

    dtype = (
        "long"
        if isinstance(df.select(value).schema[0].dataType, IntegralType)
        else "double"
    )
    return arrow_udf(accumulate, dtype).asNondeterministic()(value.cast(dtype))


def _null_safe_sum(value: Column | int) -> Column:
    return F.sum(coalesce(lit(value), lit(0)))


def _window_running_sums(
    partitioned: DataFrame, sums: Sums, groups: Sequence[str]
) -> DataFrame:
    """Compute running sums and totals for a single partition, where a window needs no shuffle."""
    group_window = Window.partitionBy(
        expr(f"_place div {_PARTITION_ID_STRIDE}"), *groups
    )
    windows = {"": group_window.orderBy("_place"), "_total": group_window}
    return partitioned.withColumns(
        {
            name + suffix: _null_safe_sum(value).over(window)
            for name, value in sums.items()
            for suffix, window in windows.items()
        }
    )


def _range_offsets(partitioned: DataFrame, sums: Sums) -> DataFrame:
    """Compute running-sum offsets and group totals for each (group, range partition) pair."""
    group_window = Window.partitionBy("_part.group")
    running_window = group_window.orderBy("_part.range")
    last_sums = {name: max_by(f"_{name}_in_range", "_place") for name in sums}
    return (
        partitioned.groupBy("_part")
        .agg(
            count("*").alias("_part_rows"),
            *[_null_safe_sum(value).alias(name) for name, value in sums.items()],
            *[value.alias(f"_{name}_last") for name, value in last_sums.items()],
        )
        .select(
            "_part",
            "_part_rows",
            *[
                (F.sum(n).over(running_window) - col(f"_{n}_last")).alias(
                    f"_{n}_offset"
                )
                for n in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )
