"""Skew-aware joins against a lookup table whose size grows with the data.

The table size is estimated first. If it fits the broadcast budget, the whole table is broadcast.
Otherwise only the most frequently used entries are broadcast and the rest use a shuffle join. This
keeps hot keys out of the shuffle without dropping any entries. Skew that the usage counts do not
capture is left to Spark's adaptive skew join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, FloatType, StringType, StructType

from shelfmatch.sources.workspace import materialize

BUDGET_SETTING = "spark.shelfmatch.broadcastBytes"
DEFAULT_BUDGET = 256 << 20
VECTOR_BUDGET_SETTING = "spark.shelfmatch.vectorBroadcastBytes"
DEFAULT_VECTOR_BUDGET = 32 << 20

_ROW_OVERHEAD = 32
_JOIN_MEMORY_FACTOR = 4
_BINS_PER_DOUBLING = 16


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BUDGET_SETTING, str(DEFAULT_BUDGET)))


def vector_budget(spark: SparkSession) -> int:
    """Return the byte limit for broadcast vectors, which are copied per Python worker or join."""
    vector_limit = int(
        spark.conf.get(VECTOR_BUDGET_SETTING, str(DEFAULT_VECTOR_BUDGET))
    )
    return min(vector_limit, broadcast_budget(spark))


def vector_join_budget(spark: SparkSession) -> int:
    """Return the byte limit for the vectors in a single broadcast join.

    The limit is lower because the application holds collected, hashed and serialized copies.
    """
    return vector_budget(spark) // _JOIN_MEMORY_FACTOR


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate the size of ``df`` and return whether it fits the broadcast budget."""
    return _count_rows_and_bytes(df)[1] <= broadcast_budget(df.sparkSession)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table split into a broadcast ``head`` and, if too large, a shuffled ``tail``."""

    key: str
    size: int
    head: DataFrame
    tail: DataFrame | None

    @classmethod
    def measure(
        cls,
        entries: DataFrame,
        key: str,
        usage: str | DataFrame,
        budget: int | None = None,
    ) -> "LookupTable":
        """Estimate the size of ``entries`` and split them into head and tail if needed.

        ``entries`` must have a unique key and should be cheap to reread. ``usage`` is either the
        name of a column of lookup counts or the DataFrame to be joined, whose keys are counted only
        if the table exceeds the budget. The head holds at most ``budget`` bytes, which defaults to
        :func:`broadcast_budget`.
        """
        if budget is None:
            budget = broadcast_budget(entries.sparkSession)
        num_rows, total_bytes = _count_rows_and_bytes(entries)
        if total_bytes <= budget:
            return cls(key, num_rows, entries, None)

        if isinstance(usage, str):
            usage_df = entries.withColumn("_usage", col(usage))
        else:
            key_counts = materialize(usage.groupBy(key).agg(count("*").alias("_usage")))
            usage_df = entries.join(key_counts, key, "left").fillna({"_usage": 0})
        # Bin entries by lookups per byte on a log scale, giving at most a few thousand bins.
        entry_bytes = estimate_row_bytes(entries)
        usage_bin = floor(_BINS_PER_DOUBLING * log2((col("_usage") + 1) / entry_bytes))
        min_head_bin = float("inf")
        for bin_id, bin_bytes in sorted(
            usage_df.groupBy(usage_bin).agg(F.sum(entry_bytes)).collect()
        )[::-1]:
            budget -= bin_bytes
            if budget < 0:
                break
            min_head_bin = bin_id
        head = usage_df.where(usage_bin >= min_head_bin).select(*entries.columns)
        tail = usage_df.where(usage_bin < min_head_bin).select(*entries.columns)
        return cls(key, num_rows, head, tail)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is 'inner' or 'left'."""
        if self.tail is None:
            return df.join(broadcast(self.head), self.key, how)
        joined_df = df.join(
            broadcast(self.head.withColumn("_hot", lit(True))), self.key, how
        )
        resolved_df = joined_df.where(col("_hot") | isnull(self.key)).drop("_hot")
        return resolved_df.unionByName(self.join_tail(df, how))

    def join_tail(
        self, df: DataFrame, how: str = "inner", distinct: bool = False
    ) -> DataFrame:
        """Join the tail to the rows of ``df`` whose key is neither null nor in the head."""
        hot_keys = broadcast(self.head.select(self.key))
        cold_df = df.where(isnotnull(self.key)).join(hot_keys, self.key, "left_anti")
        return (cold_df.distinct() if distinct else cold_df).join(
            self.tail.hint("merge"), self.key, how
        )

    def translate(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        items: Column,
        value: Column,
        output_col: str,
    ) -> DataFrame:
        """Map each element of ``items`` to ``value``, preserving order, per unique ``row_key``.

        ``value`` can reference the join key and the lookup columns. The lookup columns are null for
        unmatched items.
        """
        exploded_df = df.select(
            *row_key, posexplode_outer(items).alias("_place", self.key)
        )
        indexed_value = when(
            isnotnull("_place"), struct("_place", value.alias("value"))
        )
        return (
            self.join(exploded_df, "left")
            .groupBy(*row_key)
            .agg(sort_array(collect_list(indexed_value))["value"].alias(output_col))
        )


def _count_rows_and_bytes(df: DataFrame) -> tuple[int, int]:
    num_rows, total_bytes = df.agg(count("*"), F.sum(estimate_row_bytes(df))).first()
    return num_rows, total_bytes or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, in bytes."""
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    return F.expr(" + ".join([f"{_ROW_OVERHEAD}L", *size_exprs]))


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr``, in bytes."""
    if isinstance(dtype, StringType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType):
        element_type = dtype.elementType
        slots = 2 + len(element_type) if isinstance(element_type, StructType) else 1
        size_sql = f"{4 if isinstance(element_type, FloatType) else 8 * slots}L * array_size({expr})"
        if isinstance(element_type, StringType):
            size_sql += f" + octet_length(array_join({expr}, ''))"
        return f"16 + coalesce({size_sql}, 0)"
    return "8"
