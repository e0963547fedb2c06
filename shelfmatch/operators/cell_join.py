"""Nearest-neighbour join between queries and the points in the index cells they probe.

Queries have ``id``, ``_vector`` and the list ``_cells``; members have ``cell``, ``id``, ``label``
and ``vector``. Candidate pairs are never emitted: a task returns only the top k for each query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
)

from shelfmatch.functions.distances import CellBlock
from shelfmatch.functions.draws import random_int
from shelfmatch.operators.lookup import LookupTable, vector_budget
from shelfmatch.operators.ranking import top_per_group
from shelfmatch.sources.workspace import materialize

NEIGHBOURS_SCHEMA = "array<struct<distance: double, id: bigint, label: bigint>>"

_PARTIAL_RESULT_SCHEMA = f"id bigint, found {NEIGHBOURS_SCHEMA}"
_QUERY_COLUMNS = ("id", "_vector", "_cells")
_MEMBER_COLUMNS = ("id", "label", "vector")
_BATCH_QUERIES = 1 << 13


def points_fit_broadcast(points: DataFrame, num_rows: int, width: int) -> bool:
    """Check whether ``num_rows`` rows with a ``vector`` of this width fit the broadcast budget."""
    value_bytes = 4 if dict(points.dtypes)["vector"] == "array<float>" else 8
    return num_rows * (32 + value_bytes * width) <= vector_budget(points.sparkSession)


@dataclass(frozen=True)
class CellJoin:
    """A join that adds each query's ``count`` nearest members as ``neighbours``.

    ``task_rows`` limits the number of rows that a task holds.
    """

    width: int
    count: int
    skip_own_id: bool
    task_rows: int

    def with_members_broadcast(
        self, queries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Broadcast the members to avoid a shuffle. The caller must check they fit the budget."""
        points = members.select("cell", *_MEMBER_COLUMNS).toArrow().combine_chunks()
        broadcast_points = members.sparkSession.sparkContext.broadcast(points)

        @arrow_udf(NEIGHBOURS_SCHEMA)
        def find_nearest(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            block = CellBlock(broadcast_points.value, self.width)
            for columns in batches:
                yield block.search(*columns, self.count, self.skip_own_id)

        # Mark the UDF nondeterministic so filters on the result do not make Spark run it twice.
        neighbours = find_nearest.asNondeterministic()(*_QUERY_COLUMNS)
        return queries.withColumn("neighbours", neighbours).drop("_cells")

    def by_shuffle(self, queries: DataFrame, members: DataFrame) -> DataFrame:
        """Join inputs of any size with a shuffle.

        Skewed cells are salted on both sides: members by ``shard`` and queries by ``shift``.
        """
        queries = materialize(queries)
        probes = queries.select("id", "_vector", explode("_cells").alias("cell"))
        cell_stats = (
            members.selectExpr("cell", "1 AS points", "0 AS visitors")
            .union(probes.selectExpr("cell", "0", "1"))
            .groupBy("cell")
            .agg(
                ceil(F.sum("points") / self.task_rows).alias("shards"),
                ceil(F.sum("visitors") / self.task_rows).alias("shifts"),
                F.count("*").alias("rows"),
            )
            .where("shards > 0 AND shifts > 0")
        )
        cell_stats = LookupTable.measure(materialize(cell_stats), "cell", usage="rows")
        probes = cell_stats.join(probes).withColumn("_cells", array("cell"))
        partial_results = (
            _group_by_task(
                probes, _explode_salts("shards"), _assign_salt("shifts"), _QUERY_COLUMNS
            )
            .cogroup(
                _group_by_task(
                    cell_stats.join(members),
                    _assign_salt("shards"),
                    _explode_salts("shifts"),
                    _MEMBER_COLUMNS,
                )
            )
            .applyInArrow(
                lambda cell_queries, points: self._search(cell_queries, points),
                _PARTIAL_RESULT_SCHEMA,
            )
        )
        return self._with_best(queries, partial_results)

    def _search(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        block = CellBlock(points, self.width)
        batches = queries.select(_QUERY_COLUMNS).to_batches(_BATCH_QUERIES)
        results = [
            block.search(*batch.columns, self.count, self.skip_own_id)
            for batch in batches
        ]
        return pa.table(
            {"id": queries["id"], "found": pa.chunked_array(results)} if results else {}
        )

    def _with_best(self, queries: DataFrame, partial_results: DataFrame) -> DataFrame:
        candidates = partial_results.select("id", explode("found").alias("candidate"))
        top_k = (
            top_per_group(candidates, ["id"], ["candidate"], self.count)
            .groupBy("id")
            .agg(sort_array(collect_list("candidate")).alias("neighbours"))
        )
        joined = queries.drop("_cells").join(top_k.hint("merge"), "id", "left")
        return joined.withColumn("neighbours", coalesce("neighbours", array()))


def _assign_salt(salt_count_col: str) -> Column:
    return random_int(col(salt_count_col), "id")


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def _group_by_task(
    df: DataFrame, member_salt: Column, query_salt: Column, payload: tuple
) -> GroupedData:
    # Both sides may derive from the same table; renaming avoids ambiguous column references.
    key = ("cell", "shard", "shift")
    return (
        df.select("cell", member_salt, query_salt, *payload)
        .toDF(*key, *payload)
        .groupBy(*key)
    )
