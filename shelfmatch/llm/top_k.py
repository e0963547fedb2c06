"""Exact top-k maximum inner product search.

Vectors are sorted by norm and dominant component so that similar ones share a shard, and each
shard's index is built and stored once. Queries are broadcast to the stored shards in blocks of
bounded size, so the vectors are never shuffled again. Each query first searches the shard with the
highest-scoring center. The k-th best score there is a lower bound, and any other shard is pruned
if the upper bound from its outline falls below it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    desc,
    format_string,
    log2,
    max_by,
    raise_error,
    signum,
    size,
    struct,
    when,
)

from shelfmatch.functions.draws import random_int
from shelfmatch.functions.matrices import iter_chunks
from shelfmatch.functions.vectors import length
from shelfmatch.llm.impact_index import (
    HIT_DTYPE,
    ImpactShard,
    Outline,
    top_k_hits,
    hit_ranks,
    pack,
    unpack,
)
from shelfmatch.llm.integer_vectors import padded_matrix
from shelfmatch.operators.lookup import broadcast_budget
from shelfmatch.operators.ranking import top_per_group
from shelfmatch.sources.workspace import materialize, store, choose_partition_count

SHARD_VALUES = 1 << 20
BLOCK_QUERIES = 1 << 16

_BINS_PER_DOUBLING = 4
_HIT_SCHEMA = ", ".join(f"{name} long" for name in ("query_id", *HIT_DTYPE.names))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both tables need an integer ``vec_id`` and a ``vector`` from ``integer_vectors.quantize``. Rows
    with a null in either column are dropped, and the rest are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. Ties go to the smaller id, and a query with
    fewer than ``k`` candidates returns them all. ``skip_own`` excludes the vector with the query's
    own id. Vectors may be of any size; overflow raises an error only if a returned score does not
    fit in a long.
    """
    return ImpactIndex.build(vectors, shard_values).search(
        queries, k, skip_own, block_queries
    )


@dataclass(frozen=True)
class ImpactIndex:
    """Stored index ``shards`` and a much smaller table of ``outlines``, both keyed by ``name``."""

    shards: DataFrame
    outlines: DataFrame
    width: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_values: int = SHARD_VALUES
    ) -> "ImpactIndex":
        """Index every valid vector, in shards of at most ``shard_values`` components."""
        vectors = store(_prepare_vectors(vectors))
        vector = col("vector")
        count, width = vectors.agg(F.count("*"), F.max(size(vector))).first()
        width = width or 1

        def build_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_chunks(record_batches, max(shard_values // width, 1)):
                ids, matrix = _as_arrays(rows, width)
                parts = {
                    "outline": Outline.around(matrix),
                    "index": ImpactShard.build(ids, matrix),
                }
                yield pa.record_batch(
                    {"name": ids[:1]} | {n: [pack(p)] for n, p in parts.items()}
                )

        max_value = array_max(vector)
        min_value = array_min(vector)
        dominant = when(max_value >= -min_value, max_value).otherwise(min_value)
        norm_bin = F.round(_BINS_PER_DOUBLING * log2(length(vector)))
        sort_key = struct(
            norm_bin, signum(dominant), array_position(vector, dominant), "vec_id"
        )
        shards = materialize(
            vectors.withColumn("place", sort_key)
            .repartitionByRange(
                choose_partition_count(vectors.sparkSession, count), "place"
            )
            .sortWithinPartitions("place")
            .drop("place")
            .mapInArrow(build_shards, "name long, outline binary, index binary")
        )
        return cls(shards, materialize(shards.drop("index")), width)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Search in query blocks that fit the broadcast budget. See :func:`top_inner_products`."""
        if k < 1:
            raise ValueError("k must be positive")
        queries, budget = store(_prepare_vectors(queries)), broadcast_budget(
            queries.sparkSession
        )
        block_queries = max(min(block_queries, budget // (16 * self.width)), 1)
        n_blocks = max(math.ceil(queries.count() / block_queries), 1)
        block_hits = (
            self._search_block(
                queries.where(random_int(n_blocks, "vec_id") == block_id), k, skip_own
            )
            for block_id in range(n_blocks)
        )
        order = [desc("beyond"), desc("score"), "vec_id"]
        top_hits = top_per_group(
            reduce(DataFrame.union, block_hits), ["query_id"], order, k
        )
        error_message = format_string(
            "the score of %d and %d exceeds 64 bits", "query_id", "vec_id"
        )
        score = when(col("beyond") == 0, col("score")).otherwise(
            raise_error(error_message)
        )
        return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))

    def _search_block(self, queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        ids, matrix = _as_arrays(queries.toArrow(), self.width)
        query_block = queries.sparkSession.sparkContext.broadcast((ids, matrix))
        best_shards = self._most_promising(query_block, len(ids))
        lower_bounds = np.full(len(ids), -np.inf)
        initial_hits = self._scan(
            query_block, lambda name: best_shards == name, lower_bounds, k, skip_own
        )
        hit_stats = (
            initial_hits.where("beyond >= 0")
            .groupBy("query_no")
            .agg(F.min("score"), F.count("*"))
        )
        query_indices, min_scores, counts = (
            column.to_numpy() for column in hit_stats.toArrow()
        )
        lower_bounds[query_indices[counts == k]] = np.nextafter(
            min_scores[counts == k], -np.inf
        )
        remaining_hits = self._scan(
            query_block, lambda name: best_shards != name, lower_bounds, k, skip_own
        )
        query_block.destroy()
        return initial_hits.union(remaining_hits)

    def _most_promising(self, query_block: Broadcast, n_queries: int) -> np.ndarray:
        """Return the name of the shard with the highest-scoring center for each query."""

        def score_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            max_scores = np.full(n_queries, -np.inf)
            names = np.zeros(n_queries, np.int64)
            for row in (row for batch in record_batches for row in batch.to_pylist()):
                scores = query_block.value[1] @ Outline(*unpack(row["outline"])).centre
                names[scores > max_scores], max_scores = row["name"], np.maximum(
                    max_scores, scores
                )
            yield pa.record_batch(
                {"query_no": np.arange(n_queries), "score": max_scores, "name": names}
            )

        candidates = self.outlines.mapInArrow(
            score_shards, "query_no long, score double, name long"
        )
        query_indices, names = (
            candidates.groupBy("query_no").agg(max_by("name", "score")).toArrow()
        )
        best_shards = np.zeros(n_queries, np.int64)
        best_shards[query_indices.to_numpy()] = names.to_numpy()
        return best_shards

    def _scan(
        self,
        query_block: Broadcast,
        get_query_mask: Callable[[int], np.ndarray],
        lower_bounds: np.ndarray,
        k: int,
        skip_own: bool,
    ) -> DataFrame:
        """Return each partition's top ``k`` hits per query.

        If a score overflows a long, ``beyond`` holds its sign.
        """

        def search_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (ids, queries), thresholds, top_hits = (
                query_block.value,
                lower_bounds.copy(),
                np.zeros(0, HIT_DTYPE),
            )
            for name, outline, index in (
                row for batch in record_batches for row in zip(*batch.columns)
            ):
                is_pruned = (
                    Outline(*unpack(outline.as_py())).ceilings(queries) < thresholds
                )
                is_active = get_query_mask(name.as_py()) & ~is_pruned
                if not is_active.any():
                    continue
                shard = ImpactShard(*unpack(index.as_py()))
                hits = shard.search(
                    queries[is_active],
                    k,
                    ids[is_active] if skip_own else None,
                    thresholds[is_active],
                )
                hits["query_no"] = np.flatnonzero(is_active)[hits["query_no"]]
                needs_merge = is_active[top_hits["query_no"]]
                hits = top_k_hits(np.append(top_hits[needs_merge], hits), k)
                top_hits = np.append(top_hits[~needs_merge], hits)
                kth_hits = hits[(hit_ranks(hits) == k) & (hits["beyond"] >= 0)]
                np.maximum.at(
                    thresholds,
                    kth_hits["query_no"],
                    np.nextafter(kth_hits["score"], -np.inf),
                )
            columns = {name: top_hits[name].copy() for name in HIT_DTYPE.names}
            yield pa.record_batch({"query_id": ids[top_hits["query_no"]]} | columns)

        return store(self.shards.mapInArrow(search_partition, _HIT_SCHEMA))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<double>")).alias("vector"))
        .dropna()
    )


def _as_arrays(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the vectors, padded or truncated to ``width`` components.

    Truncating is safe because no indexed vector has more than ``width`` components.
    """
    return table["vec_id"].to_numpy(), padded_matrix(
        table["vector"].combine_chunks(), width
    )
