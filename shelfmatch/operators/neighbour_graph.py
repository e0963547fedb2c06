"""Approximate k-nearest-neighbour graph with measured recall and a constant cost per point.

1. A locality-sensitive hashing (LSH) join compares the points that share a bucket.
2. NN-descent refines the result, since a neighbour's neighbour is likely a neighbour too (Dong,
   Charikar and Li, "Efficient k-nearest neighbor graph construction"). Each point hosts a candidate
   group in which its reverse neighbours are compared with each other and with its own neighbours.
3. One scan finds the exact neighbours of a fixed number of probe points. Step 2 repeats until the
   probes reach the target recall, adding hash tables whenever progress stalls.

Candidate groups are small, and each point is a query in a bounded number of them, regardless of its
in-degree. A graph can hold several neighbour lists per point, which share all comparisons. The
broadcast budget affects only the join strategy, never the result. Above the budget, nearby hosts
are grouped into one region (``district``), so each member's vector is shuffled once per region.

In a large table, shuffling a vector costs as much as thousands of comparisons. Its buckets are
therefore whole ranges of a fixed, much larger size, and a few extra hash tables replace step 2
whenever they are expected to reach the target recall with a smaller shuffle.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    struct,
    xxhash64,
)

from shelfmatch.convergence import ConvergenceWarning
from shelfmatch.functions.distances import CellBlock
from shelfmatch.functions.draws import uniform
from shelfmatch.functions.matrices import iter_chunks, to_lists, to_matrix, to_vectors
from shelfmatch.functions.meetings import (
    NeighbourListSpec,
    PointSet,
    find_neighbours_in_groups,
    merge_finds,
)
from shelfmatch.functions.memory import release_memory, releasing
from shelfmatch.operators import lsh
from shelfmatch.operators.cell_join import NEIGHBOURS_SCHEMA, points_fit_broadcast
from shelfmatch.operators.concurrency import run_concurrently
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.lsh import LshSettings, HashTable
from shelfmatch.operators.ranking import top_per_group
from shelfmatch.sources.workspace import (
    RollingCheckpoint,
    materialize,
    get_shuffle_partitions,
)

TARGET_RECALL = 0.95
MAX_ROUNDS = 12

_INFINITE_DISTANCE = "double('inf')"
_LINKS = 14
_PROBES, _PROBES_OF_A_LABEL = 400, 128
_MAX_DUPLICATES = 64
_SAMPLE_FRACTION = 1 / 64
_SAMPLED_VALUES = 1 << 23
_RANGE_SAMPLE_SIZE = 32
_DISTRICT_VALUES = 1 << 20
_REGION_SAMPLE_SIZE = 8
_SCANNED_VALUES = 1 << 21
_MERGE_BATCH_ROWS = 1 << 13
_MAX_NEW_TABLES = 48
_SHUFFLED_VALUES = 1 << 28
_LARGE_TABLE_VALUES = 1 << 23
_RANGE_VALUES = 1 << 20
_RANGES_PER_TASK = 4
# This many hash tables shuffle about as much data as one NN-descent round.
_ROUND_COST_IN_TABLES = 8
# A round has stalled if it closes less than this fraction of the gap to the target recall.
_STALL_THRESHOLD = 0.25


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph whose ``rows`` hold each point's ``id`` and one column per neighbour list.

    Each neighbour is a struct of the exact ``distance``, ``id`` and ``label``, sorted by those
    fields. ``recalls`` holds the probes' recall after each round, for the worst list and label.
    """

    rows: DataFrame
    recalls: tuple[float, ...]
    _compared: DataFrame

    @classmethod
    def build(
        cls,
        points: DataFrame,
        width: int,
        lists: Sequence[NeighbourListSpec],
        recall: float = TARGET_RECALL,
        hashing: LshSettings = LshSettings(),
        judged: int | None = None,
    ) -> "NeighbourGraph":
        """Index materialized points with a unique ``id``, complete ``vector`` and long ``label``.

        Labels must have low cardinality. Each requested list is full, or holds all other points if
        there are too few. Recall is measured on whole lists, or on their first ``judged`` entries.
        Warns if it is still below target after :data:`MAX_ROUNDS`. Inputs too small to fill the
        hash tables are searched by brute force, which costs no more and is exact.
        """
        padded_specs = [spec._replace(count=max(spec.count, _LINKS)) for spec in lists]
        census = Census.of(points, 1 + max(spec.count for spec in padded_specs))
        builder = _GraphBuilder(census, width, padded_specs, hashing)
        checkpoint = RollingCheckpoint(materialize)
        if builder.largest_scope <= hashing.tables * hashing.bucket_rows:
            found, recalls, num_probes = materialize(builder.compare_all()), [1.0], 0
        else:
            eval_specs = [
                spec._replace(count=min(spec.count, judged or spec.count))
                for spec in lists
            ]
            estimator = _RecallEstimator(census, width, eval_specs)
            sample = builder.sample()
            lsh_join = partial(builder.join_buckets, estimator.probes, sample)
            regions = (
                None if builder.known else builder.districts(estimator.probes, sample)
            )

            def join_tables(seeds: range, found: DataFrame | None = None) -> DataFrame:
                batch_size = builder.tables_at_once(len(seeds))
                for start in range(0, len(seeds), batch_size):
                    found = checkpoint.advance(
                        lsh_join, seeds[start : start + batch_size], found
                    )
                return found

            jobs = [partial(join_tables, range(hashing.tables)), estimator.scan]
            found = run_concurrently(points.sparkSession, lambda job: job(), jobs)[0]
            recalls = [estimator.recall(found)]
            num_tables = hashing.tables
            has_stalled = False
            while recalls[-1] < recall and len(recalls) < MAX_ROUNDS:
                extra_tables = (
                    _estimate_extra_tables(num_tables, recalls[-1], recall)
                    * builder.is_large
                )
                if extra_tables or has_stalled:
                    seeds = range(
                        num_tables,
                        num_tables + (extra_tables or min(num_tables, _MAX_NEW_TABLES)),
                    )
                    found, num_tables = join_tables(seeds, found), seeds.stop
                else:
                    found = checkpoint.advance(
                        builder.join_neighbours, found, len(recalls), regions
                    )
                recalls.append(estimator.recall(found))
                gain = recalls[-1] - recalls[-2]
                gap = recall - recalls[-2]
                has_stalled = not has_stalled and gain < _STALL_THRESHOLD * gap
            if recalls[-1] < recall:
                warnings.warn(
                    f"the recall is only {recalls[-1]:.1%}",
                    ConvergenceWarning,
                    stacklevel=2,
                )
            num_probes = len(estimator.probes.ids)
        comparison_counts = found.select(
            (col("compared") + num_probes).alias("compared")
        )
        return cls(
            census.with_copies(_truncate_neighbour_lists(found, lists)),
            tuple(recalls),
            comparison_counts,
        )

    def comparisons(self) -> int:
        """Return the number of ordered pairs compared, including repeats and the probe scan."""
        return self._compared.agg(F.sum("compared")).first()[0] or 0


@dataclass(frozen=True)
class Census:
    """The points eligible to be neighbours (``nodes``) and their count per label.

    Ties are broken by id, so only the first few duplicates of a vector are eligible. Dropping the
    rest keeps heavily duplicated vectors from skewing the search; dropped points inherit the
    neighbours of the last retained duplicate.
    """

    points: DataFrame
    nodes: DataFrame
    sizes: dict[int, int]
    last_copies: DataFrame | None = None

    @classmethod
    def of(cls, points: DataFrame, min_copies: int) -> "Census":
        """Drop excess duplicates, retaining at least ``min_copies`` per label and vector."""
        label_stats = (
            points.groupBy(_point_fingerprint())
            .count()
            .groupBy("likeness.label")
            .agg(F.sum("count").alias("size"), F.max("count").alias("copies"))
            .collect()
        )
        if all(row.copies <= max(min_copies, _MAX_DUPLICATES) for row in label_stats):
            return cls(points, points, {row.label: row.size for row in label_stats})
        first_copies = top_per_group(
            points.select("*", _point_fingerprint()), ["likeness"], ["id"], min_copies
        )
        first_copies = materialize(first_copies)
        nodes = first_copies.select(*points.columns)
        last_copies = first_copies.where(col("rank") == min_copies)
        sizes = dict(nodes.groupBy("label").count().collect())
        return cls(points, nodes, sizes, last_copies.select("id", "likeness"))

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Expand one row per node ``id`` to one per point by restoring the dropped duplicates."""
        if self.last_copies is None:
            return rows
        duplicates = self.points.select("id", _point_fingerprint()).join(
            self.nodes, "id", "left_anti"
        )
        representatives = materialize(self.last_copies.join(rows, "id").drop("id"))
        duplicate_rows = LookupTable.measure(
            representatives, "likeness", usage=duplicates
        ).join(duplicates)
        return rows.union(duplicate_rows.select(*rows.columns))


class _GraphBuilder:
    """Joins that build a graph. Each returns ``id``, a running ``compared`` count and the lists."""

    def __init__(
        self,
        census: Census,
        width: int,
        lists: list[NeighbourListSpec],
        hashing: LshSettings,
    ):
        self.nodes = census.nodes
        self.width = width
        self.lists = lists
        self.size = sum(census.sizes.values())
        self.longest = max(spec.count for spec in lists)
        self.by_label = all(spec.same_label for spec in lists)
        self.largest_scope = (
            max(census.sizes.values(), default=0) if self.by_label else self.size
        )
        self.bucket_rows = max(hashing.bucket_rows, 2 * self.longest + 2)
        self.is_large = self.size * width > _LARGE_TABLE_VALUES
        self.share = min(_SAMPLE_FRACTION, _SAMPLED_VALUES / max(width * self.size, 1))
        list_fields = [f"{spec.name} {NEIGHBOURS_SCHEMA}" for spec in lists]
        self.schema = ", ".join(["id long, compared long", *list_fields])
        self.known = None
        if points_fit_broadcast(self.nodes, self.size, width):
            all_points = tuple(PointSet.of(self.nodes.toArrow(), width))
            self.known = self.nodes.sparkSession.sparkContext.broadcast(all_points)

    def compare_all(self) -> DataFrame:
        """Compare all pairs within each scope. The caller must ensure that scopes are small."""
        scopes = self.nodes.groupBy(col("label") * int(self.by_label))
        return self._meet(scopes.agg(collect_list(self._newcomer()).alias("members")))

    def sample(self) -> PointSet:
        """Collect a bounded uniform sample whose signatures set the hash tables' range bounds."""
        sampled = self.nodes.where(uniform("id", lit("ranges")) < self.share)
        return PointSet.of(sampled.toArrow(), self.width)

    def districts(self, pivot_pool: PointSet, sample: PointSet) -> DataFrame:
        """Assign each ``host`` to a region (``district``): its range in one coarse hash table."""
        width = self.width
        samples_per_region = max(
            _REGION_SAMPLE_SIZE, int(self.share * _DISTRICT_VALUES / width)
        )
        table = HashTable.draw(0, self.by_label, pivot_pool, sample, samples_per_region)

        @arrow_udf("struct<scope: long, range: long>")
        def locate_range(
            ids: pa.Array, labels: pa.Array, vectors: pa.Array
        ) -> pa.Array:
            locations = table.locate(
                ids.to_numpy(), labels.to_numpy(), to_matrix(vectors, width)
            )
            return pa.StructArray.from_arrays(locations[:2], ["scope", "range"])

        region_key = xxhash64(locate_range("id", "label", "vector"))
        return materialize(self.nodes.select("id", region_key).toDF("host", "district"))

    def tables_at_once(self, num_tables: int) -> int:
        """Return the hash tables per join batch. Without a broadcast, each shuffles all vectors."""
        if self.known:
            return num_tables
        return max(
            2, len(self.lists), _SHUFFLED_VALUES // max(self.size * self.width, 1)
        )

    def join_buckets(
        self,
        pivot_pool: PointSet,
        sample: PointSet,
        seeds: range,
        previous: DataFrame | None = None,
    ) -> DataFrame:
        """Run the LSH join for the given seeds, drawing pivots from the pool or the sample."""
        samples_per_range, specs = max(_RANGE_SAMPLE_SIZE, self.longest + 1), self.lists
        if self.is_large:
            samples_per_range = max(
                int(self.share * _RANGE_VALUES / self.width), self.longest + 1
            )
            # A pivot lies in the middle of its range, so probes as pivots would overstate recall.
            pivot_pool = sample
        tables = [
            HashTable.draw(
                seed,
                specs[seed % len(specs)].same_label,
                pivot_pool,
                sample,
                samples_per_range,
            )
            for seed in range(seeds.start, max(seeds.stop, len(specs)))
        ]
        if self.is_large:
            return self._meet_in_ranges(tables, previous)
        groups = lsh.buckets(
            self.nodes, self.width, tables, self.bucket_rows, self._newcomer()
        )
        return self._meet(groups, previous)

    def join_neighbours(
        self, found: DataFrame, round_no: int, regions: DataFrame | None
    ) -> DataFrame:
        """Run one NN-descent round on a bounded random sample of each host's reverse neighbours."""
        links_sql = " || ".join(
            f"slice({spec.name}.id, 1, {_LINKS})" for spec in self.lists
        )
        kth_distances = [
            f"nvl(get({spec.name}.distance, {spec.count - 1}), {_INFINITE_DISTANCE})"
            for spec in self.lists
        ]
        edges = found.selectExpr(
            "id",
            f"array({', '.join(kth_distances)}) AS reach",
            f"{links_sql} AS links",
            f"explode(array_distinct(array(id) || {links_sql})) AS host",
        ).withColumn("links", expr("if(id = host, links, NULL)"))
        order = [expr("id != host"), expr(f"xxhash64(id, host, {round_no})")]
        non_query_ids = "array_except(flatten(collect_list(links)), collect_list(id))"
        non_query_members = (
            f"transform({non_query_ids}, other -> (other AS id, {self._reach('-1D')}))"
        )
        groups = (
            top_per_group(edges, ["host"], order, 2 * _LINKS)
            .groupBy("host")
            .agg(expr(f"collect_list((id, reach)) || {non_query_members} AS members"))
        )
        if regions is None:
            return self._meet(groups, found)
        region_groups = groups.join(regions.hint("merge"), "host").select(
            "district", "members"
        )
        return self._meet_in_districts(region_groups, found)

    def _meet_in_ranges(
        self, tables: list[HashTable], previous: DataFrame | None
    ) -> DataFrame:
        lists = self.lists
        width = self.width
        range_keys = ["table", "scope", "range"]

        def search_range(points: pa.Table) -> pa.Table:
            neighbours = _search_range(points, lists, width)
            release_memory()
            return neighbours

        num_ranges = len(tables) * self.size * width // _RANGE_VALUES
        num_partitions = max(
            get_shuffle_partitions(self.nodes.sparkSession),
            num_ranges // _RANGES_PER_TASK,
        )
        range_members = lsh.ranges(
            self.nodes, width, tables, struct("id", "label", "vector")
        )
        grouped = (
            range_members.select("run.*", "member.*")
            .repartition(num_partitions, *range_keys)
            .groupBy(*range_keys)
        )
        return self._merge(grouped.applyInArrow(search_range, self.schema), previous)

    def _meet_in_districts(self, groups: DataFrame, previous: DataFrame) -> DataFrame:
        lists, width = self.lists, self.width

        def search_region(region_groups: pa.Table, points: pa.Table) -> pa.Table:
            neighbours = _search_region(
                region_groups, PointSet.of(points, width), lists, width
            )
            release_memory()
            return neighbours

        num_partitions = max(
            get_shuffle_partitions(groups.sparkSession),
            self.size * width // _DISTRICT_VALUES,
        )
        groups = materialize(groups.repartition(num_partitions, "district"))
        member_ids = groups.selectExpr(
            "district AS venue", "explode(members.id) AS id"
        ).distinct()
        region_points = member_ids.join(self.nodes.hint("merge"), "id").repartition(
            num_partitions, "venue"
        )
        cogrouped = groups.groupBy("district").cogroup(region_points.groupBy("venue"))
        return self._merge(cogrouped.applyInArrow(search_region, self.schema), previous)

    def _meet(self, groups: DataFrame, previous: DataFrame | None = None) -> DataFrame:
        lists = self.lists
        width = self.width
        broadcast_points = self.known

        @releasing
        def search_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            all_points = broadcast_points and PointSet(*broadcast_points.value)
            for batch in batches:
                yield from find_neighbours_in_groups(
                    batch["members"], lists, width, all_points
                )

        return self._merge(
            groups.select("members").mapInArrow(search_groups, self.schema), previous
        )

    def _merge(self, neighbours: DataFrame, previous: DataFrame | None) -> DataFrame:
        lists = self.lists
        neighbours = neighbours if previous is None else neighbours.union(previous)
        by_point = neighbours.repartition("id").sortWithinPartitions("id")
        return by_point.mapInArrow(
            releasing(partial(merge_finds, lists=lists)), self.schema
        )

    def _newcomer(self) -> Column:
        payload_columns = [] if self.known else ["label", "vector"]
        return struct("id", expr(self._reach(_INFINITE_DISTANCE)), *payload_columns)

    def _reach(self, distance_sql: str) -> str:
        return f"array_repeat({distance_sql}, {len(self.lists)}) AS reach"


class _RecallEstimator:
    """Estimates recall from a few hundred random probe points, balanced across labels."""

    def __init__(self, census: Census, width: int, lists: list[NeighbourListSpec]):
        self.nodes = census.nodes
        self.width = width
        self.lists = lists
        probes_per_label = max(_PROBES / len(census.sizes), _PROBES_OF_A_LABEL)
        fractions_sql = ", ".join(
            f"{label}L, {probes_per_label / size}D"
            for label, size in census.sizes.items()
        )
        is_sampled = uniform("id", lit("probes")) < expr(f"map({fractions_sql})[label]")
        self.probes = PointSet.of(self.nodes.where(is_sampled).toArrow(), width)
        self._is_probe = expr(f"id IN ({', '.join(map(str, self.probes.ids))})")
        self._radii = np.zeros((len(lists), len(self.probes.ids)))

    def scan(self) -> None:
        """Compute the exact k-th neighbour distance for each probe and list."""
        probes = self.probes
        lists = self.lists
        width = self.width

        @releasing
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = pa.array(probes.ids), to_vectors(probes.vectors)
            for chunk in iter_chunks(batches, 1 + _SCANNED_VALUES // width):
                for list_index, spec in enumerate(lists):
                    scopes = pa.array(chunk["label"].to_numpy() * spec.same_label)
                    query_cells = to_vectors(probes.labels[:, None] * spec.same_label)
                    block = CellBlock(chunk.append_column("cell", scopes), width)
                    neighbours = block.search(
                        *queries, query_cells, spec.count, skip_own_id=True
                    )
                    slots = (
                        neighbours.value_parent_indices().to_numpy()
                        + list_index * len(probes.ids)
                    )
                    yield pa.record_batch(
                        [slots, neighbours.flatten().field(0)], ["slot", "distance"]
                    )

        candidates = self.nodes.mapInArrow(
            search_partition, "slot long, distance double"
        )
        top_k = top_per_group(
            candidates, ["slot"], ["distance"], max(spec.count for spec in lists)
        )
        slots, distances, ranks = (column.to_numpy() for column in top_k.toArrow())
        in_top_k = (
            ranks <= np.repeat([spec.count for spec in lists], len(probes.ids))[slots]
        )
        np.maximum.at(self._radii.reshape(-1), slots[in_top_k], distances[in_top_k])

    def recall(self, found: DataFrame) -> float:
        """Return the lowest recall of any list and scope. Hits lie within the exact k-th distance."""
        rows = (
            _truncate_neighbour_lists(found.where(self._is_probe), self.lists)
            .toArrow()
            .sort_by("id")
        )
        recalls = [1.0]
        for spec, radii in zip(self.lists, self._radii):
            neighbours = rows[spec.name].combine_chunks()
            probe_indices = neighbours.value_parent_indices().to_numpy()
            hits = neighbours.flatten().field("distance").to_numpy() <= radii[
                probe_indices
            ] * (1 + 1e-9)
            scopes = self.probes.labels[probe_indices] * spec.same_label
            recalls += [hits[scopes == scope].mean() for scope in np.unique(scopes)]
        return float(min(recalls))


def _estimate_extra_tables(
    tables: int, current_recall: float, target_recall: float
) -> int:
    """Estimate the extra tables needed for the target recall, or 0 if a round shuffles less."""
    candidate_counts = range(2, _ROUND_COST_IN_TABLES + 1)
    return next(
        (
            n
            for n in candidate_counts
            if (1 - current_recall) ** (1 + n / tables) <= 1 - target_recall
        ),
        0,
    )


def _search_range(
    points: pa.Table, lists: Sequence[NeighbourListSpec], width: int
) -> pa.Table:
    """Return one row per point with its exact neighbours in the range. Points must be distinct."""
    ids = points["id"].combine_chunks()
    vectors = points["vector"].combine_chunks()
    labels = points["label"].to_numpy()
    neighbours = {}
    for spec in lists:
        scopes = labels * spec.same_label
        is_query = ~np.isin(labels, spec.spared)
        block = CellBlock(points.append_column("cell", pa.array(scopes)), width)
        query_cells = to_lists(pa.array(scopes[is_query]), is_query)
        neighbours[spec.name] = block.search(
            ids, vectors, query_cells, spec.count, skip_own_id=True
        )
    return pa.table(
        {"id": ids, "compared": np.full(len(ids), len(ids) - 1), **neighbours}
    )


def _search_region(
    groups: pa.Table, points: PointSet, lists: Sequence[NeighbourListSpec], width: int
) -> pa.Table:
    """Return one row of merged neighbours per query point in the region's candidate groups."""
    members = groups["members"].combine_chunks()
    neighbours = pa.Table.from_batches(
        find_neighbours_in_groups(members, lists, width, points)
    )
    return pa.Table.from_batches(
        merge_finds(neighbours.sort_by("id").to_batches(_MERGE_BATCH_ROWS), lists)
    )


def _point_fingerprint() -> Column:
    """Build a deduplication key from the label and a 128-bit hash of the vector."""
    hashes = [xxhash64(lit(seed), "vector").alias(f"hash{seed}") for seed in (0, 1)]
    return struct("label", *hashes).alias("likeness")


def _truncate_neighbour_lists(
    found: DataFrame, lists: Sequence[NeighbourListSpec]
) -> DataFrame:
    return found.select(
        "id", *[F.slice(spec.name, 1, spec.count).alias(spec.name) for spec in lists]
    )
