"""Class balancing with synthetic feature rows.

Plain SMOTE follows Chawla et al. (2002), and its borderline variant Nguyen, Cooper and Kamei
(2011). Points are materialized rows with a unique ``id``, ``median_relevance`` and ``features``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfmatch.functions import draws
from shelfmatch.functions.draws import DEFAULT_SEED
from shelfmatch.functions.meetings import NeighbourListSpec
from shelfmatch.functions.ratings import LABEL, SOURCES, sources_column
from shelfmatch.functions.vectors import interpolate
from shelfmatch.operators.lookup import LookupTable, vector_join_budget
from shelfmatch.operators.neighbour_graph import NeighbourGraph
from shelfmatch.operators.neighbours import nearest_neighbours
from shelfmatch.operators.ranking import number_rows
from shelfmatch.sources.workspace import materialize, run_and_store

BORDERLINE_NEIGHBOURS = 10
EXTRAPOLATION_STEP = 0.5

_QUOTAS_SCHEMA = f"array<struct<{LABEL}: int, deficit: bigint, seeds: bigint>>"


def build_borderline_graph(
    points: DataFrame, width: int, num_neighbours: int = 4
) -> NeighbourGraph:
    """Index each point's nearest neighbours overall (``around``) and in its rating (``alike``).

    The graph is independent of the classifier, so it can be reused across classifiers and for any
    smaller neighbour count. Ratings with no deficit have no seeds, so ``alike`` is skipped for them.
    """
    sizes = count_by_rating(points)
    same_rating_spec = NeighbourListSpec(
        "alike",
        num_neighbours,
        True,
        spared=tuple(sizes.keys() - _class_deficits(sizes)),
    )
    specs = [NeighbourListSpec("around", BORDERLINE_NEIGHBOURS), same_rating_spec]
    nodes = points.selectExpr("id", f"bigint({LABEL}) AS label", "features AS vector")
    return NeighbourGraph.build(nodes, width, specs)


@dataclass(frozen=True)
class Oversampler:
    """Generates synthetic rows from numbered seed points and their neighbours.

    Every rating with at least two rows is oversampled to the size of the majority class.
    """

    points: DataFrame
    sizes: dict[int, int]
    seeds: DataFrame
    seed_counts: dict[int, int]

    @classmethod
    def everywhere(
        cls, points: DataFrame, width: int, num_neighbours: int = 4
    ) -> "Oversampler":
        """Set up plain SMOTE, using every minority row as a seed with its exact neighbours."""
        sizes = count_by_rating(points)
        minority = points.where(col(LABEL).isin(list(_class_deficits(sizes))))
        with_neighbours = nearest_neighbours(
            minority, num_neighbours, width, within=LABEL
        )
        seeds = with_neighbours.selectExpr(
            LABEL, "id", "1D AS stride", "neighbours.id AS neighbour_ids"
        )
        return cls(points, sizes, _number_seeds(materialize(seeds)), sizes)

    @classmethod
    def at_borders(
        cls, points: DataFrame, graph: NeighbourGraph, is_support: Column
    ) -> "Oversampler":
        """Set up borderline SMOTE, using the support vectors as seeds.

        Support vectors surrounded entirely by other ratings are excluded as noise. If at least half
        a seed's neighbours have other ratings, it interpolates towards a same-rating neighbour to
        reinforce the boundary; otherwise it extrapolates away to expand its class region. A rating
        left without seeds uses all its rows. Both neighbour lists come from the points'
        :func:`build_borderline_graph`.
        """
        other_class_count = F.size(
            array_remove("around.label", col(LABEL).cast("long"))
        )
        stride = when(2 * other_class_count >= BORDERLINE_NEIGHBOURS, 1.0).otherwise(
            -EXTRAPOLATION_STEP
        )
        candidates = materialize(
            points.select("id", LABEL, is_support.alias("is_support"))
            .join(graph.rows.hint("merge"), "id")
            .select(
                LABEL,
                "id",
                stride.alias("stride"),
                col("alike.id").alias("neighbour_ids"),
                (col("is_support") & (other_class_count < BORDERLINE_NEIGHBOURS)).alias(
                    "is_seed"
                ),
            )
        )
        counts = sorted(
            candidates.groupBy(LABEL).agg(count("*"), count_if("is_seed")).collect()
        )
        sizes = {rating: size for rating, size, _ in counts}
        has_no_seeds = col(LABEL).isin(
            [rating for rating, _, num_seeds in counts if not num_seeds]
        )
        seeds = candidates.where(
            col(LABEL).isin([*_class_deficits(sizes)]) & (col("is_seed") | has_no_seeds)
        )
        seed_counts = {rating: num_seeds or size for rating, size, num_seeds in counts}
        return cls(points, sizes, _number_seeds(seeds), seed_counts)

    def draw(
        self, neighbour_counts: Sequence[int] = (4,), seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Generate a full set of synthetic rows per ``k`` from the seeds' k nearest neighbours.

        Returns ``k``, the rating, ``sample_no``, ``seed_id``, ``neighbour_id``, ``step``,
        ``features`` and the ``sources`` of both the seed and the neighbour.
        """
        deficits = _class_deficits(self.sizes)
        quotas = [
            (rating, deficits[rating], self.seed_counts[rating]) for rating in deficits
        ]
        sample_numbers = self.points.sparkSession.range(
            1,
            1 + max(deficits.values(), default=0),
            1,
            max(self.points.rdd.getNumPartitions(), 1),
        )
        quota_array = expr(f"array({', '.join(map(str, quotas))})").cast(_QUOTAS_SCHEMA)
        samples = sample_numbers.select(
            col("id").alias("sample_no"), inline(quota_array)
        )
        samples = samples.where("sample_no <= deficit")

        def get_random_state(purpose: str) -> Column:
            return draws.draw(seed, f"oversample {purpose}", LABEL, "sample_no")

        # A few seeds, or the first ids of a heavily duplicated vector, can become hot keys, so all
        # three joins use lookup tables to handle the skew.
        budget = vector_join_budget(self.points.sparkSession)
        seed_no = 1 + draws.random_int(col("seeds"), get_random_state("seed"))
        samples = samples.select(LABEL, "sample_no", _seed_key(seed_no))
        neighbour_id = draws.choice(
            F.slice("neighbour_ids", 1, "k"), get_random_state("aim")
        )
        # Materialize to avoid rebroadcasting the seeds alongside the vectors on every use.
        pairs = materialize(
            LookupTable.measure(self.seeds.drop(LABEL), "slot", samples, budget)
            .join(samples)
            .withColumn("k", explode(lit(list(neighbour_counts))))
            .withColumn("step", col("stride") * draws.uniform(get_random_state("step")))
            .select(
                "k",
                LABEL,
                "sample_no",
                "seed_id",
                neighbour_id.alias("neighbour_id"),
                "step",
            )
        )
        endpoint_ids = pairs.selectExpr("explode(array(seed_id, neighbour_id)) AS id")
        minority = self.points.where(col(LABEL).isin(list(deficits)))
        sources = coalesce(sources_column(minority), array("id")).alias(SOURCES)
        minority = minority.select("id", "features", sources)
        vector_lookup = LookupTable.measure(minority, "id", endpoint_ids, budget)
        joined = pairs
        for endpoint in ("seed", "neighbour"):
            joined = vector_lookup.join(joined.withColumn("id", col(f"{endpoint}_id")))
            joined = joined.withColumnsRenamed(
                {"features": endpoint, SOURCES: f"{endpoint}_sources"}
            )
        features = interpolate(col("seed"), col("neighbour"), col("step"))
        combined_sources = concat("seed_sources", "neighbour_sources").alias(SOURCES)
        return joined.select(
            *pairs.columns, features.alias("features"), combined_sources
        )

    def balanced(self, neighbour_counts: Sequence[int] = (4,)) -> DataFrame:
        """Union the real points (null ``k``) with materialized synthetic rows that have new ids."""

        def generate_points() -> DataFrame:
            return self.draw(neighbour_counts).select(
                xxhash64(LABEL, "sample_no", "k").alias("id"),
                LABEL,
                col("features").cast(dict(self.points.dtypes)["features"]),
                SOURCES,
                "k",
            )

        # Coalesce: shuffle joins leave many partitions, each costing one set of statistics per pass.
        synthetic = run_and_store(generate_points).coalesce(
            max(self.points.rdd.getNumPartitions(), 1)
        )
        real = self.points.select("id", LABEL, "features", sources_column(self.points))
        return real.unionByName(synthetic, allowMissingColumns=True)


def count_by_rating(rows: DataFrame) -> dict[int, int]:
    """Count the rows per rating. Assumes that all ratings are on the rating scale."""
    return dict(sorted(rows.groupBy(LABEL).count().collect()))


def _class_deficits(sizes: dict[int, int]) -> dict[int, int]:
    majority_size = max(sizes.values(), default=0)
    return {
        rating: majority_size - size
        for rating, size in sizes.items()
        if 2 <= size < majority_size
    }


def _seed_key(seed_no: Column) -> Column:
    return struct(LABEL, seed_no.alias("seed_no")).alias("slot")


def _number_seeds(seeds: DataFrame) -> DataFrame:
    numbered = number_rows(
        seeds.withColumnRenamed("id", "seed_id"), ["seed_id"], [LABEL]
    )
    seed_columns = ["seed_id", "stride", "neighbour_ids"]
    return numbered.select(LABEL, _seed_key(col("row_no")), *seed_columns)
