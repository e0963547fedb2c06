"""Connected components for in-memory and distributed graphs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shelfmatch.sources.workspace import (
    RollingCheckpoint,
    get_shuffle_partitions,
    store,
)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each left/right pair in place; ``roots`` maps each node to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each linked non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two columns of the same orderable type. Large-star and small-star
    steps alternate until the graph is a star forest, which takes few iterations even for long
    chains (Kiveris et al., "Connected Components in MapReduce and Beyond"). Neighbour lists are
    never collected; only their minimum is aggregated.
    """
    src_col, dst_col = links.columns
    links = links.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoint = RollingCheckpoint()
    links = checkpoint.advance(links.where(col("high") != col("low")).distinct)
    while not _is_star_forest(links):
        links = checkpoint.advance(_small_star, checkpoint.advance(_large_star, links))
    return links.toDF("node", "root")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left join to a lookup table with unique keys, salting on ``salt_by`` to reduce skew.

    Each lookup row is replicated only for the salts its key uses, which limits the table's growth.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df.sparkSession))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(links).withColumnRenamed("high", "low")
    return (
        salted_join(links, min_neighbours_df, "low", col("high"))
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        salted_join(links, _min_neighbours(links), "high", col("low"))
        .select(high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = links.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    violates_star = ((F.max("is_high") == 1) & (count("*") > 1)).alias("tangled")
    return endpoints_df.groupBy("node").agg(violates_star).where("tangled").count() == 0
