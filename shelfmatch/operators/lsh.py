"""Locality-sensitive hashing (LSH) of points into buckets of bounded size.

Each digit of a point's signature is the index of the nearest of a few random pivots; for unit
vectors, this is the argmax of a few random projections. Pivots are sampled from the data, so dense
regions are partitioned more finely (Kang and Jung, "Robust and efficient locality sensitive
hashing", 2012).

Each table's points are sorted by signature and split into buckets, as in an LSH forest. Dense
prefixes are therefore split by their later digits, identical signatures are split by a hash of the
id, and sparse prefixes share a bucket. Points are first range-partitioned using sampled signatures
as boundaries, so bucket assignment depends only on the data.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    count,
    floor,
    inline,
    row_number,
    struct,
)

from shelfmatch.functions.matrices import to_lists, to_matrix
from shelfmatch.functions.meetings import PointSet
from shelfmatch.sources.workspace import repartition_by_key

_PIVOT_BITS = 6
_DIGITS = 6
_ID_BITS = 63 - _PIVOT_BITS * _DIGITS
_ID_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_SCHEMA = "array<struct<table: long, scope: long, range: long, signature: long>>"


@dataclass(frozen=True)
class LshSettings:
    """The initial number of hash tables and the maximum number of points per bucket."""

    tables: int = 6
    bucket_rows: int = 256


class HashTable(NamedTuple):
    """A single LSH hash function and its range boundaries.

    With ``by_label``, each label has its own scope; otherwise all points are in scope 0.
    ``borders`` maps each scope to the signatures at which a new range begins.
    """

    pivots: np.ndarray
    by_label: bool
    borders: Mapping[int, np.ndarray]

    @classmethod
    def draw(
        cls,
        seed: int,
        by_label: bool,
        pool: PointSet,
        sample: PointSet,
        range_sample: int,
    ) -> "HashTable":
        """Sample pivots from ``pool`` and compute range boundaries from a uniform ``sample``.

        A scope is only split into ranges that hold at least ``range_sample`` sampled points.
        """
        indices = np.random.default_rng(seed).integers(
            len(pool.ids), size=_DIGITS << _PIVOT_BITS
        )
        table = cls(pool.vectors[indices].astype(float), by_label, {})
        scopes = sample.labels * by_label
        signatures = table.signatures(sample.ids, sample.vectors)
        bounds = {
            scope: np.sort(signatures[scopes == scope])[
                range_sample:-range_sample:range_sample
            ]
            for scope in np.unique(scopes).tolist()
        }
        return table._replace(borders=bounds)

    def signatures(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute signatures: pivot digits, most significant first, followed by hashed id bits."""
        scores = vectors @ self.pivots.T - np.square(self.pivots).sum(axis=1) / 2
        # Break ties between duplicate pivots by index so that rounding error cannot decide them.
        scores -= np.abs(scores) * (1e-12 * np.arange(len(self.pivots)))
        digits = scores.reshape(len(ids), _DIGITS, 1 << _PIVOT_BITS).argmax(axis=2)
        shifts = _ID_BITS + _PIVOT_BITS * np.arange(_DIGITS)[::-1]
        id_hashes = ids.astype(np.uint64) * _ID_MULTIPLIER >> (64 - _ID_BITS)
        return (digits << shifts).sum(axis=1) | id_hashes.astype(np.int64)

    def locate(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> list[np.ndarray]:
        """Return each point's scope, range and signature."""
        scopes = labels * self.by_label
        signatures = self.signatures(ids, vectors)
        ranges = np.zeros(len(ids), np.int64)
        for scope, bounds in self.borders.items():
            ranges[scopes == scope] = np.searchsorted(
                bounds, signatures[scopes == scope], "right"
            )
        return [scopes, ranges, signatures]


def ranges(
    points: DataFrame, width: int, tables: list[HashTable], member: Column
) -> DataFrame:
    """Return one row per point and table: ``member``, ``signature`` and the range key ``run``."""

    @arrow_udf(_SLOTS_SCHEMA)
    def hash_points(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ids, labels, vectors in batches:
            batch = ids.to_numpy(), labels.to_numpy(), to_matrix(vectors, width)
            locations = [
                [np.full(len(ids), i), *table.locate(*batch)]
                for i, table in enumerate(tables)
            ]
            fields = list(np.array(locations).transpose(1, 2, 0).reshape(4, -1))
            structs = pa.StructArray.from_arrays(
                fields, ["table", "scope", "range", "signature"]
            )
            yield to_lists(structs, np.full(len(ids), len(tables)))

    hashed_df = points.select(
        member.alias("member"), inline(hash_points("id", "label", "vector"))
    )
    return hashed_df.select(
        "member", "signature", struct("table", "scope", "range").alias("run")
    )


def buckets(
    points: DataFrame,
    width: int,
    tables: list[HashTable],
    bucket_rows: int,
    member: Column,
) -> DataFrame:
    """Return one row per bucket of each table, collecting ``member`` values into ``members``.

    ``points`` must have ``id``, ``label`` and ``vector`` columns. Each point is shuffled once per
    table. Ranges are split evenly, so no bucket is much smaller than the lesser of its range's size
    and half of ``bucket_rows``.
    """
    ranges_df = ranges(points, width, tables, member)
    window = Window.partitionBy("run")
    row_num = row_number().over(window.orderBy("signature", "member.id"))
    size = count("*").over(window)
    return (
        repartition_by_key(ranges_df, "run")
        .withColumn("bucket", floor((row_num - 1) * ceil(size / bucket_rows) / size))
        .groupBy("run", "bucket")
        .agg(collect_list("member").alias("members"))
        .select("members")
    )
