"""Deterministic shuffles, holdout splits and folds with exact sizes.

Unless noted otherwise, rows must have a unique ``id``. Results depend only on the ids and the seed.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    when,
)

from shelfmatch.functions.draws import DEFAULT_SEED, draw
from shelfmatch.functions.ratings import LABEL
from shelfmatch.operators.lookup import LookupTable
from shelfmatch.operators.ranking import number_rows
from shelfmatch.sources.workspace import materialize

TRAIN, DEV, UNUSED = "train", "dev", "unused"


def shuffle(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_no``, a random permutation of 1 to n."""
    return _number_randomly(df, "shuffle", (), seed).select(*df.columns, "row_no")


def holdout(
    df: DataFrame,
    dev_fraction: float = 0.1,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``part``: 'dev' for a random fraction of each stratum, rounded up, else 'train'."""
    numbered = _number_randomly(df, "holdout", strata, seed)
    is_dev = col("row_no") <= ceil(_share_of_total(dev_fraction))
    return numbered.select(
        *df.columns, when(is_dev, DEV).otherwise(TRAIN).alias("part")
    )


def folds(
    df: DataFrame,
    n_folds: int = 5,
    strata: Sequence[str] = (LABEL,),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold``; within a stratum the fold sizes differ by at most 1."""
    numbered = _number_randomly(df, "folds", strata, seed)
    return numbered.select(
        *df.columns, ((col("row_no") - 1) % n_folds).cast("int").alias("fold")
    )


def positional_split(df: DataFrame, train_fraction: float = 0.9) -> DataFrame:
    """Add ``row_no`` by ascending id and ``part``: 'train' for the first fraction, rounded down."""
    is_train = col("row_no") <= floor(_share_of_total(train_fraction))
    return number_rows(df, ["id"]).select(
        *df.columns, "row_no", when(is_train, TRAIN).otherwise(DEV).alias("part")
    )


def grouped_splits(
    df: DataFrame,
    version_col: str,
    n_splits: int = 2,
    dev_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate rows across ``n_splits`` independent splits grouped by ``id``, which may repeat.

    Adds ``split_no`` and ``part``. Ids are stratified by the rating of their first row in
    ``version_col`` order. For a held-out id, that row is 'dev' and its other rows are 'unused', so
    no version of it leaks into training.
    """
    ids = (
        df.groupBy("id")
        .agg(
            F.min(version_col).alias("_first"),
            min_by(LABEL, version_col).alias(LABEL),
            count("*").alias("_rows"),
        )
        .withColumn("split_no", _split_numbers(n_splits))
    )
    held_out_splits = collect_list(when(col("part") == DEV, col("split_no")))
    assignments = (
        holdout(ids, dev_fraction, ["split_no", LABEL], seed)
        .groupBy("id", "_first", "_rows")
        .agg(held_out_splits.alias("_held_out_in"))
    )
    subset = (
        when(~array_contains("_held_out_in", col("split_no")), TRAIN)
        .when(col(version_col) == col("_first"), DEV)
        .otherwise(UNUSED)
    )
    return (
        LookupTable.measure(materialize(assignments), "id", usage="_rows")
        .join(df)
        .withColumn("split_no", _split_numbers(n_splits))
        .select("split_no", *df.columns, subset.alias("part"))
    )


def _number_randomly(
    df: DataFrame, salt: str, strata: Sequence[str], seed: int
) -> DataFrame:
    with_sort_key = df.withColumn("_ticket", draw(seed, salt, "id", *strata))
    return number_rows(with_sort_key, ["_ticket", "id"], strata)


def _split_numbers(n_splits: int) -> Column:
    return explode(sequence(lit(0), lit(n_splits - 1)))


def _share_of_total(fraction: float) -> Column:
    """Multiply the row count by ``fraction`` in decimal arithmetic, so 0.1 * 30 is exactly 3."""
    return col("row_no_total") * lit(Decimal(str(fraction)))
