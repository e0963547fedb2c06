"""A salted shuffle join for keys whose distribution is unknown and may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmatch.sources.workspace import materialize, get_shuffle_partitions

_BUCKETS_PER_TASK = 32


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Inner join a materialised DataFrame to a lookup table with unique keys, shuffling each side once.

    The rows of ``df`` are first counted in a fixed number of hash buckets. A bucket large enough
    for several tasks is salted across that many using ``salt_by``, and only the lookup rows in
    those skewed buckets are replicated.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(join_key), _BUCKETS_PER_TASK * n_partitions).alias("_bucket")
    bucket_counts = materialize(df.groupBy(bucket).count())
    n_rows = bucket_counts.agg(F.sum("count")).first()[0] or 1
    salt_counts = bucket_counts.select(
        "_bucket", ceil(col("count") * n_partitions / n_rows).alias("_salts")
    )
    # Safe to broadcast: there are always fewer skewed buckets than shuffle partitions.
    skewed_buckets = broadcast(salt_counts.where(col("_salts") > 1))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = side_df.select("*", bucket).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed_df.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(xxhash64(salt_by), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"]).drop(
        "_salt"
    )
