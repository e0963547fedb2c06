"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is put here outlives the executor that computed it.
"""

import os
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.sources import filesystem

WORKSPACE_ENV_VAR = "SHELFMATCH_WORKSPACE"

_MIN_TASK_ROWS = 3_000
_MAX_TASK_ROWS = 500_000
_MAX_SPREAD_ROWS = 32_768
_MATERIALIZED = "shelfmatch_materialized"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only a local session may leave it unconfigured. It then falls back to the
    ``SHELFMATCH_WORKSPACE`` environment variable, or to a directory in the Spark warehouse.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        checkpoint_dir = (
            os.environ.get(WORKSPACE_ENV_VAR) or f"{warehouse_dir}/shelfmatch"
        )
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, otherwise a unique path in the workspace."""
    return (
        output.rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    release_shuffles(rows)
    for scope in _get_active_cleanup_scopes():
        scope.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    vars(checkpointed_df)[_MATERIALIZED] = True
    return checkpointed_df


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it was itself returned by :func:`materialize`."""
    return rows if _MATERIALIZED in vars(rows) else materialize(rows)


def release_shuffles(computed_df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was just computed.

    Spark would otherwise keep them until the driver happens to run garbage collection.
    """
    computed_df.rdd.cleanShuffleDependencies(blocking=True)


def store(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression and column pruning."""
    spark = rows.sparkSession
    location = resolve_output_dir(spark, None, "table")
    rows.write.partitionBy(*partition_by).parquet(location, compression="zstd")
    for scope in _get_active_cleanup_scopes():
        scope.append(location)
    return spark.read.schema(rows.schema).parquet(location)


class RollingCheckpoint:
    """Checkpoints successive results, retaining only the latest to limit storage use.

    Only directories created by :func:`store` and :func:`materialize` during its steps are deleted.
    """

    def __init__(self, keep: Callable[[DataFrame], DataFrame] = store):
        self._keep = keep
        self._latest: list[str] = []

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step(*args)``, then delete its intermediate tables and the previous result."""
        with _cleanup_scope() as temp_dirs:
            df = step(*args)
        with _cleanup_scope() as result_dirs:
            result_df = self._keep(df)
        _remove_tracked_dirs(df.sparkSession, temp_dirs + self._latest)
        self._latest = result_dirs
        return result_df

    def release(self, spark: SparkSession) -> None:
        """Delete the latest result. Call only once no pending computation depends on it."""
        _remove_tracked_dirs(spark, self._latest)
        self._latest = []


def run_and_store(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``step(*args)`` and delete its intermediate tables."""
    return RollingCheckpoint(materialize).advance(step, *args)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On normal exit, delete everything :func:`store` and :func:`materialize` wrote in the block."""
    with _cleanup_scope() as temp_dirs:
        yield
    _remove_tracked_dirs(spark, temp_dirs)


def inherit_cleanup_scopes(job: Callable) -> Callable:
    """Wrap ``job`` so that it inherits this thread's cleanup scopes when run on another thread."""
    parent_scopes = list(_get_active_cleanup_scopes())

    def wrapper(*args: object) -> object:
        _get_active_cleanup_scopes()[:] = parent_scopes
        return job(*args)

    return wrapper


def _remove_tracked_dirs(spark: SparkSession, ledger: list[str]) -> None:
    for directory in ledger:
        filesystem.remove(spark, directory)


def _get_active_cleanup_scopes() -> list[list[str]]:
    """Return this thread's stack of cleanup scopes, each listing the directories created in it."""
    return vars(threading.current_thread()).setdefault("shelfmatch_ledgers", [])


@contextmanager
def _cleanup_scope() -> Iterator[list[str]]:
    _get_active_cleanup_scopes().append([])
    try:
        yield _get_active_cleanup_scopes()[-1]
    finally:
        _get_active_cleanup_scopes().pop()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings for jobs started inside the block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(num_partitions or spark.sparkContext.defaultParallelism)


def repartition_by_key(rows: DataFrame, key: str = "id", size: int = 0) -> DataFrame:
    """Repartition by key across all shuffle partitions, for compute-heavy work on small data.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them. Pass the
    row count as ``size`` to add partitions as needed to bound the rows per partition.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), -(-size // _MAX_SPREAD_ROWS)
    )
    return rows.repartition(num_partitions, key)


def choose_partition_count(
    spark: SparkSession, rows: int, concurrent_jobs: int = 1
) -> int:
    """Choose a partition count for numeric passes, balancing task overhead against parallelism."""
    cores = spark.sparkContext.defaultParallelism // concurrent_jobs
    return max(1, min(cores, rows // _MIN_TASK_ROWS), rows // _MAX_TASK_ROWS)


def materialize_evenly(
    rows: DataFrame, size: int, key: str = "id", concurrent_jobs: int = 1
) -> DataFrame:
    """Like :func:`materialize`, but repartition for numeric passes over about ``size`` rows.

    Rows are partitioned and sorted by key, so floating-point sums over them are reproducible.
    """
    return materialize(evenly(rows, size, key, concurrent_jobs))


def evenly(
    rows: DataFrame, size: int, key: str = "id", concurrent_jobs: int = 1
) -> DataFrame:
    """Repartition and sort as :func:`materialize_evenly` does, without checkpointing."""
    num_partitions = choose_partition_count(rows.sparkSession, size, concurrent_jobs)
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)
