"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shelfmatch.sources.workspace import inherit_cleanup_scopes

MAX_CONCURRENT_JOBS = 6
MAX_CONCURRENT_ROWS = 400_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool so that small stages do not leave cores idle."""
    job = inherit_cleanup_scopes(job)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def choose_concurrency(num_rows: int) -> int:
    """Return how many jobs to run concurrently when each processes ``num_rows`` rows.

    A large job already saturates the cores, so running more would only add intermediate tables.
    """
    return max(1, min(MAX_CONCURRENT_JOBS, MAX_CONCURRENT_ROWS // max(num_rows, 1)))
