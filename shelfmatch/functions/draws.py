"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed and the row's keys. Unlike ``rand()``, it does not depend on row
order or partitioning, so reruns and retried tasks give the same result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, size, xxhash64

DEFAULT_SEED = 2025


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to 64 pseudo-random bits. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(*state: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from ``state`` (earlier draws and counters)."""
    return shiftrightunsigned(xxhash64(*state), 11) / float(2**53)


def random_int(bound: Column | int, *state: Column | str) -> Column:
    """Return an integer in [0, bound) derived from ``state`` (earlier draws and counters)."""
    return pmod(xxhash64(*state), bound)


def random_index(items: Column, *state: Column | str) -> Column:
    """Return a random zero-based index into a non-empty array."""
    return random_int(size(items), *state).cast("int")


def choice(items: Column, *state: Column | str) -> Column:
    """Return a random element of a non-empty array."""
    return get(items, random_index(items, *state))
