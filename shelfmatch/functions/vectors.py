"""Column expressions for scalars and dense vectors, computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    forall,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def all_finite(*columns: str) -> Column:
    """Check whether all the columns are non-null and finite."""
    condition = is_finite(columns[0])
    for column in columns[1:]:
        condition &= is_finite(column)
    return condition


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check whether the vector has exactly ``dim`` elements, all finite. Never returns null."""
    return coalesce((size(vector) == dim) & forall(vector, is_finite), lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def compare_halves(vector_col: str, dim: int) -> Column:
    """Return a struct of ``cosine`` similarity and ``euclidean`` distance between a vector's halves.

    The result is null for an invalid vector, and the cosine is 0 if either half is all zeros. The
    sums are unrolled because Spark generates code for plain arithmetic but interprets array lambdas.
    """
    elements = [f"double({vector_col}[{i}])" for i in range(dim)]
    pairs = list(zip(elements, elements[dim // 2 :]))

    def sum_terms(template: str) -> Column:
        return expr(" + ".join(template.format(*pair) for pair in pairs))

    cosine = safe_divide(
        sum_terms("{0} * {1}"), sqrt(sum_terms("{0} * {0}") * sum_terms("{1} * {1}"))
    )
    euclidean = sqrt(sum_terms("({0} - {1}) * ({0} - {1})"))
    metrics = struct(cosine.alias("cosine"), euclidean.alias("euclidean"))
    return when(is_valid_vector(vector_col, dim), metrics)


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def divide_by_scalar(vector: Column, divisor: Column) -> Column:
    """Divide each element by ``divisor``, avoiding a plain lambda's per-element re-evaluation."""
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda a, b: a / b)


def interpolate(start: Column, target: Column, fraction: Column) -> Column:
    """Return the linear interpolation ``start + fraction * (target - start)``."""
    return zip_with(start, target, lambda a, b: a + fraction * (b.cast("double") - a))
