"""Validation and norms for embeddings stored as numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, forall, lit, size, sqrt, when

from sluicebox.functions.numbers import is_finite


def is_usable(vector: Column | str) -> Column:
    """Check that the vector is non-empty and all its elements are finite. Never returns null."""
    return ((size(vector) > 0) & forall(vector, is_finite)).eqNullSafe(True)


def norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(
        aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def vector_status(vector: Column) -> Column:
    """Classify a vector as 'missing' (null or empty), 'invalid' (null or non-finite element), 'zero' or 'ok'."""
    return (
        when(vector.isNull() | (size(vector) == 0), "missing")
        .when(~is_usable(vector), "invalid")
        .when(forall(vector, lambda x: x == 0), "zero")
        .otherwise("ok")
    )
