"""Column expressions for embedding arrays."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    sqrt,
    transform,
    when,
)

DIMENSION = 64


def all_finite(embedding: Column) -> Column:
    """Return true if the array is non-empty and contains no null, NaN or infinite values."""
    # array_contains returns null, not false, when there is no match and the array has a null element.
    no_missing_values = ~array_contains(embedding, lit(math.nan).cast("float"))
    no_infinities = (array_min(embedding) > -math.inf) & (
        array_max(embedding) < math.inf
    )
    return coalesce(no_missing_values & no_infinities, lit(False))


def is_valid_embedding(embedding: Column, dimension: int = DIMENSION) -> Column:
    """Return true if the embedding has exactly ``dimension`` elements, all finite."""
    return size(embedding).eqNullSafe(dimension) & all_finite(embedding)


def is_zero_vector(embedding: Column) -> Column:
    """Return true if every element is zero. Assumes a valid embedding."""
    return (array_min(embedding) == 0) & (array_max(embedding) == 0)


def norm(embedding: Column) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(
        aggregate(embedding.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)
    )


def divide_by_norm(embedding: Column, l2_norm: Column) -> Column:
    """Cast the embedding to doubles and divide by ``l2_norm``. A zero norm leaves the values unchanged."""
    doubles = embedding.cast("array<double>")
    return when(l2_norm > 0, transform(doubles, lambda x: x / l2_norm)).otherwise(
        doubles
    )
