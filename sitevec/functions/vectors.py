"""Array math on embedding vectors, kept in the JVM with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of leading values the vector store keeps.
STORED_DIMS = 256


def as_doubles(vec: Column) -> Column:
    """The vector as array<double> (exact widening of float values)."""
    return vec.cast("array<double>")


def truncate_dimensions(vec: Column, dims: int = STORED_DIMS) -> Column:
    """The first ``dims`` values; shorter vectors are kept whole, never padded."""
    return F.slice(vec, 1, dims)


def l2_norm(vec: Column) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def divide_by(vec: Column, norm: Column) -> Column:
    """Each value divided by ``norm``; the vector is returned unchanged when norm is 0."""
    return F.when(norm == 0, vec).otherwise(F.transform(vec, lambda x: x / norm))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long vectors, in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def is_all_zero(vec: Column) -> Column:
    """True when every value equals 0 (an empty vector counts as all zero)."""
    return F.forall(vec, lambda x: x == 0)


def usable(vec: Column) -> Column:
    """A model response is usable when its embedding is neither null nor empty."""
    return vec.isNotNull() & (F.size(vec) > 0)
