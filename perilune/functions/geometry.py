"""Vector algebra on 3D vectors represented as three columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt

Vector = Sequence[Column]


def vector_columns(names: Sequence[str], of: str | None = None) -> Vector:
    """Return the three named columns, or the three named fields of the struct column `of`."""
    return [col(f"{of}.{name}" if of else name) for name in names]


def subtract_vectors(a: Vector, b: Vector) -> Vector:
    return [p - q for p, q in zip(a, b)]


def dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def cross(a: Vector, b: Vector) -> Vector:
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def length(a: Vector) -> Column:
    return sqrt(dot(a, a))


def distance(a: Vector, b: Vector) -> Column:
    return length(subtract_vectors(a, b))


def hermite_interpolate(
    start: Column, start_slope: Column, end: Column, end_slope: Column, t: Column
) -> Column:
    """Evaluate the cubic Hermite interpolant at `t`, given its values and slopes at 0 and 1."""
    delta = end - start
    correction = (1 - t) * (start_slope - delta) - t * (end_slope - delta)
    return start + t * delta + t * (1 - t) * correction
