"""Vector algebra on ARRAY<DOUBLE> columns, as native higher-order expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(x: Column, w: Column) -> Column:
    """Sum of element-wise products, accumulated in element order."""
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def sparse_dot(indices: Column, values: Column, w: Column) -> Column:
    """Dot product of a sparse vector (0-based indices, values) with a dense weight array."""
    return F.aggregate(
        F.zip_with(indices, values, lambda i, v: F.get(w, i) * v),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
