"""Principal components of a vector column, fitted distributedly and frozen.

The mean is a native aggregate; the centred scatter matrix is summed as per-partition
partial matrices (Arrow kernel), exploded to (i, j) cells and added in a partial + final
aggregate, so only the ``dim x dim`` matrix reaches the driver, where it is decomposed.
Projection is a plain dot product (the mean is *not* subtracted).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.vectors import dot
from mailsift.session import ship_package

_CELLS = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("row", T.ArrayType(T.DoubleType())),
])


def _scatter_kernel(mean: np.ndarray, features: str):
    dim = mean.shape[0]

    def run(batches):
        acc = np.zeros((dim, dim))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[features]]) - mean
            acc += X.T @ X
            seen = True
        if seen:
            yield pd.DataFrame({"i": np.arange(dim, dtype=np.int32), "row": list(acc)})
    return run


def fit(df: DataFrame, k: int = 2, features: str = "features"):
    """Top-``k`` components of the covariance (divisor n - 1) of ``features``.

    Returns (loadings k x dim, variances k).  Each component is signed so that its element
    of largest absolute value is positive.
    """
    ship_package(df.sparkSession)
    first = df.select(F.size(features).alias("d")).first()
    if first is None:
        raise ValueError("cannot fit principal components on no rows")
    dim = first.d
    stats = df.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dim)]
    ).first()
    n = stats.n
    if n < 2:
        raise ValueError("principal components need at least two rows")
    mean = np.array([stats[f"m{i}"] for i in range(dim)], dtype=np.float64)
    partial = df.select(features).mapInPandas(_scatter_kernel(mean, features), _CELLS)
    cells = (
        partial.select("i", F.posexplode("row").alias("j", "v"))
        .groupBy("i", "j")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    scatter = np.zeros((dim, dim))
    for c in cells:
        scatter[c.i, c.j] = c.v
    cov = scatter / (n - 1)
    cov = (cov + cov.T) / 2
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    loadings = vecs[:, order].T.copy()
    for r in range(loadings.shape[0]):
        if loadings[r, np.argmax(np.abs(loadings[r]))] < 0:
            loadings[r] = -loadings[r]
    return loadings, vals[order]


def components_frame(spark, loadings: np.ndarray, variances: np.ndarray) -> DataFrame:
    rows = [(int(c), [float(v) for v in loadings[c]], float(variances[c]))
            for c in range(loadings.shape[0])]
    return spark.createDataFrame(rows, "component int, loading array<double>, variance double")


def project(df: DataFrame, loadings: np.ndarray, features: str = "features") -> DataFrame:
    """Add x1, x2, ... = plain dot products with the frozen loadings (no centring)."""
    out = df
    for c in range(loadings.shape[0]):
        lit = F.lit([float(v) for v in loadings[c]]).cast("array<double>")
        out = out.withColumn(f"x{c + 1}", dot(F.col(features), lit))
    return out
