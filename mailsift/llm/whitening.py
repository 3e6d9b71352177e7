"""Whitening of embeddings: uncorrelated components of unit variance.

Entries become whole numbers first, so that counts and sums are exact. The mean and the covariance are
summed by the executors; only these reach the driver, which finds the leading components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, slices, without
from mailsift.llm.spectrum import leading_eigenpairs
from mailsift.session import ship_package

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Larger entries are taken for damage, like those that are not finite.
LARGEST = 1e9


@dataclass
class Whitening:
    n: int
    sums: np.ndarray  # of the whole numbers, by dimension
    values: np.ndarray  # variances, falling
    directions: np.ndarray  # component x dimension
    total: float  # variance of all dimensions
    identity_error: float = 0.0

    @classmethod
    def empty(cls, width: int = 0) -> Whitening:
        return cls(0, np.zeros(width, np.int64), np.empty(0), np.empty((0, width)), 0.0)

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Distances from the mean, without losing digits to the offset."""
        middle = self.sums // self.n
        return (whole - middle) - (self.sums - middle * self.n) / self.n

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ (self.directions / np.sqrt(self.values)[:, None]).T

    def deviations(self, whole: np.ndarray) -> list[Decimal]:
        """Sums over the dimensions of (n x - S)², exact at any size."""
        middle = self.sums // self.n
        near, rest = whole - middle, self.sums - middle * self.n
        squares, mixed, fixed = (near * near).sum(1), near @ rest, sum(int(r) ** 2 for r in rest)
        return [
            Decimal(self.n**2 * a - 2 * self.n * b + fixed) for a, b in zip(squares.tolist(), mixed.tolist())
        ]


def usable(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can be used: all entries finite, and as many as most rows have."""
    vector = F.col(column).cast("array<double>")
    # "not (x < y)" would let NaN pass, as Spark takes it for the largest number.
    sound = rows.where(F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))), F.lit(False)))
    sizes = sound.groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(column) == (most["size"] if most else 0))


def _whole(vectors: pa.Array) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.floor(entries * SCALE).astype(np.int64) + OFFSET


def _sum(rows: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` summed over all rows; every task adds up its own and sends each cell once."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for (vectors,) in slices((batch.column(0),)):
                total = total + part(_whole(vectors)) if len(vectors) else total
        cells = np.ravel(total) if np.ndim(total) else np.empty(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(cells))), pa.array(cells, pa.int64() if kind == "long" else pa.float64())], ["cell", "value"]
        )

    ship_package(rows.sparkSession)
    vectors = rows.select(F.col(column).cast("array<double>").alias("vector"))
    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect(), key=lambda r: r.cell)])


def fit(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The components of all ``rows``, which are usable ones; none without rows.

    There are fewer than ``components`` if the vectors have fewer dimensions with any variance.
    """
    counted = _sum(rows, column, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(counted):
        return Whitening.empty()
    model = Whitening.empty(len(counted) - 1)
    model.n, model.sums = int(counted[-1]), counted[:-1]
    start = Whitening(**vars(model))

    def scatter(whole: np.ndarray) -> np.ndarray:
        centred = start.centred(whole)
        return centred.T @ centred

    if width := len(model.sums):
        covariance = _sum(rows, column, scatter, "double").reshape(width, width) / model.n
        covariance = (covariance + covariance.T) / 2
        model.total = float(np.trace(covariance))
        model.values, model.directions = leading_eigenpairs(covariance, components)
    if kept := len(model.values):
        # Measured on the whitened rows themselves.
        found = _sum(rows, column, lambda x: (w := model.whitened(x)).T @ w, "double").reshape(kept, kept) / model.n
        model.identity_error = float(np.abs(found - np.eye(kept)).max())
    return model


def apply(rows: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, an entry for each component, and ``deviation``, the exact distance from the mean.

    ``rows`` are usable ones. Columns with these names are replaced.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            white, deviation = [np.empty((0, len(model.values)))], []
            for (vectors,) in slices((batch,)):
                if len(vectors):
                    whole = _whole(vectors)
                    white.append(model.whitened(whole))
                    deviation += model.deviations(whole)
            yield pa.StructArray.from_arrays(
                [pa.array(list(np.concatenate(white)), pa.list_(pa.float64())), pa.array(deviation, pa.decimal128(38, 0))],
                ["whitened", "deviation"],
            )

    found = arrow_function(rows.sparkSession, run, "struct<whitened:array<double>,deviation:decimal(38,0)>")
    kept = without(rows, "whitened", "deviation")
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    both = rows.select(row, found(F.col(column).cast("array<double>")).alias("found"))
    return both.select("row.*", "found.*")
