"""Choosing stored model snapshots: the newest complete one per learner and width."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_linear(models: DataFrame) -> DataFrame:
    """Linear snapshots whose weights exist and have exactly ``dim`` elements."""
    return models.where(F.col("weights").isNotNull() & (F.size("weights") == F.col("dim")))


def latest_linear(models: DataFrame) -> DataFrame:
    """Per (learner, dim), the complete snapshot with the highest batch_id (then saved_at).

    The model table is small and fixed-size; incomplete snapshots are never chosen.
    """
    order = Window.partitionBy("learner", "dim").orderBy(
        F.col("batch_id").desc(), F.col("saved_at").desc(), F.col("model_id").desc()
    )
    return (
        complete_linear(models)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def complete_kmeans(models: DataFrame) -> DataFrame:
    """k-means snapshots with clusters 0 and 1, each with a 2-element centre.

    One row per model_id: model_id, batch_id, saved_at, c0 and c1 (ARRAY<DOUBLE>).
    """
    ok = models.where(F.col("center").isNotNull() & (F.size("center") == 2)
                      & F.col("cluster").isin(0, 1))
    return (
        ok.dropDuplicates(["model_id", "cluster"])
        .groupBy("model_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.max("saved_at").alias("saved_at"),
            F.max(F.when(F.col("cluster") == 0, F.col("center"))).alias("c0"),
            F.max(F.when(F.col("cluster") == 1, F.col("center"))).alias("c1"),
        )
        .where(F.col("c0").isNotNull() & F.col("c1").isNotNull())
    )


def latest_kmeans(models: DataFrame) -> DataFrame:
    """The complete k-means snapshot with the highest batch_id (ties: latest saved_at)."""
    order = Window.orderBy(F.col("batch_id").desc(), F.col("saved_at").desc(),
                           F.col("model_id").desc())
    return (
        complete_kmeans(models)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
