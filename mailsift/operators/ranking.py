"""Distributed numbering and running sums of rows in a global order.

A window without ``partitionBy`` puts every row into one task.  Instead the rows are
range-sorted (a distributed sort), each partition numbers its own rows, and the partitions'
row counts -- one small number per partition -- become offsets added to the local numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.store import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                job: str = "ranking") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ties broken by ``order``
    itself, which should make it total)."""
    spark = df.sparkSession
    sorted_df = materialize(
        spark, df.orderBy(*order).withColumn("_part", F.spark_partition_id()), job
    )
    counts = sorted_df.groupBy("_part").count().orderBy("_part").collect()
    offsets, acc = [], 0
    for r in counts:
        offsets.append((r["_part"], acc))
        acc += r["count"]
    offs = spark.createDataFrame(offsets, "_part int, _offset long") if offsets else \
        spark.createDataFrame([], "_part int, _offset long")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        sorted_df.withColumn("_local", local)
        .join(F.broadcast(offs), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def running_sums(df: DataFrame, group: str, order: Column, sums: list[str], job: str = "running_sums") -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each of ``sums``, within each ``group``.

    ``order`` must tell all rows of a group apart. A group may be as large as the table: its rows are
    spread in order over many tasks, and what lies before a task is added from the tasks' own sums."""
    spread = materialize(
        df.sparkSession, df.orderBy(group, order).withColumn("_part", F.spark_partition_id()), job
    )
    parts = spread.groupBy(group, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        group, "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in sums],
        *[F.sum(c).over(whole).alias(f"{c}_total") for c in sums],
    )
    own = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = spread.select("*", *[F.sum(c).over(own).alias(f"{c}_so_far") for c in sums])
    joined = local.join(parts, [group, "_part"])
    for c in sums:
        joined = joined.withColumn(f"{c}_so_far", F.col(f"{c}_so_far") + F.col(f"_{c}"))
    return joined.drop("_part", *[f"_{c}" for c in sums])
