"""Two-cluster mini-batch k-means over 2-D points, trained batch by batch.

Per batch: assign every point to its nearest current centre (squared Euclidean distance,
ties to the lower cluster index); a cluster that received ``k`` points with sum ``s`` moves
to ``(n*c + s)/(n + k)`` and ``n += k``.  The batch score is minus the summed squared
distance of the batch's points to their nearest *updated* centre.

The centres after a batch depend on all earlier batches, so batches are folded in order:
points are range-partitioned in (batch, key) order into bounded chunks, each chunk folded
by one task (vectorised per batch), carrying only the centres between chunks.  Scores are a
separate parallel pass that joins the points with their batch's updated centres.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.session import new_run_dir, ship_package

CHUNK_ROWS = 4_000_000

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center_x1", T.DoubleType()),
    T.StructField("center_x2", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center_x1", T.DoubleType()),
    T.StructField("center_x2", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("state", T.BinaryType()),
])


def nearest(x1, x2, c0, c1):
    """(cluster, squared distance) columns for the nearest of two literal centres."""
    d0 = (x1 - F.lit(float(c0[0]))) ** 2 + (x2 - F.lit(float(c0[1]))) ** 2
    d1 = (x1 - F.lit(float(c1[0]))) ** 2 + (x2 - F.lit(float(c1[1]))) ** 2
    cluster = F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0))
    return cluster, F.least(d0, d1)


def nearest_cols(x1, x2, c0x, c0y, c1x, c1y):
    """Same as :func:`nearest` with centre columns."""
    d0 = (x1 - c0x) ** 2 + (x2 - c0y) ** 2
    d1 = (x1 - c1x) ** 2 + (x2 - c1y) ** 2
    return F.when(d1 < d0, F.lit(1)).otherwise(F.lit(0)), F.least(d0, d1)


class KMeansState:
    """Centres and counts after the last finished batch, plus the batch in progress."""

    def __init__(self, centres: np.ndarray, counts: np.ndarray):
        self.c = np.asarray(centres, dtype=np.float64).copy()
        self.n = np.asarray(counts, dtype=np.int64).copy()
        self.batch = None
        self.k = np.zeros(2, dtype=np.int64)
        self.s = np.zeros((2, 2))

    def finish_batch(self):
        if self.batch is None:
            return []
        for j in range(2):
            if self.k[j] > 0:
                self.c[j] = (self.n[j] * self.c[j] + self.s[j]) / (self.n[j] + self.k[j])
                self.n[j] += self.k[j]
        rows = [(self.batch, j, float(self.c[j, 0]), float(self.c[j, 1]), int(self.n[j]))
                for j in range(2)]
        self.batch, self.k, self.s = None, np.zeros(2, dtype=np.int64), np.zeros((2, 2))
        return rows

    def consume(self, batch, P: np.ndarray):
        out = []
        if batch != self.batch:
            out = self.finish_batch()
            self.batch = batch
        d = ((P[:, None, :] - self.c[None, :, :]) ** 2).sum(axis=2)
        assign = (d[:, 1] < d[:, 0]).astype(np.int64)
        for j in range(2):
            sel = P[assign == j]
            self.k[j] += len(sel)
            if len(sel):
                self.s[j] += sel.sum(axis=0)
        return out


def _kernel(state_blob: bytes):
    def run(batches):
        state: KMeansState = pickle.loads(state_blob)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            b = pdf["batch_date"].to_numpy()
            P = pdf[["x1", "x2"]].to_numpy(dtype=np.float64)
            change = np.ones(len(b), dtype=bool)
            change[1:] = b[1:] != b[:-1]
            starts = np.flatnonzero(change)
            stops = np.append(starts[1:], len(b))
            done = []
            for lo, hi in zip(starts, stops):
                done.extend(state.consume(b[lo], P[lo:hi]))
            if done:
                yield pd.DataFrame({
                    "kind": "done", "batch_date": [r[0] for r in done],
                    "cluster": [r[1] for r in done], "center_x1": [r[2] for r in done],
                    "center_x2": [r[3] for r in done], "n": [r[4] for r in done],
                    "state": [None] * len(done),
                })
        yield pd.DataFrame({
            "kind": ["carry"], "batch_date": [None], "cluster": [None], "center_x1": [None],
            "center_x2": [None], "n": [None], "state": [pickle.dumps(state)],
        })
    return run


def seeding_batch(points: DataFrame, batch_col: str = "batch_date"):
    """The first batch with two distinct points, or None if there is none."""
    point = F.struct(F.col("x1") + 0.0, F.col("x2") + 0.0)
    spans = points.groupBy(batch_col).agg(F.min(point).alias("low"), F.max(point).alias("high"))
    return spans.where("low <> high").agg(F.min(batch_col)).first()[0]


def initial_centres(points: DataFrame, batch_col: str = "batch_date",
                    key_col: str | list[str] = "mail_id"):
    """c0: the lowest-key point of the first batch with two distinct points; c1: that batch's
    point farthest from c0 (ties: lowest key).  Fails when no batch has two."""
    keys = [key_col] if isinstance(key_col, str) else list(key_col)
    seeding = seeding_batch(points, batch_col)
    if seeding is None:
        raise ValueError("k-means needs a batch with two distinct points to seed two clusters")
    fb = points.where(F.col(batch_col) == F.lit(seeding))
    p0 = fb.orderBy(*keys).select("x1", "x2").first()
    c0 = np.array([p0.x1, p0.x2])
    d = (F.col("x1") - F.lit(float(c0[0]))) ** 2 + (F.col("x2") - F.lit(float(c0[1]))) ** 2
    p1 = fb.withColumn("_d", d).orderBy(F.col("_d").desc(), *[F.col(k).asc() for k in keys]) \
        .first()
    return np.array([c0, [p1.x1, p1.x2]])


def train(points: DataFrame, centres: np.ndarray, counts=(0, 0), snapshot_dir: str | None = None,
          batch_col: str = "batch_date", key_col: str | list[str] = "mail_id") -> DataFrame:
    """Fold ``points`` (batch_col, key_col, x1, x2) batch by batch; return the centre
    snapshots (batch_date, cluster, center_x1, center_x2, n), also appended to
    ``snapshot_dir`` as batches finish.

    Consecutive small batches are folded together by one task.  A batch larger than
    ``CHUNK_ROWS`` is one parallel job: its points are assigned with the current centres as
    literals and summed per cluster in a partial + final aggregate (the update needs only
    per-cluster counts and sums, which add up in any order)."""
    spark: SparkSession = points.sparkSession
    ship_package(spark)
    snapshot_dir = snapshot_dir or f"{new_run_dir(spark, 'kmeans')}/snapshots"
    keys = [key_col] if isinstance(key_col, str) else list(key_col)
    key_names = [f"_k{i}" for i in range(len(keys))]
    rows = points.select(F.col(batch_col).alias("batch_date"),
                         *[F.col(k).alias(n) for k, n in zip(keys, key_names)], "x1", "x2")
    order = ["batch_date", *key_names]
    per_batch = rows.groupBy("batch_date").count().orderBy("batch_date").collect()
    total = sum(r["count"] for r in per_batch)
    single = total <= CHUNK_ROWS
    if single:
        staged = rows
    else:
        # Stage once by batch, spreading each batch over several writers (a hot day too).
        path = f"{new_run_dir(spark, 'kmeans_rows')}/rows"
        parts = max(1, math.ceil(total / CHUNK_ROWS))
        rows.repartition(parts, "batch_date", *key_names).write.partitionBy("batch_date") \
            .parquet(path)
        staged = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    units, group, group_rows = [], [], 0
    for r in per_batch:
        d, n = r["batch_date"], r["count"]
        if n > CHUNK_ROWS:
            if group:
                units.append(("serial", group))
                group, group_rows = [], 0
            units.append(("parallel", [d]))
        else:
            if group and group_rows + n > CHUNK_ROWS:
                units.append(("serial", group))
                group, group_rows = [], 0
            group.append(d)
            group_rows += n
    if group:
        units.append(("serial", group))

    state = KMeansState(centres, counts)
    for kind, days in units:
        if kind == "serial":
            part = staged if single else staged.where(F.col("batch_date").isin(*days))
            part = (part.repartition(1) if single else part.coalesce(1)).sortWithinPartitions(*order)
            out = part.mapInPandas(_kernel(pickle.dumps(state)), _OUT).collect()
            state = pickle.loads([r.state for r in out if r.kind == "carry"][0])
            done = [(r.batch_date, r.cluster, r.center_x1, r.center_x2, r.n) for r in out
                    if r.kind == "done"] + state.finish_batch()
        else:
            d = days[0]
            cluster, _dist = nearest(F.col("x1"), F.col("x2"), state.c[0], state.c[1])
            sums = {r.cluster: r for r in staged.where(F.col("batch_date") == F.lit(d))
                    .groupBy(cluster.alias("cluster"))
                    .agg(F.count(F.lit(1)).alias("k"), F.sum("x1").alias("s1"),
                         F.sum("x2").alias("s2")).collect()}
            state.batch = d
            for j in (0, 1):
                if j in sums:
                    state.k[j] = sums[j].k
                    state.s[j] = (sums[j].s1, sums[j].s2)
            done = state.finish_batch()
        if done:
            spark.createDataFrame(done, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append") \
                .parquet(snapshot_dir)
    if not per_batch:
        spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("append").parquet(snapshot_dir)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_dir)


def batch_scores(points: DataFrame, snapshots: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Per batch, minus the summed squared distance to the nearest updated centre.

    The snapshot table has two rows per batch; it is pivoted to one row per batch and
    broadcast (its size is bounded by the number of batches, checked here)."""
    wide = snapshots.groupBy("batch_date").agg(
        F.max(F.when(F.col("cluster") == 0, F.col("center_x1"))).alias("c0x"),
        F.max(F.when(F.col("cluster") == 0, F.col("center_x2"))).alias("c0y"),
        F.max(F.when(F.col("cluster") == 1, F.col("center_x1"))).alias("c1x"),
        F.max(F.when(F.col("cluster") == 1, F.col("center_x2"))).alias("c1y"),
    ).withColumnRenamed("batch_date", "_b")
    if snapshots.count() <= 2_000_000:
        wide = F.broadcast(wide)
    j = points.join(wide, F.col(batch_col) == F.col("_b"))
    _, dist = nearest_cols(F.col("x1"), F.col("x2"), F.col("c0x"), F.col("c0y"),
                           F.col("c1x"), F.col("c1y"))
    return j.groupBy(F.col("_b").alias("batch_date")).agg((-F.sum(dist)).alias("batch_score"))
