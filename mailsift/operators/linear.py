"""Incremental linear classifiers: perceptron, hinge-loss SGD (linear SVM) and PA-I.

Update rules (``y = 2*label - 1``, ``m = w.x + b`` computed before the row's update):

* perceptron: if ``y*m <= 0``: ``w += y*x``, ``b += y``.
* sgd: ``eta = 1/(alpha*(t0 + t - 1))`` with ``alpha = 1e-4``, ``t0 = alpha**-0.75 = 1000``;
  always ``w *= 1 - eta*alpha``; if ``y*m <= 1``: ``w += eta*y*x``, ``b += eta*y``; ``t += 1``.
* passive_aggressive (PA-I, C = 1): skip when ``|x|^2 = 0``; else
  ``tau = min(C, max(0, 1 - y*m)/|x|^2)``, ``w += tau*y*x``, ``b += tau*y``.

Rows are consumed batch by batch (e.g. one UTC day), each batch in ascending key order.  With
``shards = S > 1`` each batch is split by ``pmod(key, S)``; every non-empty shard starts from
the model after the previous batch, and the shard models are mixed by row-weighted averaging
(iterative parameter mixing).  SGD's counter then advances by the largest shard's row count.

Execution: the learner is sequential by definition, so the rows are range-partitioned in
training order into bounded chunks, and the chunks run one after another, each as a single
task streaming Arrow batches through :func:`_kernel`.  Only the model-sized state travels
between chunks (through the driver).  Snapshots of every finished batch are appended to a
snapshot table after each chunk, and a rerun pointed at the same table resumes after the last
saved batch.  Per-batch training accuracy is a separate, fully parallel pass that joins the
rows with their batch's snapshot.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from mailsift.session import new_run_dir, ship_package
from mailsift.store import read_if_written
from mailsift.functions.vectors import dot, sparse_dot

PERCEPTRON = "perceptron"
SGD = "sgd"
PASSIVE_AGGRESSIVE = "passive_aggressive"
LEARNERS = (SGD, PERCEPTRON, PASSIVE_AGGRESSIVE)

SGD_ALPHA = 1e-4
SGD_T0 = 1000.0  # alpha ** -0.75 for the default alpha
PA_C = 1.0

# Bytes of training rows one chunk task sorts and streams.
CHUNK_BYTES = 256 * 1024 * 1024
FILES_PER_CHUNK = 16

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("t", T.LongType()),
])

_KERNEL_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("state", T.BinaryType()),
])


# ---------------------------------------------------------------------------------------------
# Per-row update rules (sequential by definition).  Dot products accumulate in element order
# (as the native ``dot`` expression does), so every engine stating the rules in that order
# reproduces the same weights bit for bit.
# ---------------------------------------------------------------------------------------------

def _dot(a: np.ndarray, b: np.ndarray) -> float:
    if a.shape[0] == 0:
        return 0.0
    return float(np.cumsum(a * b)[-1])


def pass_dense(learner: str, w: np.ndarray, b: float, t: int, X: np.ndarray, Y: np.ndarray,
               param: float | None = None):
    """Fold rows into (w, b, t); ``param`` replaces SGD's alpha or the passive-aggressive C."""
    if learner == PERCEPTRON:
        for i in range(len(Y)):
            x = X[i]
            y = Y[i]
            if y * (_dot(w, x) + b) <= 0.0:
                w += y * x
                b += y
    elif learner == SGD:
        alpha = SGD_ALPHA if param is None else param
        t0 = SGD_T0 if alpha == SGD_ALPHA else alpha**-0.75
        for i in range(len(Y)):
            x = X[i]
            y = Y[i]
            m = _dot(w, x) + b
            eta = 1.0 / (alpha * (t0 + t - 1))
            w *= 1.0 - eta * alpha
            if y * m <= 1.0:
                w += (eta * y) * x
                b += eta * y
            t += 1
    elif learner == PASSIVE_AGGRESSIVE:
        c = PA_C if param is None else param
        norms = np.cumsum(X * X, axis=1)[:, -1] if X.shape[1] else np.zeros(len(X))
        for i in range(len(Y)):
            sq = norms[i]
            if sq == 0.0:
                continue
            x = X[i]
            y = Y[i]
            m = _dot(w, x) + b
            tau = min(c, max(0.0, 1.0 - y * m) / sq)
            w += (tau * y) * x
            b += tau * y
    else:
        raise ValueError(f"unknown learner {learner!r}")
    return w, b, t


def _pass_sparse(learner: str, w: np.ndarray, b: float, t: int, idx: list, val: list, Y):
    """Same rules for sparse rows (index and value arrays); ``w`` is dense."""
    scale = 1.0  # SGD keeps w = scale * v so the decay costs O(1) per row.
    for i in range(len(Y)):
        ix = idx[i]
        vx = val[i]
        y = Y[i]
        m = scale * _dot(w[ix], vx) + b
        if learner == PERCEPTRON:
            if y * m <= 0.0:
                w[ix] += y * vx
                b += y
        elif learner == SGD:
            eta = 1.0 / (SGD_ALPHA * (SGD_T0 + t - 1))
            scale *= 1.0 - eta * SGD_ALPHA
            if y * m <= 1.0:
                w[ix] += (eta * y / scale) * vx
                b += eta * y
            t += 1
        elif learner == PASSIVE_AGGRESSIVE:
            sq = _dot(vx, vx)
            if sq == 0.0:
                continue
            tau = min(PA_C, max(0.0, 1.0 - y * m) / sq)
            w[ix] += (tau * y / scale) * vx
            b += tau * y
        else:
            raise ValueError(f"unknown learner {learner!r}")
    if scale != 1.0:
        w *= scale
    return w, b, t


# ---------------------------------------------------------------------------------------------
# Training state and the chunk kernel.
# ---------------------------------------------------------------------------------------------

@dataclass
class LinearState:
    """Model after the last finished batch, plus the batch in progress (if any)."""

    w: np.ndarray
    b: float = 0.0
    t: int = 1
    steps: int = 0
    batch: object = None           # batch in progress
    batch_rows: int = 0
    shard: object = None           # shard in progress
    shard_model: tuple | None = None  # (w, b, t, n) of the shard in progress
    done_shards: list = field(default_factory=list)  # [(shard, n, w, b, t)] finished shards

    @staticmethod
    def initial(dim: int, w=None, b: float = 0.0, t: int = 1, steps: int = 0) -> "LinearState":
        w0 = np.zeros(dim) if w is None else np.asarray(w, dtype=np.float64).copy()
        if w0.shape != (dim,):
            raise ValueError(f"model has {w0.shape[0]} weights, expected {dim}")
        return LinearState(w=w0, b=float(b), t=int(t), steps=int(steps))

    def _close_shard(self):
        if self.shard_model is not None:
            w, b, t, n = self.shard_model
            self.done_shards.append((self.shard, n, w, b, t))
            self.shard_model = None

    def finish_batch(self):
        """Mix the batch's shard models into the new model; return the snapshot row."""
        if self.batch is None:
            return None
        self._close_shard()
        shards = sorted(self.done_shards, key=lambda s: s[0])
        if len(shards) == 1:
            _s, n, w, b, t = shards[0]
            new_w, new_b, new_t = w, b, t
        else:
            total = sum(n for _s, n, *_ in shards)
            acc_w = np.zeros_like(self.w)
            acc_b = 0.0
            for _s, n, w, b, _t in shards:  # in shard order
                acc_w += n * w
                acc_b += n * b
            new_w, new_b = acc_w / total, acc_b / total
            new_t = self.t + max(n for _s, n, *_ in shards)
        self.w, self.b, self.t = new_w, float(new_b), int(new_t)
        self.steps += self.batch_rows
        row = (self.batch, self.batch_rows, self.w.tolist(), self.b, self.steps, self.t)
        self.batch, self.batch_rows, self.shard, self.done_shards = None, 0, None, []
        return row

    def consume(self, learner, batch, shard, X=None, Y=None, sparse=None):
        """Fold one run of rows sharing (batch, shard) into the state; yield finished batches."""
        finished = []
        if batch != self.batch:
            done = self.finish_batch()
            if done is not None:
                finished.append(done)
            self.batch = batch
        if shard != self.shard:
            self._close_shard()
            self.shard = shard
            self.shard_model = (self.w.copy(), self.b, self.t, 0)
        w, b, t, n = self.shard_model
        if sparse is not None:
            idx, val = sparse
            w, b, t = _pass_sparse(learner, w, b, t, idx, val, Y)
        else:
            w, b, t = pass_dense(learner, w, b, t, X, Y)
        self.shard_model = (w, b, t, n + len(Y))
        self.batch_rows += len(Y)
        return finished


def _runs(batch: np.ndarray, shard: np.ndarray):
    """Start/stop offsets of maximal runs of equal (batch, shard)."""
    n = len(batch)
    if n == 0:
        return []
    change = np.ones(n, dtype=bool)
    change[1:] = (batch[1:] != batch[:-1]) | (shard[1:] != shard[:-1])
    starts = np.flatnonzero(change)
    stops = np.append(starts[1:], n)
    return list(zip(starts, stops))


def _kernel(learner: str, dim: int, sparse: bool, state_blob: bytes, last_chunk: bool = False):
    def run(batches):
        state: LinearState = pickle.loads(state_blob)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            bcol = pdf["batch_date"].to_numpy()
            scol = pdf["shard"].to_numpy()
            Y = 2.0 * pdf["label"].to_numpy(dtype=np.float64) - 1.0
            if sparse:
                idx_all = [np.asarray(a, dtype=np.int64) for a in pdf["indices"]]
                val_all = [np.asarray(a, dtype=np.float64) for a in pdf["values"]]
            else:
                X_all = np.stack([np.asarray(a, dtype=np.float64) for a in pdf["features"]])
                if X_all.shape[1] != dim:
                    raise ValueError(f"feature width {X_all.shape[1]} differs from model width {dim}")
            out = []
            for lo, hi in _runs(bcol, scol):
                if sparse:
                    done = state.consume(learner, bcol[lo], scol[lo], Y=Y[lo:hi],
                                         sparse=(idx_all[lo:hi], val_all[lo:hi]))
                else:
                    done = state.consume(learner, bcol[lo], scol[lo], X=X_all[lo:hi], Y=Y[lo:hi])
                out.extend(done)
            if out:
                yield pd.DataFrame({
                    "kind": "done",
                    "batch_date": [r[0] for r in out],
                    "n_rows": [r[1] for r in out],
                    "weights": [r[2] for r in out],
                    "intercept": [r[3] for r in out],
                    "steps": [r[4] for r in out],
                    "t": [r[5] for r in out],
                    "state": [None] * len(out),
                })
        if last_chunk:
            r = state.finish_batch()
            if r is not None:
                yield pd.DataFrame({
                    "kind": ["done"], "batch_date": [r[0]], "n_rows": [r[1]], "weights": [r[2]],
                    "intercept": [r[3]], "steps": [r[4]], "t": [r[5]], "state": [None],
                })
        yield pd.DataFrame({
            "kind": ["carry"], "batch_date": [None], "n_rows": [None], "weights": [None],
            "intercept": [None], "steps": [None], "t": [None],
            "state": [pickle.dumps(state)],
        })
    return run


_SHARD_OUT = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("t", T.LongType()),
])


def _shard_kernel(learner: str, dim: int, sparse: bool, state_blob: bytes):
    """Fold the shards of one batch that reach this task, each from the batch-start model;
    emit one row per shard (its row count and model)."""
    def run(batches):
        state: LinearState = pickle.loads(state_blob)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            bcol = pdf["batch_date"].to_numpy()
            scol = pdf["shard"].to_numpy()
            Y = 2.0 * pdf["label"].to_numpy(dtype=np.float64) - 1.0
            if sparse:
                idx_all = [np.asarray(a, dtype=np.int64) for a in pdf["indices"]]
                val_all = [np.asarray(a, dtype=np.float64) for a in pdf["values"]]
            else:
                X_all = np.stack([np.asarray(a, dtype=np.float64) for a in pdf["features"]])
                if X_all.shape[1] != dim:
                    raise ValueError(f"feature width {X_all.shape[1]} differs from model width {dim}")
            for lo, hi in _runs(bcol, scol):
                if sparse:
                    state.consume(learner, bcol[lo], scol[lo], Y=Y[lo:hi],
                                  sparse=(idx_all[lo:hi], val_all[lo:hi]))
                else:
                    state.consume(learner, bcol[lo], scol[lo], X=X_all[lo:hi], Y=Y[lo:hi])
        state._close_shard()
        if state.done_shards:
            yield pd.DataFrame({
                "shard": [int(s[0]) for s in state.done_shards],
                "n": [int(s[1]) for s in state.done_shards],
                "weights": [s[2].tolist() for s in state.done_shards],
                "intercept": [float(s[3]) for s in state.done_shards],
                "t": [int(s[4]) for s in state.done_shards],
            })
    return run


# ---------------------------------------------------------------------------------------------
# Driver loop over chunks.
# ---------------------------------------------------------------------------------------------

def _snapshots_so_far(spark: SparkSession, snapshot_dir: str | None) -> DataFrame | None:
    if not snapshot_dir:
        return None
    return read_if_written(spark.read.schema(SNAPSHOT_SCHEMA), snapshot_dir)


def chunked(spark: SparkSession, rows: DataFrame, order: list[str], row_bytes: int,
            job: str) -> tuple[DataFrame, int]:
    """Rows tagged with ``chunk``: consecutive ranges of the training order, each small
    enough for one task.  A single chunk needs no staging; several are range-partitioned
    and written once, so each chunk job reads only its own files."""
    n = rows.count()
    chunks = max(1, math.ceil(n * row_bytes / CHUNK_BYTES))
    if chunks == 1:
        return rows.withColumn("chunk", F.lit(0)), 1
    path = f"{new_run_dir(spark, job)}/rows"
    staged = rows.repartitionByRange(chunks, *order).withColumn("chunk", F.spark_partition_id())
    # Several files for each chunk, so that work before the learner can share it out.
    staged.write.option("maxRecordsPerFile", math.ceil(n / chunks / FILES_PER_CHUNK)).partitionBy("chunk").parquet(path)
    return spark.read.parquet(path), chunks


def train_linear(
    rows: DataFrame,
    learner: str,
    dim: int,
    shards: int = 1,
    start: LinearState | None = None,
    snapshot_dir: str | None = None,
    batch_col="batch_date",
    key_col: str | list[str] = "mail_id",
    sparse: bool = False,
) -> DataFrame:
    """Train ``learner`` over ``rows`` batch by batch; return one snapshot per batch.

    ``rows`` has the batch column (a name or a Column), the ordering key column(s), ``label``
    and either ``features`` (dense ARRAY<DOUBLE> of ``dim``) or, with ``sparse=True``,
    ``indices`` / ``values``.  Within a batch rows are folded in ascending key order; shards
    use the first key column.  Snapshots (batch_date, n_rows, weights, intercept, steps, t)
    are appended to ``snapshot_dir`` after each chunk; when it already holds snapshots,
    training resumes after the newest one.
    """
    if learner not in LEARNERS:
        raise ValueError(f"unknown learner {learner!r}")
    spark = rows.sparkSession
    ship_package(spark)
    keys = [key_col] if isinstance(key_col, str) else list(key_col)
    batch = F.col(batch_col) if isinstance(batch_col, str) else batch_col
    state = start or LinearState.initial(dim)
    snapshot_dir = snapshot_dir or f"{new_run_dir(spark, 'linear_' + learner)}/snapshots"
    saved = _snapshots_so_far(spark, snapshot_dir)
    if saved is not None:
        last = saved.orderBy(F.col("batch_date").desc()).limit(1).collect()
        if last:
            r = last[0]
            state = LinearState.initial(dim, r.weights, r.intercept, r.t, r.steps)
            rows = rows.where(batch > F.lit(r.batch_date))

    key_names = [f"_k{i}" for i in range(len(keys))]
    cols = [batch.alias("batch_date"), *[F.col(k).alias(n) for k, n in zip(keys, key_names)],
            F.col("label").cast("double").alias("label"),
            (F.pmod(F.col(keys[0]), F.lit(shards)) if shards > 1 else F.lit(0)).alias("shard")]
    cols += [F.col("indices"), F.col("values")] if sparse else [F.col("features")]
    order = ["batch_date", "shard", *key_names]
    row_bytes = 64 + (16 * 64 if sparse else 8 * dim)
    if shards > 1:
        return _train_sharded(spark, rows.select(*cols), learner, dim, shards, state,
                              snapshot_dir, order, row_bytes, sparse)
    staged, chunks = chunked(spark, rows.select(*cols), order, row_bytes, "linear_rows")

    blob = pickle.dumps(state)
    for k in range(chunks):
        part = staged.where(F.col("chunk") == k).drop("chunk")
        # One task per chunk; the shuffle keeps upstream stages parallel.
        part = (part.coalesce(1) if chunks > 1 else part.repartition(1)).sortWithinPartitions(*order)
        kernel = _kernel(learner, dim, sparse, blob, last_chunk=(k == chunks - 1))
        out = part.mapInPandas(kernel, _KERNEL_OUT).collect()
        done = [r for r in out if r.kind == "done"]
        blob = [r.state for r in out if r.kind == "carry"][0]
        if done:
            # The batches this chunk finished, saved before the next chunk starts.
            snap = spark.createDataFrame(
                [(r.batch_date, r.n_rows, r.weights, r.intercept, r.steps, r.t) for r in done],
                SNAPSHOT_SCHEMA,
            )
            snap.coalesce(1).write.mode("append").parquet(snapshot_dir)
    if _snapshots_so_far(spark, snapshot_dir) is None:
        # No training rows at all: an empty snapshot table.
        spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("append").parquet(snapshot_dir)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_dir)


def side_by_side(spark: SparkSession, train: Callable, settings: Sequence) -> list:
    """Call ``train`` with each of ``settings`` at the same time; the results keep their order.

    A sequential learner keeps one core busy however many there are, so learners that don't need
    each other's models needn't wait for each other."""
    ship_package(spark)  # once, before the trainings ask for it
    with ThreadPoolExecutor(len(settings)) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(train), setting) for setting in settings]
        return [run.result() for run in runs]


def _save(spark: SparkSession, rows: list, snapshot_dir: str) -> None:
    if rows:
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(snapshot_dir)


def _train_sharded(spark: SparkSession, rows: DataFrame, learner: str, dim: int, shards: int,
                   state: LinearState, snapshot_dir: str, order: list[str], row_bytes: int,
                   sparse: bool) -> DataFrame:
    """Sharded training: small consecutive batches are folded together in one task; a batch
    larger than one chunk runs as its own job with one task per shard (the shards of a
    batch are independent), and the shard models are mixed on the driver."""
    max_rows = max(1, CHUNK_BYTES // row_bytes)
    per_batch = rows.groupBy("batch_date").count().orderBy("batch_date").collect()
    total = sum(r["count"] for r in per_batch)
    if total <= max_rows:
        staged = rows
        single = True
    else:
        # Stage once, by batch, spreading each batch over its shards (a hot day is not one task).
        path = f"{new_run_dir(spark, 'linear_rows')}/rows"
        parts = max(1, math.ceil(total / max_rows))
        rows.repartition(parts, "batch_date", "shard").write.partitionBy("batch_date").parquet(path)
        staged = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        single = False

    units, group, group_rows = [], [], 0
    for r in per_batch:
        d, n = r["batch_date"], r["count"]
        if n > max_rows:
            if group:
                units.append(("serial", group))
                group, group_rows = [], 0
            units.append(("parallel", [d]))
        else:
            if group and group_rows + n > max_rows:
                units.append(("serial", group))
                group, group_rows = [], 0
            group.append(d)
            group_rows += n
    if group:
        units.append(("serial", group))

    for kind, days in units:
        if kind == "serial":
            part = staged if single else staged.where(F.col("batch_date").isin(*days))
            part = (part.repartition(1) if single else part.coalesce(1)).sortWithinPartitions(*order)
            kernel = _kernel(learner, dim, sparse, pickle.dumps(state), last_chunk=True)
            out = part.mapInPandas(kernel, _KERNEL_OUT).collect()
            state = pickle.loads([r.state for r in out if r.kind == "carry"][0])
            _save(spark, [(r.batch_date, r.n_rows, r.weights, r.intercept, r.steps, r.t)
                          for r in out if r.kind == "done"], snapshot_dir)
        else:
            d = days[0]
            part = staged.where(F.col("batch_date") == F.lit(d)) \
                .repartitionByRange(shards, "shard").sortWithinPartitions(*order)
            out = part.mapInPandas(_shard_kernel(learner, dim, sparse, pickle.dumps(state)),
                                   _SHARD_OUT).collect()
            state.batch = d
            state.batch_rows = sum(r.n for r in out)
            state.done_shards = [(r.shard, r.n, np.asarray(r.weights, dtype=np.float64),
                                  r.intercept, r.t) for r in sorted(out, key=lambda r: r.shard)]
            _save(spark, [state.finish_batch()], snapshot_dir)
    if _snapshots_so_far(spark, snapshot_dir) is None:
        spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("append").parquet(snapshot_dir)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshot_dir)


def stored_model(snapshots: DataFrame, learner: str, dim: int, batch_id: Column | None = None) -> DataFrame:
    """The newest snapshot as a row of ``linear_models``; equal models get equal ids.

    ``batch_id`` orders the snapshots; by default it is the batch's day, counted from 1970-01-01."""
    batch_id = F.unix_date("batch_date") if batch_id is None else batch_id
    newest = snapshots.withColumn("batch_id", batch_id.cast("long")).orderBy(F.desc("batch_id")).limit(1)
    return newest.select(
        F.abs(F.xxhash64(F.lit(learner), "weights", "intercept", "steps")).alias("model_id"),
        F.lit(learner).alias("learner"), F.lit(dim).alias("dim"),
        "batch_id", "weights", "intercept", "steps",
        F.current_timestamp().alias("saved_at"),
    )


def final_model(snapshots: DataFrame):
    """(weights, intercept, steps, t) of the newest snapshot (model-sized)."""
    r = snapshots.orderBy(F.col("batch_date").desc()).limit(1).collect()
    return None if not r else (r[0].weights, r[0].intercept, r[0].steps, r[0].t)


def score_snapshots(feats: DataFrame, chosen: list, keep: list[str],
                    features: str = "features") -> DataFrame:
    """One row per input row and snapshot: ``keep`` columns, model_id and margin.

    ``chosen`` holds model-sized rows (model_id, weights, intercept) collected from a bounded
    snapshot table.  Each snapshot's weights become a literal vector; the per-snapshot margins
    are unnested, so no join (and no cross product with a table) is planned.  ``features`` may
    hold ``{dim}`` where the columns differ by width.
    """
    per = [
        F.struct(
            F.lit(s.model_id).cast("bigint").alias("model_id"),
            (dot(F.col(features.format(dim=s.dim)), F.lit([float(v) for v in s.weights]).cast("array<double>"))
             + F.lit(float(s.intercept))).alias("margin"),
        )
        for s in chosen
    ]
    return feats.select(*keep, F.inline(F.array(*per)))


def sparse_margin(spark: SparkSession, weights, intercept: float):
    """``w.x + b`` of the columns ``indices`` and ``values``.

    The weights are as long as the vocabulary, so executors get them once, not as literals.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(np.asarray(weights, dtype=np.float64))

    @F.pandas_udf("double")
    def margins(indices: pd.Series, values: pd.Series) -> pd.Series:
        w = shared.value
        return pd.Series([_dot(w[np.asarray(i, dtype=np.int64)], np.asarray(v, dtype=np.float64)) + intercept
                          for i, v in zip(indices, values)], dtype="float64")

    return margins("indices", "values")


def predict(rows: DataFrame, weights, intercept: float, features: str = "features") -> DataFrame:
    """Add ``margin`` = w.x + b and ``prediction`` (1.0 when the margin is positive)."""
    w = F.lit(list(map(float, weights))).cast("array<double>")
    m = dot(F.col(features), w) + F.lit(float(intercept))
    return rows.withColumn("margin", m).withColumn(
        "prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0)
    )


def batch_accuracy(rows: DataFrame, snapshots: DataFrame, batch_col: str = "batch_date",
                   sparse: bool = False) -> DataFrame:
    """Per batch, the share of its rows the *updated* model classifies correctly.

    The snapshots hold one model per batch; they are joined to the rows on the batch key
    (broadcast when the model table is small, else shuffled), so this pass is parallel.
    """
    snaps = snapshots.select(
        F.col("batch_date").alias("_b"), F.col("weights").alias("_w"),
        F.col("intercept").alias("_i"),
    )
    n_snap = snapshots.count()
    width = len(snapshots.first().weights) if n_snap else 0
    if n_snap * max(width, 1) * 8 <= 64 * 1024 * 1024:
        snaps = F.broadcast(snaps)
    joined = rows.join(snaps, F.col(batch_col) == F.col("_b"))
    if sparse:
        m = sparse_dot(F.col("indices"), F.col("values"), F.col("_w")) + F.col("_i")
    else:
        m = dot(F.col("features"), F.col("_w")) + F.col("_i")
    pred = F.when(m > 0, 1.0).otherwise(0.0)
    return joined.groupBy(F.col("_b").alias("batch_date")).agg(
        F.avg((pred == F.col("label")).cast("double")).alias("train_accuracy")
    )


def training_report(rows: DataFrame, snapshots: DataFrame, sparse: bool = False) -> DataFrame:
    """Snapshots with their batch's training accuracy (one row per batch)."""
    acc = batch_accuracy(rows, snapshots, sparse=sparse)
    return snapshots.join(acc, "batch_date", "left").select(
        "batch_date", "n_rows", "weights", "intercept", "steps",
        F.coalesce(F.col("train_accuracy"), F.lit(0.0)).alias("train_accuracy"),
    )
