import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import linear
from mailsift.plans import training, training_sql
from tests.compare import assert_matches_sql

CASES = [
    (training.train_perceptron, training_sql.TRAIN_PERCEPTRON, ["batch_date"]),
    (training.train_sgd, training_sql.TRAIN_SGD, ["batch_date"]),
    (training.train_passive_aggressive, training_sql.TRAIN_PASSIVE_AGGRESSIVE, ["batch_date"]),
    (training.resume_training, training_sql.RESUME_TRAINING, ["batch_date"]),
    (training.train_linear_sharded, training_sql.TRAIN_LINEAR_SHARDED, ["learner", "batch_date"]),
    (training.classify_mails, training_sql.CLASSIFY_MAILS, ["n_train"]),
    (training.compare_learners, training_sql.COMPARE_LEARNERS, ["learner"]),
    (training.compare_shard_counts, training_sql.COMPARE_SHARD_COUNTS, ["shards"]),
    (training.latest_model_snapshot, training_sql.LATEST_MODEL_SNAPSHOT, ["learner", "dim"]),
    (training.predict_linear, training_sql.PREDICT_LINEAR, ["mail_id", "model_id"]),
    (training.evaluate_saved_models, training_sql.EVALUATE_SAVED_MODELS, ["model_id"]),
    (training.snapshot_training_accuracy, training_sql.SNAPSHOT_TRAINING_ACCURACY, ["model_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_training_job_matches_sql(spark, sf_mid, job, sql, key):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql, key)


def _rows(spark, ids, xs, labels, day=dt.date(2026, 3, 1)):
    data = [(day, i, float(y), [float(v) for v in x]) for i, x, y in zip(ids, xs, labels)]
    return spark.createDataFrame(data, "batch_date date, mail_id long, label double, "
                                       "features array<double>")


WORKED = [
    # learner, shards, weights, intercept for the batch ([1,0],1), ([0,1],0), ([1,1],1).
    (linear.SGD, 1, [19.960080, 0.0], 9.990030),
    (linear.PERCEPTRON, 1, [2.0, 0.0], 1.0),
    (linear.PASSIVE_AGGRESSIVE, 1, [1.5, -0.5], 0.5),
    (linear.PERCEPTRON, 2, [2 / 3, -1 / 3], 1 / 3),
]


@pytest.mark.parametrize("learner,shards,w,b", WORKED)
def test_worked_examples(spark, learner, shards, w, b):
    rows = _rows(spark, [1, 2, 3], [[1, 0], [0, 1], [1, 1]], [1, 0, 1])
    snap = linear.train_linear(rows, learner, 2, shards=shards).collect()
    assert len(snap) == 1
    assert np.allclose(snap[0].weights, w, atol=1e-6)
    assert abs(snap[0].intercept - b) < 1e-6
    assert snap[0].steps == 3


def _numpy_reference(batches, learner, dim, shards):
    """Plain sequential loop over batches of (key, x, y) rows, with parameter mixing."""
    w, b, t = np.zeros(dim), 0.0, 1
    out = []
    for rows in batches:
        rows = sorted(rows)
        groups = {}
        for k, x, y in rows:
            groups.setdefault(k % shards, []).append((k, x, y))
        results = []
        for s in sorted(groups):
            ws, bs, ts = w.copy(), b, t
            for _k, x, y in groups[s]:
                x = np.asarray(x, dtype=float)
                yy = 2 * y - 1
                m = ws @ x + bs
                if learner == linear.PERCEPTRON:
                    if yy * m <= 0:
                        ws += yy * x
                        bs += yy
                elif learner == linear.SGD:
                    eta = 1 / (1e-4 * (1000 + ts - 1))
                    ws *= 1 - eta * 1e-4
                    if yy * m <= 1:
                        ws += eta * yy * x
                        bs += eta * yy
                    ts += 1
                else:
                    sq = x @ x
                    if sq:
                        tau = min(1.0, max(0.0, 1 - yy * m) / sq)
                        ws += tau * yy * x
                        bs += tau * yy
            results.append((len(groups[s]), ws, bs, ts))
        if len(results) == 1:
            _, w, b, t = results[0]
        else:
            n = sum(r[0] for r in results)
            w = sum(r[0] * r[1] for r in results) / n
            b = sum(r[0] * r[2] for r in results) / n
            t = t + max(r[0] for r in results)
        out.append((w.copy(), b))
    return out


@pytest.mark.parametrize("learner", linear.LEARNERS)
@pytest.mark.parametrize("shards", [1, 3])
def test_random_batches_match_numpy_loop(spark, learner, shards):
    rng = np.random.default_rng(7)
    dim = 5
    batches, data = [], []
    key = 0
    for day in range(4):
        rows = []
        for _ in range(int(rng.integers(1, 25))):
            key += int(rng.integers(1, 5))
            x = rng.normal(size=dim).round(3)
            if rng.random() < 0.1:
                x = np.zeros(dim)  # a zero vector
            y = float(rng.random() < 0.5)
            rows.append((key, x.tolist(), y))
            data.append((dt.date(2026, 3, 1) + dt.timedelta(days=day), key, y, x.tolist()))
        batches.append(rows)
    df = spark.createDataFrame(data, "batch_date date, mail_id long, label double, "
                                     "features array<double>").repartition(5)
    got = linear.train_linear(df, learner, dim, shards=shards).orderBy("batch_date").collect()
    want = _numpy_reference(batches, learner, dim, shards)
    assert len(got) == len(want)
    for g, (w, b) in zip(got, want):
        assert np.allclose(g.weights, w, atol=1e-9)
        assert abs(g.intercept - b) < 1e-9


def test_small_chunks_give_the_same_model(spark, monkeypatch):
    rng = np.random.default_rng(3)
    data = [(dt.date(2026, 3, 1) + dt.timedelta(days=i % 3), i, float(rng.random() < 0.5),
             rng.normal(size=4).tolist()) for i in range(300)]
    df = spark.createDataFrame(data, "batch_date date, mail_id long, label double, "
                                     "features array<double>")
    whole = linear.train_linear(df, linear.SGD, 4).orderBy("batch_date").collect()
    monkeypatch.setattr(linear, "CHUNK_BYTES", 5000)
    chunked = linear.train_linear(df, linear.SGD, 4).orderBy("batch_date").collect()
    for a, b in zip(whole, chunked):
        assert np.allclose(a.weights, b.weights, atol=1e-12)
        assert a.steps == b.steps


@pytest.mark.parametrize("learner", linear.LEARNERS)
def test_parallel_shards_match_numpy_loop(spark, monkeypatch, learner):
    """Batches larger than a chunk run one task per shard; the result must not change."""
    rng = np.random.default_rng(11)
    dim, shards = 4, 4
    batches, data, key = [], [], 0
    for day, size in enumerate([30, 3, 2, 40, 5]):
        rows = []
        for _ in range(size):
            key += int(rng.integers(1, 4))
            x = rng.normal(size=dim).round(3)
            y = float(rng.random() < 0.5)
            rows.append((key, x.tolist(), y))
            data.append((dt.date(2026, 3, 1) + dt.timedelta(days=day), key, y, x.tolist()))
        batches.append(rows)
    df = spark.createDataFrame(data, "batch_date date, mail_id long, label double, "
                                     "features array<double>")
    monkeypatch.setattr(linear, "CHUNK_BYTES", 20 * (64 + 8 * dim))
    got = linear.train_linear(df, learner, dim, shards=shards).orderBy("batch_date").collect()
    want = _numpy_reference(batches, learner, dim, shards)
    assert len(got) == len(want)
    for g, (w, b) in zip(got, want):
        assert np.allclose(g.weights, w, atol=1e-9)
        assert abs(g.intercept - b) < 1e-9


def test_resume_after_stop_matches_uninterrupted(spark, tmp_path):
    rng = np.random.default_rng(5)
    data = [(dt.date(2026, 3, 1) + dt.timedelta(days=i % 5), i, float(rng.random() < 0.5),
             rng.normal(size=3).tolist()) for i in range(100)]
    df = spark.createDataFrame(data, "batch_date date, mail_id long, label double, "
                                     "features array<double>")
    full = linear.train_linear(df, linear.PERCEPTRON, 3).orderBy("batch_date").collect()
    snap_dir = str(tmp_path / "snaps")
    linear.train_linear(df.where(F.col("batch_date") <= dt.date(2026, 3, 2)), linear.PERCEPTRON,
                        3, snapshot_dir=snap_dir)
    resumed = linear.train_linear(df, linear.PERCEPTRON, 3, snapshot_dir=snap_dir)
    resumed = resumed.orderBy("batch_date").collect()
    assert [r.batch_date for r in resumed] == [r.batch_date for r in full]
    for a, b in zip(full, resumed):
        assert np.allclose(a.weights, b.weights) and a.steps == b.steps


def test_width_mismatch_is_rejected(spark):
    rows = _rows(spark, [1], [[1, 0, 0]], [1])
    with pytest.raises(Exception):
        linear.train_linear(rows, linear.PERCEPTRON, 2).collect()


def test_sharded_job_runs(spark, sf_mid):
    out = training.train_linear_sharded(spark, sf_mid)
    counts = {r.learner: r.c for r in out.groupBy("learner").agg(F.count("*").alias("c")).collect()}
    assert set(counts) == set(linear.LEARNERS)
    assert len(set(counts.values())) == 1


def test_shard_count_report(spark, sf_mid):
    rows = {r.shards: r for r in training.compare_shard_counts(spark, sf_mid).collect()}
    assert sorted(rows) == list(training.SHARD_COUNTS)
    n_test = {r.n_test for r in rows.values()}
    assert len(n_test) == 1
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n_test
    # One shard is the exact sequential pass: it must agree with classify_mails.
    flagship = training.classify_mails(spark, sf_mid).first()
    assert (rows[1].tn, rows[1].fp, rows[1].fn, rows[1].tp) == (
        flagship.tn, flagship.fp, flagship.fn, flagship.tp)
