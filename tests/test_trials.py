import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs
from mailsift.operators import linear, metrics, model_trials
from mailsift.plans import training, trials

CELLS = ("tn", "fp", "fn", "tp")


def test_learning_curve_ends_where_the_learners_end(spark, sf_mid):
    curve = trials.learning_curve(spark, sf_mid).orderBy("batch_date").collect()
    final = {r.learner: r for r in training.compare_learners(spark, sf_mid).collect()}
    assert {r.learner for r in curve} == set(final)
    for learner, expected in final.items():
        own = [r for r in curve if r.learner == learner]
        assert all(getattr(own[-1], c) == getattr(expected, c) for c in (*CELLS, "dim"))
        assert {sum(getattr(r, c) for c in CELLS) for r in own} == {expected.n_test}
        assert [r.steps for r in own] == sorted(r.steps for r in own)


def test_all_models_at_once_equal_one_by_one(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame(
        [(i % 3, float(rng.integers(2)), rng.normal(size=4).round(1).tolist()) for i in range(2500)] + [(0, 1.0, [0.0] * 4)],
        "fold int, label double, features array<double>").repartition(3)
    models = [(i, i % 3, rng.normal(size=4).round(1).tolist(), float(i == 5)) for i in range(9)]
    frame = spark.createDataFrame(models, "model long, fold int, weights array<double>, intercept double")
    for folds in (True, False):
        source = frame if folds else frame.drop("fold")
        found = {r.model: tuple(r)[1:] for r in model_trials.confusion_by_model(rows, source, 4).collect()}
        for model, fold, weights, intercept in models:
            own = rows.where(F.col("fold") == fold) if folds else rows
            assert found[model] == tuple(linear.predict(own, weights, intercept).agg(*confusion_aggs()).first())


def plain_model(rows, learner, param, dim=3):
    """The learners' rules as written down, row by row."""
    w, b, t = np.zeros(dim), 0.0, 1
    for _, x, label in rows:
        x, y = np.array(x), 2 * label - 1
        m = w @ x + b
        if learner == "perceptron" and y * m <= 0:
            w, b = w + y * x, b + y
        elif learner == "sgd":
            eta = 1 / (param * (param**-0.75 + t - 1))
            w, t = w * (1 - eta * param), t + 1
            if y * m <= 1:
                w, b = w + eta * y * x, b + eta * y
        elif learner == "passive_aggressive" and x @ x:
            tau = min(param, max(0, 1 - y * m) / (x @ x))
            w, b = w + tau * y * x, b + tau * y
    return w, b


def test_each_setting_trains_without_its_fold(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist(), float(rng.integers(2))) for i in range(200)]
    frame = spark.createDataFrame(rows, "mail_id long, features array<double>, label double").select(
        "*", F.pmod("mail_id", F.lit(5)).cast("int").alias("fold"), F.date_from_unix_date((F.col("mail_id") / 50).cast("int")).alias("batch_date"))
    found = model_trials.train_without_folds(frame, trials.SETTINGS, 5, 3).collect()
    assert len(found) == 35
    for r in found:
        w, b = plain_model([x for x in rows if x[0] % 5 != r.fold], *trials.SETTINGS[r.setting])
        assert np.allclose(r.weights, w) and r.intercept == pytest.approx(b)


def test_models_learn_the_same_in_chunks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i % 5, i // 7, i, float(i % 3 == 0), rng.normal(size=3).tolist()) for i in range(200)]
    frame = spark.createDataFrame(rows, "fold int, batch_date int, mail_id long, label double, features array<double>")
    train = lambda: sorted(model_trials.train_without_folds(frame, trials.SETTINGS, 5, 3).collect())
    whole = train()
    monkeypatch.setattr(linear, "CHUNK_BYTES", 6000)
    sizes = []
    original = model_trials.chunked
    monkeypatch.setattr(model_trials, "chunked", lambda *a: sizes.append(original(*a)) or sizes[-1])
    assert train() == whole
    staged, chunks = sizes[0]
    assert chunks == 3 and max(r["count"] for r in staged.groupBy("chunk").count().collect()) < 120


def test_tuning_judges_every_training_mail_once(spark, sf_mid):
    found = trials.tune_linear_models(spark, sf_mid).orderBy("place").collect()
    n = training.feature_table(spark, sf_mid, 32).where("split = 'train'").count()
    assert [r.place for r in found] == list(range(1, 8)) and {(r.learner, r.param) for r in found} == set(trials.SETTINGS)
    assert {sum(getattr(r, c) for c in CELLS) for r in found} == {n}
    assert [r.f1 for r in found] == sorted((r.f1 for r in found), reverse=True)


def test_comparison_by_mail_by_hand(spark):
    new = spark.createDataFrame([(1, 1.0, 1.0), (2, 0.0, 1.0), (3, 1.0, 0.0)], "mail_id long, label double, prediction double")
    stored = spark.createDataFrame([(7, 1, 1.0), (7, 2, 0.0), (7, 3, 0.0), (8, 1, 0.0), (9, 50, 1.0)], "model_id long, mail_id long, prediction double")
    models = spark.createDataFrame([(7, "sgd", 32)], "model_id long, learner string, dim int")
    found = [tuple(r) for r in metrics.compare_by_mail(new, stored, models).orderBy("model_id").collect()]
    assert found == [(7, "sgd", 32, 3, 1, 0, 1, 1, 1 / 3, 2 / 3), (8, None, None, 1, 0, 1, 0, 0, 1.0, 0.0)]


def test_new_model_is_compared_with_stored_runs(spark, data_root, tmp_path):
    for scale in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, scale)
        found = trials.compare_with_stored_runs(spark, tables_dir, str(tmp_path / scale)).collect()
        flagship = training.classify_mails(spark, tables_dir).first()
        assert found
        for r in found:
            assert r.n == r.both_right + r.only_new_right + r.only_stored_right + r.both_wrong <= flagship.n_test
