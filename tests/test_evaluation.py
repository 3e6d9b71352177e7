import os

import pytest

from mailsift.operators import metrics
from mailsift.plans import evaluation, evaluation_sql
from tests.compare import assert_matches_sql

CASES = [
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX, ["model_id"]),
    (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS, ["model_id"]),
    (evaluation.confusion_report, evaluation_sql.CONFUSION_REPORT, ["model_id", "cell"]),
    (evaluation.compare_models, evaluation_sql.COMPARE_MODELS, ["learner", "dim"]),
    (evaluation.choose_spam_threshold, evaluation_sql.CHOOSE_SPAM_THRESHOLD, ["model_id"]),
    (evaluation.metrics_by_day, evaluation_sql.METRICS_BY_DAY, ["model_id", "day"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_evaluation_job_matches_sql(spark, data_root, job, sql, key, scale):
    tables_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, key)


GOLDEN = [
    # (tn, fp, fn, tp) -> accuracy, precision, recall, f1 of three published runs.
    ((655, 916, 144, 1285), (0.6466666666666666, 0.5838255338482508, 0.8992302309307207,
                             0.7079889807162534)),
    ((655, 916, 130, 1299), (0.6513333333333333, 0.5864559819413092, 0.9090272918124562,
                             0.712952799121844)),
    ((297, 1274, 117, 1312), (0.5363333333333333, 0.5073472544470224, 0.9181245626312107,
                              0.653549190535492)),
]


def _expand(spark, run, counts):
    tn, fp, fn, tp = counts
    rows = ([(run, 0.0, 0.0)] * tn + [(run, 0.0, 1.0)] * fp + [(run, 1.0, 0.0)] * fn
            + [(run, 1.0, 1.0)] * tp)
    return rows


def test_golden_matrices(spark):
    rows = []
    for i, (counts, _) in enumerate(GOLDEN):
        rows += _expand(spark, i, counts)
    df = spark.createDataFrame(rows, "model_id long, label double, prediction double")
    got = {r.model_id: r for r in
           metrics.with_ratios(metrics.confusion_counts(df, ["model_id"])).collect()}
    for i, (counts, ratios) in enumerate(GOLDEN):
        r = got[i]
        assert (r.tn, r.fp, r.fn, r.tp) == counts
        for a, b in zip((r.accuracy, r.precision, r.recall, r.f1), ratios):
            assert abs(a - b) < 1e-15


def test_report_text(spark):
    df = spark.createDataFrame(_expand(spark, 0, GOLDEN[0][0]),
                               "model_id long, label double, prediction double")
    rep = {r.cell: r.text for r in
           metrics.confusion_report(metrics.confusion_counts(df, ["model_id"]), ["model_id"])
           .collect()}
    assert rep["True Neg"] == "True Neg\n655\n21.83%"
    assert rep["False Pos"].endswith("30.53%")
    assert rep["False Neg"].endswith("4.80%")
    assert rep["True Pos"].endswith("42.83%")


def test_empty_group_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0.0, 0.0)], "model_id long, label double, prediction double")
    r = metrics.with_ratios(metrics.confusion_counts(df, ["model_id"])).first()
    assert (r.precision, r.recall, r.f1, r.accuracy) == (0.0, 0.0, 0.0, 1.0)


def test_threshold_and_ranking_by_hand(spark):
    rows = [(1, 1, 1.0, 0.9), (2, 1, 1.0, 0.4), (3, 1, 0.0, 0.5), (4, 1, 0.0, 0.1), (4, 1, 0.0, 0.1),
            (5, 1, 1.0, None), (6, 1, 0.0, float("nan")), (7, 1, 0.5, 3.0), (1, 2, 0.0, 0.2), (2, 2, 0.0, -1.0),
            (1, 3, 1.0, 0.5), (2, 3, 0.0, 0.5)]
    scored = spark.createDataFrame(rows, "mail_id long, model_id long, label double, margin double")
    found = {r.model_id: tuple(r)[1:] for r in metrics.rank_quality(scored).collect()}
    assert found[1] == pytest.approx((2, 2, 0.75, 0.4, 2 / 3, 1, 0.8))
    assert found[2] == (0, 2, None, 0.2, 0, 0, 0)
    assert found[3] == pytest.approx((1, 1, 0.5, 0.5, 0.5, 1, 2 / 3))
