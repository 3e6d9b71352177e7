import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import kmeans
from mailsift.plans import clustering
from mailsift.plans.corpus_sql import TOKENS_CTE, embedded_cte
from tests.compare import duck


@pytest.fixture(scope="module")
def features_128(sf_mid):
    sql = (f"WITH {TOKENS_CTE}, {embedded_cte(128)} SELECT mail_id, split, label, batch_date, "
           "features FROM embedded ORDER BY mail_id")
    _cols, rows = duck(sf_mid, sql)
    return rows


def _numpy_pca(rows):
    X = np.array([r[4] for r in rows if r[1] == "train"])
    vals, vecs = np.linalg.eigh(np.cov(X.T, ddof=1))
    order = np.argsort(vals)[::-1][:2]
    L = vecs[:, order].T
    for r in range(2):
        if L[r, np.argmax(np.abs(L[r]))] < 0:
            L[r] = -L[r]
    return L, vals[order]


def test_pca_matches_numpy(spark, sf_mid, features_128):
    L, v = _numpy_pca(features_128)
    got = {r.component: r for r in clustering.pca_fit(spark, sf_mid).collect()}
    for c in range(2):
        assert np.allclose(got[c].loading, L[c], atol=1e-8)
        assert abs(got[c].variance - v[c]) < 1e-10


def test_projection_and_kmeans_match_numpy(spark, sf_mid, features_128):
    L, _ = _numpy_pca(features_128)
    pts = {r[0]: (r[1], r[2], r[3], np.array(r[4]) @ L[0], np.array(r[4]) @ L[1])
           for r in features_128}
    got = {r.mail_id: r for r in clustering.pca_project(spark, sf_mid).collect()}
    assert set(got) == set(pts)
    for k, p in pts.items():
        assert abs(got[k].x1 - p[3]) < 1e-9 and abs(got[k].x2 - p[4]) < 1e-9

    train = sorted((p[2], k, p[3], p[4]) for k, p in pts.items() if p[0] == "train")
    batches = {}
    for b, k, x1, x2 in train:
        batches.setdefault(b, []).append((k, x1, x2))
    days = sorted(batches)
    first = np.array([[x1, x2] for _k, x1, x2 in batches[days[0]]])
    c = np.zeros((2, 2))
    c[0] = first[0]
    d = ((first - c[0]) ** 2).sum(axis=1)
    c[1] = first[int(np.argmax(d))]
    n = np.zeros(2)
    want = {}
    for day in days:
        P = np.array([[x1, x2] for _k, x1, x2 in batches[day]])
        dist = ((P[:, None, :] - c[None]) ** 2).sum(axis=2)
        a = (dist[:, 1] < dist[:, 0]).astype(int)
        for j in range(2):
            k = (a == j).sum()
            if k:
                c[j] = (n[j] * c[j] + P[a == j].sum(axis=0)) / (n[j] + k)
                n[j] += k
        score = -((P[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum()
        want[day] = (c.copy(), n.copy(), score)
    rows = clustering.kmeans_train(spark, sf_mid).collect()
    assert len(rows) == 2 * len(days)
    for r in rows:
        cc, nn, sc = want[r.batch_date]
        assert np.allclose([r.center_x1, r.center_x2], cc[r.cluster], atol=1e-12)
        assert r.n == nn[r.cluster]
        assert abs(r.batch_score - sc) < 1e-12


def test_worked_kmeans_example(spark):
    day0, day1 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    pts = spark.createDataFrame(
        [(day0, 1, 1.0, 0.0), (day0, 2, 3.0, 0.0), (day0, 3, 9.0, 0.0),
         (day1, 4, 5.0, 0.0), (day1, 5, 11.0, 0.0)],
        "batch_date date, mail_id long, x1 double, x2 double",
    )
    snaps = kmeans.train(pts, np.array([[0.0, 0.0], [10.0, 0.0]]))
    scores = {r.batch_date: r.batch_score for r in kmeans.batch_scores(pts, snaps).collect()}
    got = {(r.batch_date, r.cluster): (r.center_x1, r.n) for r in snaps.collect()}
    assert got[(day0, 0)] == (2.0, 2) and got[(day0, 1)] == (9.0, 1)
    assert got[(day1, 0)] == (3.0, 3) and got[(day1, 1)] == (10.0, 2)
    assert scores == {day0: -2.0, day1: -5.0}


def test_seeding_needs_two_distinct_points(spark):
    pts = spark.createDataFrame([(dt.date(2026, 3, 1), 1, 1.0, 1.0), (dt.date(2026, 3, 1), 2, 1.0, 1.0)],
                                "batch_date date, mail_id long, x1 double, x2 double")
    with pytest.raises(ValueError):
        kmeans.initial_centres(pts)


def test_assignment_uses_newest_complete_snapshot(spark, sf_mid):
    rows = clustering.assign_clusters(spark, sf_mid)
    assert rows.select("mail_id").distinct().count() == rows.count()
    mix = clustering.cluster_label_mix(spark, sf_mid).collect()
    assert sum(r.n for r in mix) == rows.count()
    pts = clustering.cluster_points(spark, sf_mid)
    from mailsift.plans import corpus

    n_test = corpus.label_index_fixed(spark, sf_mid).where(F.col("split") == "test").count()
    assert pts.count() == n_test
    test_mix = [r for r in mix if r.split == "test"]
    assert sum(r.n for r in test_mix) == n_test
    # The points of the plot table carry the assignment of the full table.
    got = {r.mail_id: r.y_pred for r in pts.collect()}
    full = {r.mail_id: r.cluster for r in rows.collect()}
    assert all(full[k] == v for k, v in got.items())


def test_snapshot_scores_match_numpy(spark, sf_mid, features_128):
    from mailsift.operators import snapshots
    from mailsift.sources import tables

    L, _ = _numpy_pca(features_128)
    P = np.array([[np.array(r[4]) @ L[0], np.array(r[4]) @ L[1]] for r in features_128
                  if r[1] == "test"])
    snaps = snapshots.complete_kmeans(tables.kmeans_models(spark, sf_mid)).collect()
    got = {r.model_id: r for r in clustering.kmeans_snapshot_scores(spark, sf_mid).collect()}
    assert set(got) == {s.model_id for s in snaps}
    for s in snaps:
        C = np.array([s.c0, s.c1])
        d = ((P[:, None, :] - C[None]) ** 2).sum(axis=2)
        a = (d[:, 1] < d[:, 0]).astype(int)
        r = got[s.model_id]
        assert (r.n0, r.n1) == (int((a == 0).sum()), int((a == 1).sum()))
        assert abs(r.score + d.min(axis=1).sum()) < 1e-9


def test_cluster_mails_summarises_its_test_points(spark, sf_mid):
    rows = {r.cluster: r for r in clustering.cluster_mails(spark, sf_mid).collect()}
    final = clustering.kmeans_train(spark, sf_mid)
    last = final.agg(F.max("batch_date")).first()[0]
    for r in final.where(F.col("batch_date") == last).collect():
        assert rows[r.cluster].n_train == r.n
        assert rows[r.cluster].center_x1 == r.center_x1
    n_test = clustering.pca_project(spark, sf_mid).count() - final.where(
        F.col("batch_date") == last).agg(F.sum("n")).first()[0]
    assert rows[0].n_test + rows[1].n_test == n_test


def test_large_batches_aggregate_in_parallel(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows, key = [], 0
    for day, size in enumerate([40, 3, 2, 55, 6]):
        for _ in range(size):
            key += 1
            rows.append((dt.date(2026, 3, 1) + dt.timedelta(days=day), key,
                         float(rng.normal()), float(rng.normal())))
    pts = spark.createDataFrame(rows, "batch_date date, mail_id long, x1 double, x2 double")
    start = np.array([[-1.0, 0.0], [1.0, 0.0]])
    whole = {(r.batch_date, r.cluster): r for r in kmeans.train(pts, start).collect()}
    monkeypatch.setattr(kmeans, "CHUNK_ROWS", 10)
    split = {(r.batch_date, r.cluster): r for r in kmeans.train(pts, start).collect()}
    assert whole.keys() == split.keys()
    for k, r in whole.items():
        assert r.n == split[k].n
        assert abs(r.center_x1 - split[k].center_x1) < 1e-12
        assert abs(r.center_x2 - split[k].center_x2) < 1e-12
