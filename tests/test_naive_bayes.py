import datetime as dt
import math
import os

import pytest

from mailsift.operators import naive_bayes
from mailsift.plans import naive_bayes as jobs
from mailsift.plans import naive_bayes_sql
from mailsift.sources.tables import MAILS
from tests.compare import assert_matches_sql

CASES = [
    (jobs.classify_naive_bayes, naive_bayes_sql.CLASSIFY_NAIVE_BAYES, ["n_train"]),
    (jobs.classify_unlabelled_mails, naive_bayes_sql.CLASSIFY_UNLABELLED_MAILS, ["mail_id"]),
    (jobs.explain_decisions, naive_bayes_sql.EXPLAIN_DECISIONS, ["mail_id", "place"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, key, scale):
    tables_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, key)


def write_mails(spark, folder, rows):
    """Mails from (id, body, class, split)."""
    day = dt.datetime(2026, 3, 1)
    data = [(i, None, body, kind, split, day, day) for i, body, kind, split in rows]
    spark.createDataFrame(data, MAILS).write.parquet(f"{folder}/mails.parquet")
    return str(folder)


def test_chances_and_odds_by_hand(spark):
    train = spark.createDataFrame([(1.0, ["win", "cash", "win"]), (0.0, ["memo", "cash"])], "label double, stop_tokens array<string>")
    model = naive_bayes.fit(train)
    weights = {r.term: r.weight for r in model.weights().collect()}
    assert weights["win"] == pytest.approx(math.log((1 / 2) / (1 / 5)))
    mails = spark.createDataFrame([(1, ["win", "new"]), (2, []), (3, ["memo"])], "mail_id long, stop_tokens array<string>")
    found = {r.mail_id: (r.log_odds, r.prediction) for r in naive_bayes.predict(mails, model, ["mail_id"]).collect()}
    assert found[1] == (pytest.approx(math.log(2.5)), 1.0)
    assert found[2] == (0.0, 0.0) and found[3][1] == 0.0


def test_a_later_session_uses_the_saved_filter(spark, tmp_path):
    # Invented mails.
    rows = [(1, "win cash win", "spam", "train"), (2, "memo cash", "ham", "train"), (3, "win win", "spam", "test"), (4, "win memo", None, "test")]
    tables_dir = write_mails(spark, tmp_path / "first", rows)
    store = str(tmp_path / "models")
    row = jobs.classify_naive_bayes(spark, tables_dir, store).first()
    assert (row.n_train, row.n_terms, row.n_test, row.tp, row.f1) == (2, 3, 1, 1, 1.0)
    explained = jobs.explain_decisions(spark, tables_dir, store).collect()
    assert [(r.mail_id, r.place, r.term, r.n, r.weight) for r in explained] == [(3, 1, "win", 2, 1.832581464)]
    # Only the saved filter can know these words: the new tables have no training mails.
    later = write_mails(spark, tmp_path / "later", [(9, "win", "unknown", "test"), (8, "memo", "", "train"), (7, None, None, "test")])
    found = jobs.classify_unlabelled_mails(spark.newSession(), later, store).collect()
    assert {r.mail_id: r.prediction for r in found} == {9: 1.0, 8: 0.0}


def test_training_without_a_label_fails_clearly(spark, tmp_path):
    tables_dir = write_mails(spark, tmp_path, [(1, "memo", "ham", "train")])
    with pytest.raises(ValueError, match="label 1.0"):
        jobs.classify_naive_bayes(spark, tables_dir)


def test_one_of_two_copies_with_different_labels_is_suspect(spark, tmp_path):
    # Invented mails; 100 and 101 say the same under different labels.
    rows = [(i, "win cash" if i % 2 else "memo plan", "spam" if i % 2 else "ham", "train") for i in range(40)]
    rows = [(i, f"{body} w{i}", kind, split) for i, body, kind, split in rows]
    rows += [(100, "win cash now", "spam", "train"), (101, "win cash now", "ham", "train"), (102, "memo", "spam", "test")]
    suspects = jobs.find_mislabelled_mails(spark, write_mails(spark, tmp_path, rows)).collect()
    assert [(r.mail_id, r.label) for r in suspects] == [(101, 0.0)] and suspects[0].log_odds > 0
