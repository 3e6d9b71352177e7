import pytest

from mailsift.operators import terms
from mailsift.plans import tfidf, tfidf_sql
from tests.compare import assert_matches_sql

CASES = [
    (tfidf.term_vocabulary, tfidf_sql.TERM_VOCABULARY, ["term"]),
    (tfidf.term_counts, tfidf_sql.TERM_COUNTS, ["mail_id", "term_index"]),
    (tfidf.inverse_document_frequency, tfidf_sql.INVERSE_DOCUMENT_FREQUENCY, ["term_index"]),
    (tfidf.tfidf, tfidf_sql.TFIDF, ["mail_id", "term_index"]),
    (tfidf.assemble_tfidf_features, tfidf_sql.ASSEMBLE_TFIDF_FEATURES, ["mail_id", "index"]),
    (tfidf.train_perceptron_tfidf, tfidf_sql.TRAIN_PERCEPTRON_TFIDF, ["batch_date"]),
    (tfidf.compare_encodings, tfidf_sql.COMPARE_ENCODINGS, ["encoding"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_tfidf_job_matches_sql(spark, sf_mid, job, sql, key):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql, key)


def test_vocabulary_and_idf_example(spark):
    docs = spark.createDataFrame(
        [(1, ["win", "cash", "win"]), (2, ["cash", "memo"]), (3, ["cash"])],
        "mail_id long, stop_tokens array<string>",
    )
    vocab = {r.term: (r.term_index, r.n, r.df) for r in terms.term_vocabulary(docs).collect()}
    assert vocab == {"cash": (0, 3, 3), "win": (1, 2, 1), "memo": (2, 1, 1)}
    idf = {r.term: r.idf for r in
           terms.inverse_document_frequency(terms.term_vocabulary(docs), 3).collect()}
    assert idf["cash"] == 0.0
    assert abs(idf["win"] - 0.6931471805599453) < 1e-15
    assert abs(idf["memo"] - 0.6931471805599453) < 1e-15


def test_vocabulary_cap_keeps_most_frequent(spark):
    docs = spark.createDataFrame(
        [(1, ["b", "a", "c", "c", "b", "c"])], "mail_id long, stop_tokens array<string>"
    )
    got = [(r.term, r.term_index) for r in
           terms.term_vocabulary(docs, cap=2).orderBy("term_index").collect()]
    assert got == [("c", 0), ("b", 1)]


def test_vectors_are_counted_without_moving_tokens(spark):
    docs = spark.createDataFrame(
        [(1, "train", ["win", "", "cash", "new", "win"]), (2, "test", ["new"]), (3, "test", []), (4, None, None)],
        "mail_id long, split string, stop_tokens array<string>",
    )
    vocab = spark.createDataFrame([("cash", 0), ("win", 1), ("", 2)], "term string, term_index int")
    idf = spark.createDataFrame([(0, 0.5), (1, 1.5), (2, 0.0)], "term_index int, idf double")
    rows = terms.sparse_tfidf_rows(docs, vocab, idf, ["split"])
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    got = sorted(map(tuple, rows.collect()))
    assert got == [(1, "train", [0, 1, 2], [0.5, 3.0, 0.0]), (2, "test", [], []), (3, "test", [], []), (4, None, [], [])]
    joined = terms.sparse_rows_by_join(docs, vocab.join(idf, "term_index"), ["split"], ["mail_id"])
    assert sorted(map(tuple, joined.collect())) == got


def test_tokens_are_stored_without_sorting_them(spark, sf_small, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from mailsift.plans import corpus

    setting, during, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: during.append(int(spark.conf.get(setting))) or write(*args))
    stored = corpus.stored_tokens(spark, sf_small)
    # Room for the files of both splits; without it, each task sorts its rows by split.
    assert during[0] >= 2 and spark.conf.get(setting) == before
    assert stored.count() == corpus.token_table(spark, sf_small).count()


def test_encoding_comparison_agrees_with_training_jobs(spark, sf_mid):
    from mailsift.plans import training

    rows = {r.encoding: r for r in tfidf.compare_encodings(spark, sf_mid).collect()}
    flagship = training.classify_mails(spark, sf_mid).first()
    wv = rows["word_vectors"]
    assert (wv.tn, wv.fp, wv.fn, wv.tp) == (flagship.tn, flagship.fp, flagship.fn, flagship.tp)
    tf = rows["tfidf"]
    assert tf.n_test == wv.n_test == tf.tn + tf.fp + tf.fn + tf.tp


def test_encoding_comparison_tokenises_the_mails_once(spark, sf_small, monkeypatch):
    from mailsift.operators import corpus

    calls, tokenise = [], corpus.with_tokens
    monkeypatch.setattr(corpus, "with_tokens", lambda *args: calls.append(args) or tokenise(*args))
    assert tfidf.compare_encodings(spark, sf_small).count() == 2
    assert len(calls) == 1


def test_scores_with_a_full_vocabulary(spark):
    from mailsift.operators import linear

    rows = spark.createDataFrame([([0, 262143], [2.0, 3.0]), ([], [])], "indices array<int>, values array<double>")
    margin = linear.sparse_margin(spark, [1.0] * terms.VOCAB_CAP, 0.5)
    assert [r.m for r in rows.select(margin.alias("m")).collect()] == [5.5, 0.5]
