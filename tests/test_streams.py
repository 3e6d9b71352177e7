import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailsift.operators import linear
from mailsift.operators.embedding import embed, with_tokens
from mailsift.plans import feed as feed_plans
from mailsift.sources import feed as feed_source
from mailsift.sources import tables
from mailsift.streaming import jobs
from mailsift.streaming.feed import read_latest


def _write_parts(src_dir, parts):
    """Feed files named in arrival order, with increasing modification times."""
    os.makedirs(src_dir, exist_ok=True)
    for i, part in enumerate(parts):
        path = os.path.join(src_dir, f"mail_lines_{i:02d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def feed_table(sf_mid):
    return pq.read_table(os.path.join(sf_mid, "mail_lines.parquet"))


def _split(table, n, seed=0):
    rng = np.random.default_rng(seed)
    groups = rng.integers(0, n, size=table.num_rows)
    parts = [table.filter(groups == g) for g in range(n)]
    # Redeliver a few lines in a later file.
    parts[-1] = __import__("pyarrow").concat_tables([parts[-1], parts[0].slice(0, 3)])
    return parts


def _batch_rows(spark, sf_mid, streams, dim):
    recs = feed_source.decode(tables.mail_lines(spark, sf_mid)).where(
        F.col("stream").isin(*streams))
    return embed(with_tokens(recs, "body"), tables.word_vectors(spark, sf_mid), dim)


def test_ingest_equals_decoded_table_under_any_cut(spark, sf_mid, feed_table, tmp_path):
    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 4))
    got = jobs.ingest(spark, src, str(tmp_path / "out"), max_files_per_trigger=1)
    want = feed_plans.decode_feed(spark, sf_mid)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    rejects = jobs.quarantine(spark, str(tmp_path / "out"))
    assert rejects.count() == feed_plans.quarantine_feed(spark, sf_mid).count()


@pytest.mark.parametrize("learner,dim", [(linear.PERCEPTRON, 32), (linear.PASSIVE_AGGRESSIVE, 32)])
def test_stream_learner_matches_single_pass(spark, sf_mid, feed_table, tmp_path, learner, dim):
    rows = _batch_rows(spark, sf_mid, ("train",), dim)
    snaps = linear.train_linear(rows, learner, dim, batch_col=F.lit(dt.date(1970, 1, 1)),
                                key_col=jobs.ORDER_KEY).collect()
    want = snaps[0]

    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 5, seed=1))
    got = jobs.train_linear_stream(spark, src, str(tmp_path / "cut"), sf_mid, learner, dim,
                                   max_files_per_trigger=1).first()
    assert got.n_rows == want.n_rows == got.steps
    assert np.allclose(got.weights, want.weights, atol=1e-9)
    assert abs(got.intercept - want.intercept) < 1e-9


def test_stream_learner_survives_restart(spark, sf_mid, feed_table, tmp_path):
    parts = _split(feed_table, 4, seed=2)
    whole = str(tmp_path / "whole")
    _write_parts(whole, parts)
    once = jobs.train_linear_stream(spark, whole, str(tmp_path / "a"), sf_mid,
                                    linear.PERCEPTRON, 32).first()
    src = str(tmp_path / "src")
    _write_parts(src, parts[:2])
    root = str(tmp_path / "b")
    jobs.train_linear_stream(spark, src, root, sf_mid, linear.PERCEPTRON, 32,
                             max_files_per_trigger=1)
    _write_parts(src, parts)  # the remaining files arrive after a stop
    again = jobs.train_linear_stream(spark, src, root, sf_mid, linear.PERCEPTRON, 32,
                                     max_files_per_trigger=1).first()
    assert again.n_rows == once.n_rows
    assert np.allclose(again.weights, once.weights, atol=1e-12)


def test_stream_kmeans_independent_of_cuts(spark, sf_mid, feed_table, tmp_path):
    parts = _split(feed_table, 4, seed=3)
    a_src, b_src = str(tmp_path / "a_src"), str(tmp_path / "b_src")
    _write_parts(a_src, parts)
    _write_parts(b_src, parts)
    whole = {r.cluster: r for r in
             jobs.train_kmeans_stream(spark, a_src, str(tmp_path / "a"), sf_mid).collect()}
    cut = {r.cluster: r for r in
           jobs.train_kmeans_stream(spark, b_src, str(tmp_path / "b"), sf_mid,
                                    max_files_per_trigger=1).collect()}
    for c in (0, 1):
        assert whole[c].n == cut[c].n
        assert abs(whole[c].center_x1 - cut[c].center_x1) < 1e-12
        assert abs(whole[c].center_x2 - cut[c].center_x2) < 1e-12
    assert abs(whole[0].total_score - cut[0].total_score) < 1e-9


def test_stream_evaluation_counts_each_record_once(spark, sf_mid, feed_table, tmp_path):
    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 3, seed=4))
    res = jobs.evaluate(spark, src, str(tmp_path / "out"), sf_mid, max_files_per_trigger=1)
    n_test = feed_plans.decode_feed(spark, sf_mid).where(F.col("stream") == "test").count()
    for r in res.collect():
        assert r.tn + r.fp + r.fn + r.tp == n_test


def test_stream_tfidf_perceptron_matches_single_pass(spark, sf_mid, feed_table, tmp_path):
    from mailsift.operators import terms
    from mailsift.operators.corpus import training_rows

    train = training_rows(tables.mails(spark, sf_mid))
    vocab = terms.term_vocabulary(train)
    size = vocab.count()
    idf = terms.inverse_document_frequency(vocab, train.count())
    recs = feed_source.decode(tables.mail_lines(spark, sf_mid)).where(F.col("stream") == "train")
    rows = terms.sparse_tfidf_rows(with_tokens(recs, "body"), vocab, idf,
                                   keep=["received_at", "label"], key=["line_id", "pos"])
    want = linear.train_linear(rows, linear.PERCEPTRON, size, sparse=True,
                               batch_col=F.lit(dt.date(1970, 1, 1)),
                               key_col=jobs.ORDER_KEY).first()
    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 3, seed=5))
    got = jobs.train_perceptron_tfidf_stream(spark, src, str(tmp_path / "out"), sf_mid,
                                             max_files_per_trigger=1).first()
    assert got.n_rows == want.n_rows
    assert len(got.weights) == size
    assert np.allclose(got.weights, want.weights, atol=1e-9)
    assert got.intercept == want.intercept


def test_stream_kmeans_matches_table_batches(spark, sf_mid, feed_table, tmp_path):
    from mailsift.operators import kmeans, pca
    from mailsift.operators.labels import utc_date
    from mailsift.plans.clustering import Projection

    loadings = Projection(spark, sf_mid).loadings
    pts = pca.project(_batch_rows(spark, sf_mid, ("train",), 128), loadings).withColumn(
        "batch_date", utc_date(F.col("received_at")))
    centres = kmeans.initial_centres(pts, key_col=["line_id", "pos"])
    snaps = kmeans.train(pts, centres, key_col=["line_id", "pos"])
    last = snaps.agg(F.max("batch_date")).first()[0]
    want = {r.cluster: r for r in snaps.where(F.col("batch_date") == last).collect()}
    total = kmeans.batch_scores(pts, snaps).agg(F.sum("batch_score")).first()[0]

    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 3, seed=6))
    got = {r.cluster: r for r in jobs.train_kmeans_stream(
        spark, src, str(tmp_path / "out"), sf_mid, max_files_per_trigger=1).collect()}
    for c in (0, 1):
        assert got[c].n == want[c].n
        assert abs(got[c].center_x1 - want[c].center_x1) < 1e-12
        assert abs(got[c].center_x2 - want[c].center_x2) < 1e-12
        assert abs(got[c].total_score - total) < 1e-9


def test_stream_cluster_points_match_table_projection(spark, sf_mid, feed_table, tmp_path):
    from mailsift.operators import kmeans, pca, snapshots
    from mailsift.plans.clustering import Projection

    loadings = Projection(spark, sf_mid).loadings
    latest = snapshots.latest_kmeans(tables.kmeans_models(spark, sf_mid)).first()
    pts = pca.project(_batch_rows(spark, sf_mid, ("test",), 128), loadings)
    cluster, _d = kmeans.nearest(F.col("x1"), F.col("x2"), latest.c0, latest.c1)
    want = {(r.line_id, r.pos): r for r in pts.select("line_id", "pos", "x1", "x2",
                                                      cluster.alias("y_pred")).collect()}
    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 2, seed=7))
    got = jobs.assign_clusters(spark, src, str(tmp_path / "out"), sf_mid,
                               max_files_per_trigger=1).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.line_id, r.pos)]
        assert r.y_pred == w.y_pred
        assert abs(r.x1 - w.x1) < 1e-12 and abs(r.x2 - w.x2) < 1e-12


def test_replayed_epoch_supersedes_without_deleting(spark, tmp_path):
    from mailsift.streaming.feed import FeedStream

    fs = FeedStream(spark, str(tmp_path / "src"), str(tmp_path / "root"))
    fs.attempt = "a0001"
    fs.write_epoch(spark.createDataFrame([(1, "first")], "k int, v string"), "t", 0)
    fs.write_epoch(spark.createDataFrame([(2, "other")], "k int, v string"), "t", 1)
    fs.attempt = "a0002"  # the same micro-batch delivered again
    fs.write_epoch(spark.createDataFrame([(1, "again")], "k int, v string"), "t", 0)
    got = sorted((r.epoch, r.k, r.v) for r in fs.read("t").collect())
    assert got == [(0, 1, "again"), (1, 2, "other")]
    assert os.path.isdir(str(tmp_path / "root" / "t" / "epoch=0" / "attempt=a0001"))


def test_rows_of_one_micro_batch_stay_spread_when_read(spark, tmp_path):
    spark.range(10).withColumns({"epoch": F.lit(0), "attempt": F.lit("a1")}).write.partitionBy("epoch", "attempt").parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = read_latest(spark, f"{tmp_path}/rows")
        assert "SortMergeJoin" not in stored._jdf.queryExecution().executedPlan().toString()
        assert stored.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_table_stored_as_a_folder_is_read(spark, sf_mid, feed_table, tmp_path):
    folder = tmp_path / "tables"
    _write_parts(str(folder / "mail_lines.parquet"), _split(feed_table, 3))
    got = jobs.ingest(spark, str(folder), str(tmp_path / "root"))
    assert got.count() == feed_plans.decode_feed(spark, sf_mid).count()


def test_equal_counts_of_two_micro_batches_both_count(spark, sf_mid, tmp_path):
    line = '[["s","meeting tomorrow","ham"]]'  # made up
    schema = tables.MAIL_LINES
    when = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = [spark.createDataFrame([(i, "test", when, when, line)], schema).toArrow() for i in range(3)]
    _write_parts(str(tmp_path / "in"), rows)
    out = jobs.evaluate(spark, str(tmp_path / "in"), str(tmp_path / "root"), sf_mid, max_files_per_trigger=1).collect()
    assert out and all(r.tn + r.fp + r.fn + r.tp == 3 for r in out)


def test_stopped_job_resumes_by_name(spark, sf_mid, feed_table, tmp_path):
    from mailsift.plans import streams

    parts, src, root = _split(feed_table, 3, seed=8), str(tmp_path / "src"), str(tmp_path / "root")
    _write_parts(src, parts[:1])
    first = streams.stream_ingest_feed(spark, src, root=root).count()
    _write_parts(src, parts)  # more files arrive after the stop
    whole = streams.stream_ingest_feed(spark, src, root=root, max_files_per_trigger=1)
    assert first < whole.count() == feed_plans.decode_feed(spark, sf_mid).count()


def test_copies_that_come_days_later_are_dropped_without_streaming_state(spark, feed_table, tmp_path):
    from mailsift.streaming.feed import FeedStream

    src, root = str(tmp_path / "src"), str(tmp_path / "root")
    parts = _split(feed_table, 3, seed=9)
    _write_parts(src, [*parts, parts[0]])  # all lines of the first file once more
    once = jobs.ingest(spark, src, root, max_files_per_trigger=1)
    assert once.count() == once.select("line_id", "pos").distinct().count()
    seen = FeedStream(spark, src, root).read("seen_lines")
    assert seen.count() == len(set(feed_table["line_id"].to_pylist()))
    assert "state" not in os.listdir(os.path.join(root, "checkpoint", "ingest"))


def test_running_stream_takes_in_later_files_until_it_is_stopped(spark, sf_mid, feed_table, tmp_path):
    parts, src, asked = _split(feed_table, 3, seed=10), str(tmp_path / "src"), []
    _write_parts(src, parts[:1])

    def until():
        asked.append(1)
        if len(asked) < 3:
            _write_parts(src, parts[:len(asked) + 1])  # a file arrives while the job runs
        return len(asked) == 4

    feed = spark.readStream.schema(tables.MAIL_LINES).parquet(f"{src}/*.parquet")
    got = jobs.ingest(spark, feed, str(tmp_path / "root"), every="1 second", until=until)
    want = feed_plans.decode_feed(spark, sf_mid)
    assert got.count() == want.count() and got.select(*want.columns).exceptAll(want).count() == 0


def test_whole_feed_is_trained_and_scored_from_saved_models(spark, sf_mid, feed_table, tmp_path):
    from mailsift.models import ModelStore

    records = feed_plans.decode_feed(spark, sf_mid)
    n_train, n_test = (records.where(F.col("stream") == s).count() for s in ("train", "test"))
    src, root = str(tmp_path / "src"), str(tmp_path / "root")
    _write_parts(src, _split(feed_table, 2, seed=11))
    for _ in range(2):  # started again, it goes on from what it saved
        rows = jobs.train_and_score(spark, src, root, max_files_per_trigger=1).collect()
        assert {r.learner for r in rows} == set(linear.LEARNERS)
        assert {(r.n_train, r.n_test) for r in rows} == {(n_train, n_test)}
        assert all(r.tn + r.fp + r.fn + r.tp == n_test for r in rows)
    # A new session scores mails with what the job saved, and reports on the stored scores.
    from mailsift.plans import training
    saved = ModelStore(spark.newSession(), f"{root}/models").load("spam_filter")
    assert training.evaluate_saved_models(spark.newSession(), sf_mid, saved.folder).count() == 3


def test_feed_without_test_records_gives_a_row_per_learner(spark, feed_table, tmp_path):
    import pyarrow.compute as pc

    src = str(tmp_path / "src")
    _write_parts(src, [feed_table.filter(pc.equal(feed_table["stream"], "train"))])
    rows = jobs.train_and_score(spark, src, str(tmp_path / "root")).collect()
    assert len(rows) == 3 and all((r.n_test, r.tp, r.f1) == (0, 0, 0.0) and r.n_train > 0 for r in rows)


def test_cluster_counts_equal_the_assigned_points(spark, sf_mid, feed_table, tmp_path):
    src = str(tmp_path / "src")
    _write_parts(src, _split(feed_table, 3, seed=12))
    mix = jobs.cluster_label_mix(spark, src, str(tmp_path / "a"), sf_mid, max_files_per_trigger=1).collect()
    points = jobs.assign_clusters(spark, src, str(tmp_path / "b"), sf_mid).toPandas()
    assert {(r.cluster, r.n, r.spam, r.ham) for r in mix} == {
        (c, len(p), (p.y_true == 1).sum(), (p.y_true == 0).sum()) for c, p in points.groupby("y_pred")}


def test_late_record_can_change_the_seeding_day(spark, sf_mid, tmp_path):
    known = tables.word_vectors(spark, sf_mid).where("dim = 128 AND word RLIKE '^[a-z]{4,}$'").orderBy("word")
    schema, texts = tables.MAIL_LINES, [r.word for r in known.limit(4).collect()]
    line = lambda i, day: (i, "train", dt.datetime(2026, 4, day), dt.datetime(2026, 4, day), f'[["s","{texts[i % 4]}","ham"]]')
    # Made-up lines: at first only the third has two points; then the first day gets its second one.
    parts = [[line(0, 1), line(1, 3), line(2, 3)], [line(3, 4)], [line(5, 1)]]
    arrow = [spark.createDataFrame(p, schema).toArrow() for p in parts]
    _write_parts(str(tmp_path / "src"), arrow)
    cut = jobs.train_kmeans_stream(spark, str(tmp_path / "src"), str(tmp_path / "a"), sf_mid, max_files_per_trigger=1)
    whole = jobs.train_kmeans_stream(spark, str(tmp_path / "src"), str(tmp_path / "b"), sf_mid)
    key = lambda df: sorted((r.cluster, r.n, round(r.center_x1, 9), round(r.center_x2, 9)) for r in df.collect())
    assert key(cut) == key(whole) and sum(k[1] for k in key(whole)) == 5
