"""Streaming jobs over the message feed.

Each job is a function ``(spark, source_dir, root, tables_dir, ...)``: it processes all feed
files available in ``source_dir`` (resuming from ``root``'s checkpoint), writes its tables
below ``root``, and returns its result table.  Frozen models (word vectors, TF-IDF
vocabulary, PCA components, stored snapshots) come from the tables in ``tables_dir`` and
are prepared once, before the stream starts.

Sequential learners must not depend on how arrivals are cut into micro-batches.  Each
micro-batch stores a snapshot of the model together with the highest record key it has
folded, ``(received_at, line_id, pos)``.  Records normally arrive in key order and are just
folded on top of the previous snapshot; a record older than what was already folded makes
the job fold again from the newest snapshot that precedes it, over the landed records.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.functions.vectors import dot
from mailsift.models import ModelStore
from mailsift.operators import kmeans, linear, pca, snapshots, terms, word2vec
from mailsift.operators.embedding import FrozenEmbedding, with_tokens
from mailsift.operators.labels import utc_date
from mailsift.operators.linear import LinearState
from mailsift.session import new_run_dir
from mailsift.store import materialize
from mailsift.sources import tables
from mailsift.streaming.feed import FeedStream, landed, read_latest

RECORD_KEY = ["line_id", "pos"]
ORDER_KEY = ["received_at", "line_id", "pos"]
_ONE_BATCH = dt.date(1970, 1, 1)  # all stream records form a single training batch


def _tokens(records: DataFrame) -> DataFrame:
    return with_tokens(records, "body")


def _after(hw_received_at, hw_line_id, hw_pos):
    """Rows whose (received_at, line_id, pos) key sorts after the given key (null: all)."""
    if hw_received_at is None:
        return F.lit(True)
    ra, li, po = F.col("received_at"), F.col("line_id"), F.col("pos")
    a, b, c = F.lit(hw_received_at), F.lit(hw_line_id), F.lit(hw_pos)
    return (ra > a) | ((ra == a) & ((li > b) | ((li == b) & (po > c))))


def _key_tuple(row):
    return (row.received_at, row.line_id, row.pos)


# ---------------------------------------------------------------------------------------------
# Landing, features and scoring (per-record work, independent of micro-batch boundaries).
# ---------------------------------------------------------------------------------------------

def ingest(spark: SparkSession, source_dir: str, root: str, **opts) -> DataFrame:
    """Land decoded records exactly once; rejects go to the quarantine table."""
    fs = FeedStream(spark, source_dir, root, **opts)
    fs.run(fs.land, "ingest")
    return fs.table("records", fs.empty_records)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    rejects = landed(spark, f"{root.rstrip('/')}/quarantine")
    if rejects is None:
        raise ValueError(f"no stream has written rejects under {root}")
    return rejects


def featurize(spark: SparkSession, source_dir: str, root: str, tables_dir: str, dim: int = 32,
              **opts) -> DataFrame:
    """Label and frozen width-``dim`` vector of every accepted record."""
    fs = FeedStream(spark, source_dir, root, **opts)
    emb = FrozenEmbedding(tables.word_vectors(spark, tables_dir), dim)

    def feats_of(recs: DataFrame) -> DataFrame:
        return emb.apply(_tokens(recs), key=RECORD_KEY).select(
            "line_id", "pos", "stream", "label", "features"
        )

    def handle(batch: DataFrame, epoch: int) -> None:
        fs.write_epoch(feats_of(fs.land(batch, epoch)), "features", epoch)

    fs.run(handle, "featurize")
    return fs.table("features", lambda: feats_of(fs.empty_records()))


def _chosen_linear(spark: SparkSession, tables_dir: str):
    """The newest complete stored snapshot per learner and width, loaded once."""
    return snapshots.latest_linear(tables.linear_models(spark, tables_dir)).select(
        "model_id", "learner", "dim", "weights", "intercept"
    ).collect()


def _predictions(tokens: DataFrame, chosen, embedders: dict) -> DataFrame:
    """One row per record and chosen snapshot (literal weights, unnested; no join)."""
    parts = []
    for d, emb in embedders.items():
        feats = emb.apply(tokens, key=RECORD_KEY)
        parts.append(linear.score_snapshots(feats, [s for s in chosen if s.dim == d],
                                            ["line_id", "pos", "label"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0)) \
        .select("line_id", "pos", "model_id", "label", "margin", "prediction")


def score(spark: SparkSession, source_dir: str, root: str, tables_dir: str, **opts) -> DataFrame:
    """Append a prediction of every test record under each chosen stored snapshot."""
    opts.setdefault("streams", ("test",))
    fs = FeedStream(spark, source_dir, root, **opts)
    chosen = _chosen_linear(spark, tables_dir)
    embedders = {d: FrozenEmbedding(tables.word_vectors(spark, tables_dir), d)
                 for d in sorted({s.dim for s in chosen})}

    def handle(batch: DataFrame, epoch: int) -> None:
        preds = _predictions(_tokens(fs.land(batch, epoch)), chosen, embedders)
        fs.write_epoch(preds, "predictions", epoch)

    fs.run(handle, "score")
    return fs.table("predictions",
                    lambda: _predictions(_tokens(fs.empty_records()), chosen, embedders))


def evaluate(spark: SparkSession, source_dir: str, root: str, tables_dir: str,
             **opts) -> DataFrame:
    """Confusion counts per chosen snapshot, written per micro-batch; the overall figures
    are built from the summed counts."""
    opts.setdefault("streams", ("test",))
    fs = FeedStream(spark, source_dir, root, **opts)
    chosen = _chosen_linear(spark, tables_dir)
    embedders = {d: FrozenEmbedding(tables.word_vectors(spark, tables_dir), d)
                 for d in sorted({s.dim for s in chosen})}

    def handle(batch: DataFrame, epoch: int) -> None:
        preds = _predictions(_tokens(fs.land(batch, epoch)), chosen, embedders)
        fs.write_epoch(preds.groupBy("model_id").agg(*confusion_aggs()), "results", epoch)

    fs.run(handle, "evaluate")
    meta = spark.createDataFrame([(s.model_id, s.learner, s.dim) for s in chosen],
                                 "model_id long, learner string, dim int")
    per_epoch = fs.table("results", lambda: _predictions(
        _tokens(fs.empty_records()), chosen, embedders).groupBy("model_id").agg(*confusion_aggs()),
        distinct=False)
    counts = per_epoch.groupBy("model_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")]
    )
    full = meta.join(counts, "model_id", "left").na.fill(0, ["tn", "fp", "fn", "tp"])
    return full.select("model_id", "learner", "dim", "tn", "fp", "fn", "tp", *ratio_columns())


def _cluster_points(spark: SparkSession, tables_dir: str):
    """A function that projects records with the frozen components and assigns each to the nearest
    centre of the newest stored k-means snapshot."""
    from mailsift.plans.clustering import Projection

    loadings = Projection(spark, tables_dir).loadings
    latest = snapshots.latest_kmeans(tables.kmeans_models(spark, tables_dir)).collect()
    if not latest:
        raise ValueError("no complete k-means snapshot")
    c0, c1 = latest[0].c0, latest[0].c1
    emb = FrozenEmbedding(tables.word_vectors(spark, tables_dir), 128)

    def points_of(recs: DataFrame) -> DataFrame:
        pts = pca.project(emb.apply(_tokens(recs), key=RECORD_KEY), loadings)
        cluster, _dist = kmeans.nearest(F.col("x1"), F.col("x2"), c0, c1)
        return pts.select("line_id", "pos", "x1", "x2", F.col("label").alias("y_true"),
                          cluster.alias("y_pred"))

    return points_of


def assign_clusters(spark: SparkSession, source_dir: str, root: str, tables_dir: str,
                    **opts) -> DataFrame:
    """Assign each test record to a stored k-means cluster and store the plot table."""
    opts.setdefault("streams", ("test",))
    fs = FeedStream(spark, source_dir, root, **opts)
    points_of = _cluster_points(spark, tables_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        fs.write_epoch(points_of(fs.land(batch, epoch)), "points", epoch)

    fs.run(handle, "assign_clusters")
    return fs.table("points", lambda: points_of(fs.empty_records()))


def cluster_label_mix(spark: SparkSession, source_dir: str, root: str, tables_dir: str, **opts) -> DataFrame:
    """How spam and ham of the test feed spread over the newest stored k-means clusters.

    Every micro-batch adds its counts; the result is their sum."""
    points_of = _cluster_points(spark, tables_dir)
    opts.setdefault("streams", ("test",))
    fs = FeedStream(spark, source_dir, root, **opts)
    spam, ham = (F.count_if(F.col("y_true") == y).alias(name) for y, name in ((1.0, "spam"), (0.0, "ham")))

    def counts_of(recs: DataFrame) -> DataFrame:
        return points_of(recs).groupBy(F.col("y_pred").alias("cluster")).agg(spam, ham)

    fs.run(lambda batch, epoch: fs.write_epoch(counts_of(fs.land(batch, epoch)), "counts", epoch), "cluster_label_mix")
    counts = fs.table("counts", lambda: counts_of(fs.empty_records()), distinct=False)
    n = F.col("spam") + F.col("ham")
    return counts.groupBy("cluster").agg(F.sum("spam").alias("spam"), F.sum("ham").alias("ham")).select(
        "cluster", n.alias("n"), "spam", "ham", (F.col("spam") / n).alias("spam_share")
    )


# ---------------------------------------------------------------------------------------------
# Sequential learners on the stream.
# ---------------------------------------------------------------------------------------------

_LINEAR_SNAPSHOT = T.StructType([
    T.StructField("n_rows", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("hw_received_at", T.TimestampType()),
    T.StructField("hw_line_id", T.LongType()),
    T.StructField("hw_pos", T.IntegerType()),
    T.StructField("min_received_at", T.TimestampType()),
    T.StructField("min_line_id", T.LongType()),
    T.StructField("min_pos", T.IntegerType()),
    T.StructField("max_received_at", T.TimestampType()),
    T.StructField("max_line_id", T.LongType()),
    T.StructField("max_pos", T.IntegerType()),
])


def _epochs_after(saved: DataFrame | None, epoch: int, hw: tuple) -> list[int]:
    """Earlier epochs that landed a record after key ``hw``, plus ``epoch`` itself.

    Each snapshot records its own epoch's key range, so a micro-batch reads only the epochs
    that can hold records to fold (normally just its own) instead of the whole history."""
    if saved is None or hw[0] is None:
        older = [] if saved is None else [
            r.epoch for r in saved.where(F.col("epoch") < epoch).select("epoch").collect()]
        return sorted(set(older) | {epoch})
    rows = saved.where(F.col("epoch") < epoch).select(
        "epoch", "max_received_at", "max_line_id", "max_pos").collect()
    keep = [r.epoch for r in rows if (r.max_received_at, r.max_line_id, r.max_pos) > hw]
    return sorted(set(keep) | {epoch})


def _base_snapshot(saved: DataFrame | None, epoch: int, new_min: tuple):
    """The newest earlier snapshot that no later-landed record precedes (or None)."""
    if saved is None:
        return None
    meta = saved.where(F.col("epoch") < epoch).select(
        "epoch", "hw_received_at", "hw_line_id", "hw_pos",
        "min_received_at", "min_line_id", "min_pos",
    ).orderBy("epoch").collect()
    # Walking back from the newest, track the smallest key landed after each snapshot.
    floor = new_min
    for s in reversed(meta):
        if (s.hw_received_at, s.hw_line_id, s.hw_pos) < floor:
            return saved.where(F.col("epoch") == s.epoch).first()
        floor = min(floor, (s.min_received_at, s.min_line_id, s.min_pos))
    return None


def _fold(fs: FeedStream, epoch: int, learner: str, dim: int, table: str, sparse: bool = False) -> Row | None:
    """Fold the micro-batch's ``train_rows`` into the learner's model and store it in ``table``.

    Returns the model, or None if the micro-batch has no rows (see module doc)."""
    mine = fs.read_epoch("train_rows", epoch)
    first = mine.orderBy(*ORDER_KEY).select(*ORDER_KEY).first()
    if first is None:
        return None
    new_min = _key_tuple(first)
    top = mine.orderBy(*[F.col(c).desc() for c in ORDER_KEY]).select(*ORDER_KEY).first()
    saved = fs.read(table)
    base = _base_snapshot(saved, epoch, new_min)
    if base is None:
        state, n0, hw = LinearState.initial(dim), 0, (None, None, None)
    else:
        state = LinearState.initial(dim, base.weights, base.intercept, base.t, base.steps)
        n0, hw = base.n_rows, (base.hw_received_at, base.hw_line_id, base.hw_pos)
    epochs = _epochs_after(saved, epoch, hw)
    pending = fs.read("train_rows").where(F.col("epoch").isin(*epochs) & _after(*hw)).drop("epoch")
    snaps = linear.train_linear(pending, learner, dim, start=state, batch_col=F.lit(_ONE_BATCH),
                                key_col=ORDER_KEY, sparse=sparse,
                                snapshot_dir=new_run_dir(fs.spark, "stream_fold"))
    model = snaps.first()
    last = pending.orderBy(*[F.col(c).desc() for c in ORDER_KEY]).select(*ORDER_KEY).first()
    snap = fs.spark.createDataFrame([(
        n0 + model.n_rows, model.weights, model.intercept, model.steps, model.t,
        last.received_at, last.line_id, last.pos, *new_min, *_key_tuple(top),
    )], _LINEAR_SNAPSHOT)
    fs.write_epoch(snap, table, epoch)
    return model


def _linear_stream(spark: SparkSession, fs: FeedStream, learner: str, dim: int, rows_of,
                   sparse: bool = False) -> DataFrame:
    """Fold the records of every micro-batch into one sequential model (see module doc)."""

    def handle(batch: DataFrame, epoch: int) -> None:
        fs.write_epoch(rows_of(fs.land(batch, epoch)), "train_rows", epoch)
        model = _fold(fs, epoch, learner, dim, "snapshots", sparse)
        if model is None:
            return
        # Training accuracy of the updated model on this micro-batch's records.
        if sparse:
            m = linear.sparse_margin(spark, model.weights, model.intercept)
        else:
            w = F.lit([float(v) for v in model.weights]).cast("array<double>")
            m = dot(F.col("features"), w) + F.lit(float(model.intercept))
        acc = fs.read_epoch("train_rows", epoch).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg((F.when(m > 0, 1.0).otherwise(0.0) == F.col("label")).cast("double"))
            .alias("train_accuracy"),
        ).withColumn("epoch_id", F.lit(epoch).cast("bigint"))
        fs.write_epoch(acc, "scores", epoch)

    fs.run(handle, f"train_{learner}")
    if not fs.exists("snapshots"):
        return spark.createDataFrame([(0, [0.0] * dim, 0.0, 0)],
                                     "n_rows long, weights array<double>, intercept double, "
                                     "steps long")
    saved = fs.read("snapshots")
    return saved.orderBy(F.col("epoch").desc()).limit(1).select(
        "n_rows", "weights", "intercept", "steps"
    )


def train_linear_stream(spark: SparkSession, source_dir: str, root: str, tables_dir: str,
                        learner: str, dim: int, **opts) -> DataFrame:
    """Train ``learner`` on width-``dim`` frozen word-vector features of the training feed."""
    opts.setdefault("streams", ("train",))
    fs = FeedStream(spark, source_dir, root, **opts)
    emb = FrozenEmbedding(tables.word_vectors(spark, tables_dir), dim)

    def rows_of(recs: DataFrame) -> DataFrame:
        return emb.apply(_tokens(recs), key=RECORD_KEY).select(*ORDER_KEY, "label", "features")

    return _linear_stream(spark, fs, learner, dim, rows_of)


def train_perceptron_tfidf_stream(spark: SparkSession, source_dir: str, root: str,
                                  tables_dir: str, **opts) -> DataFrame:
    """Perceptron on TF-IDF vectors over the vocabulary and IDF frozen beforehand."""
    opts.setdefault("streams", ("train",))
    fs = FeedStream(spark, source_dir, root, **opts)
    from mailsift.plans.tfidf import FrozenTerms

    frozen = FrozenTerms(spark, tables_dir)
    vocab, size = frozen.vocab, frozen.size
    idf = materialize(spark, frozen.idf, "stream_idf")

    def rows_of(recs: DataFrame) -> DataFrame:
        return terms.sparse_tfidf_rows(_tokens(recs), vocab, idf, keep=["received_at", "label"],
                                       key=RECORD_KEY).select(*ORDER_KEY, "label", "indices",
                                                              "values")

    return _linear_stream(spark, fs, linear.PERCEPTRON, size, rows_of, sparse=True)


def train_and_score(spark: SparkSession, source_dir: str, root: str, dim: int = 32, **opts) -> DataFrame:
    """The whole project on one feed: fit word vectors, train the three learners, score, report.

    Each step reads the feed as a stream of its own and takes its models from storage: the word
    vectors are fitted on the training records, saved, and stay as they are when the job is started
    again; the learners' final models are saved beside them, and the test records are scored with
    what was saved.  One row per learner, counted from the stored predictions."""
    store, learners = ModelStore(spark, f"{root}/models"), linear.LEARNERS
    if store.find("word_vectors") is None:
        fs = FeedStream(spark, source_dir, f"{root}/vectors", streams=("train",), **opts)
        fs.run(fs.land, "vectors")
        sentences = _tokens(fs.table("records", fs.empty_records)).select("stop_tokens")
        # Fitting reads the tokens several times.
        fitted = word2vec.fit(materialize(spark, sentences, "feed_tokens"), dim)
        store.save("word_vectors", word_vectors=word2vec.vector_table(fitted, dim))
    vectors = store.load("word_vectors").table("word_vectors")

    fs = FeedStream(spark, source_dir, f"{root}/training", streams=("train",), **opts)
    emb = FrozenEmbedding(vectors, dim)

    def train(batch: DataFrame, epoch: int) -> None:
        rows = emb.apply(_tokens(fs.land(batch, epoch)), key=RECORD_KEY)
        fs.write_epoch(rows.select(*ORDER_KEY, "label", "features"), "train_rows", epoch)
        linear.side_by_side(spark, lambda learner: _fold(fs, epoch, learner, dim, f"snapshots_{learner}"), learners)

    fs.run(train, "training")
    models = [linear.stored_model(fs.read(f"snapshots_{x}"), x, dim, F.col("epoch")) for x in learners]
    saved = store.save("spam_filter", word_vectors=vectors, linear_models=reduce(DataFrame.unionByName, models))

    scored = score(spark, source_dir, f"{root}/scoring", saved.folder, **opts)
    counts = scored.groupBy("model_id").agg(*confusion_aggs())
    known = saved.table("linear_models").select("learner", "model_id", F.col("steps").alias("n_train"))
    cells = ("tn", "fp", "fn", "tp")
    return known.join(counts, "model_id", "left").na.fill(0, cells).select(
        "learner", "n_train", sum(F.col(c) for c in cells).alias("n_test"), *cells, *ratio_columns()
    )


def training_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: records used and training accuracy of the updated model."""
    scores = read_latest(spark, f"{root.rstrip('/')}/scores")
    if scores is None:  # no micro-batch had records
        return spark.createDataFrame([], "epoch_id long, n_rows long, train_accuracy double")
    return scores.select("epoch_id", "n_rows", "train_accuracy")


# ---------------------------------------------------------------------------------------------
# Mini-batch k-means on the stream (daily batches).
# ---------------------------------------------------------------------------------------------

def train_kmeans_stream(spark: SparkSession, source_dir: str, root: str, tables_dir: str,
                        **opts) -> DataFrame:
    """Two-cluster k-means over daily batches of projected training records.

    A day's update needs all of that day's points, so a micro-batch refolds from the
    centres after the day before its earliest record, over every landed point of the later
    days.  A record of the seeding day or an earlier one may change the seed, which every
    day depends on; then all days are folded again."""
    from mailsift.plans.clustering import Projection

    opts.setdefault("streams", ("train",))
    fs = FeedStream(spark, source_dir, root, **opts)
    loadings = Projection(spark, tables_dir).loadings
    emb = FrozenEmbedding(tables.word_vectors(spark, tables_dir), 128)

    def effective_days(before_epoch: int) -> DataFrame | None:
        saved = fs.read("day_snapshots")
        if saved is None:
            return None
        saved = saved.where(F.col("epoch") < before_epoch)
        newest = saved.groupBy("batch_date").agg(F.max("epoch").alias("epoch"))
        return saved.join(newest, ["batch_date", "epoch"])

    def handle(batch: DataFrame, epoch: int) -> None:
        feats = emb.apply(_tokens(fs.land(batch, epoch)), key=RECORD_KEY)
        pts = pca.project(feats, loadings).select(
            *ORDER_KEY, utc_date(F.col("received_at")).alias("batch_date"), "x1", "x2"
        )
        fs.write_epoch(pts, "points", epoch)
        span = fs.read_epoch("points", epoch) \
            .agg(F.min("batch_date").alias("d0"), F.max("batch_date").alias("d1")).first()
        d_min = span.d0
        if d_min is None:
            return
        fs.write_epoch(spark.createDataFrame([(span.d0, span.d1)], "min_day date, max_day date"),
                       "point_days", epoch)
        # Only epochs holding points of day d_min or later take part in the refold.
        spans = fs.read("point_days").where(F.col("epoch") <= epoch) \
            .where(F.col("max_day") >= F.lit(d_min)).select("epoch").collect()
        touched = sorted({r.epoch for r in spans} | {epoch})
        days = effective_days(epoch)
        prev = None
        seeds = fs.read("seeds")
        seed = seeds.where(F.col("epoch") < epoch).agg(F.max_by("day", "epoch")).first()[0] if seeds is not None else None
        if seed is not None and d_min > seed:
            prev_day = days.where(F.col("batch_date") < F.lit(d_min)) \
                .agg(F.max("batch_date")).first()[0]
            if prev_day is not None:
                prev = {r.cluster: r for r in
                        days.where(F.col("batch_date") == F.lit(prev_day)).collect()}
        landed_pts = fs.read("points")
        if prev is None:
            todo = landed_pts.where(F.col("epoch") <= epoch).drop("epoch")
            seed = kmeans.seeding_batch(todo)
            if seed is None:
                # No day has two distinct points yet; they may still arrive.
                return
            fs.write_epoch(spark.createDataFrame([(seed,)], "day date"), "seeds", epoch)
            centres = kmeans.initial_centres(todo, key_col=["line_id", "pos"])
            counts = (0, 0)
        else:
            todo = landed_pts.where(F.col("epoch").isin(*touched)).drop("epoch") \
                .where(F.col("batch_date") >= F.lit(d_min))
            centres = np.array([[prev[0].center_x1, prev[0].center_x2],
                                [prev[1].center_x1, prev[1].center_x2]])
            counts = (prev[0].n, prev[1].n)
        snaps = kmeans.train(todo, centres, counts, key_col=["line_id", "pos"],
                             snapshot_dir=new_run_dir(spark, "stream_kmeans_fold"))
        fs.write_epoch(snaps, "day_snapshots", epoch)

    fs.run(handle, "train_kmeans")
    if not fs.exists("day_snapshots"):
        raise ValueError("the training feed held no usable records to cluster")
    days = effective_days(10 ** 18).drop("epoch")
    pts = fs.read("points").drop("epoch")
    scores = kmeans.batch_scores(pts, days)
    total = scores.agg(F.sum("batch_score")).first()[0] or 0.0
    last = days.agg(F.max("batch_date")).first()[0]
    return days.where(F.col("batch_date") == F.lit(last)).select(
        "cluster", "center_x1", "center_x2", "n", F.lit(float(total)).alias("total_score")
    )
