"""Clustering jobs: 2-D projection of 128-wide vectors, mini-batch k-means, assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import kmeans, pca, snapshots
from mailsift.plans.training import feature_table
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import materialize, write_table

WIDTH = 128
# Snapshots scored per pass over the points (one pair of aggregate columns each).
SNAPSHOTS_PER_PASS = 64


class Projection:
    """Width-128 features of the labelled mails and the components fitted on the training
    split (then frozen)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.features = feature_table(spark, tables_dir, WIDTH)
        train = self.features.where(F.col("split") == "train")
        self.loadings, self.variances = pca.fit(train, k=2)
        self._spark = spark

    def points(self) -> DataFrame:
        """mail_id, split, label, batch_date, x1, x2 for every labelled mail."""
        return pca.project(self.features, self.loadings).drop("features")

    def stored_points(self) -> DataFrame:
        """:meth:`points`, written once for a job that reads them several times."""
        return materialize(self._spark, self.points(), "points")


def pca_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Projection(spark, tables_dir)
    return pca.components_frame(spark, p.loadings, p.variances)


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Projection(spark, tables_dir).points().select("mail_id", "x1", "x2")


def _train(spark: SparkSession, points: DataFrame, snapshot_dir: str | None = None) -> DataFrame:
    train = points.where(F.col("split") == "train")
    centres = kmeans.initial_centres(train)
    snaps = kmeans.train(train, centres, snapshot_dir=snapshot_dir)
    scores = kmeans.batch_scores(train, snaps)
    return snaps.join(scores, "batch_date").select(
        "batch_date", "cluster", "center_x1", "center_x2", "n", "batch_score"
    )


def kmeans_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-cluster mini-batch k-means over daily batches of projected training mails."""
    points = Projection(spark, tables_dir).stored_points()
    return _train(spark, points)


def _latest_centres(spark: SparkSession, tables_dir: str):
    latest = snapshots.latest_kmeans(tables.kmeans_models(spark, tables_dir)).collect()
    if not latest:
        raise ValueError("no complete k-means snapshot")
    return latest[0].c0, latest[0].c1


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mails (with split) assigned to the newest stored snapshot's nearest centre."""
    c0, c1 = _latest_centres(spark, tables_dir)
    pts = Projection(spark, tables_dir).stored_points()
    cluster, dist = kmeans.nearest(F.col("x1"), F.col("x2"), c0, c1)
    return pts.select("mail_id", "split", "label", "x1", "x2", cluster.alias("cluster"),
                      dist.alias("distance"))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled mail's point assigned to the newest stored snapshot's nearest centre."""
    return _assigned(spark, tables_dir).drop("split")


def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plot table of test mails: point, true label and assigned cluster (stored)."""
    a = _assigned(spark, tables_dir).where(F.col("split") == "test")
    out = a.select("mail_id", "x1", "x2", F.col("label").alias("y_true"),
                   F.col("cluster").alias("y_pred"))
    return write_table(out, f"{new_run_dir(spark, 'cluster_points')}/points")


def cluster_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How spam and ham spread over the stored clusters, per split."""
    a = _assigned(spark, tables_dir)
    return a.groupBy("split", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1.0).alias("spam"),
        F.count_if(F.col("label") == 0.0).alias("ham"),
    ).withColumn("spam_share", F.col("spam") / F.col("n"))


def kmeans_snapshot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete stored k-means snapshot scored on the projected test mails.

    Snapshots are applied as literal centres, a bounded number per pass, so each pass is
    one scan of the points with two aggregate columns per snapshot (no join)."""
    snaps = snapshots.complete_kmeans(tables.kmeans_models(spark, tables_dir)) \
        .orderBy("model_id").collect()
    test = Projection(spark, tables_dir).stored_points().where(F.col("split") == "test") \
        .select("x1", "x2")
    rows = []
    for lo in range(0, len(snaps), SNAPSHOTS_PER_PASS):
        group = snaps[lo:lo + SNAPSHOTS_PER_PASS]
        aggs = []
        for i, s in enumerate(group):
            cluster, dist = kmeans.nearest(F.col("x1"), F.col("x2"), s.c0, s.c1)
            aggs += [F.count_if(cluster == 0).alias(f"n0_{i}"),
                     F.count_if(cluster == 1).alias(f"n1_{i}"),
                     F.coalesce(-F.sum(dist), F.lit(0.0)).alias(f"s_{i}")]
        r = test.agg(*aggs).first()
        for i, s in enumerate(group):
            rows.append((s.model_id, s.batch_id, r[f"n0_{i}"], r[f"n1_{i}"], float(r[f"s_{i}"])))
    return spark.createDataFrame(
        rows, "model_id long, batch_id long, n0 long, n1 long, score double"
    )


def cluster_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: project, train k-means on training batches, assign and score test mails."""
    run = new_run_dir(spark, "cluster_mails")
    points = Projection(spark, tables_dir).stored_points()
    snaps = _train(spark, points, snapshot_dir=f"{run}/snapshots")
    last = snaps.agg(F.max("batch_date")).first()[0]
    final = {r.cluster: r for r in snaps.where(F.col("batch_date") == last).collect()}
    c0 = (final[0].center_x1, final[0].center_x2)
    c1 = (final[1].center_x1, final[1].center_x2)
    cluster, dist = kmeans.nearest(F.col("x1"), F.col("x2"), c0, c1)
    test = points.where(F.col("split") == "test").select(
        "mail_id", "x1", "x2", F.col("label").alias("y_true"), cluster.alias("y_pred"),
        dist.alias("distance"),
    )
    test = write_table(test, f"{run}/test_points")
    per = {r.y_pred: r for r in test.groupBy("y_pred").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("y_true") == 1.0).alias("spam"),
        (-F.sum("distance")).alias("score")).collect()}
    rows = []
    for c in (0, 1):
        p = per.get(c)
        rows.append((c, float(final[c].center_x1), float(final[c].center_x2), int(final[c].n),
                     int(p.n_test) if p else 0, int(p.spam) if p else 0,
                     float(p.score) if p else 0.0))
    return spark.createDataFrame(
        rows, "cluster int, center_x1 double, center_x2 double, n_train long, n_test long, "
              "spam long, score double"
    )
