"""Jobs that train, resume, load and apply the incremental linear classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.operators import corpus, linear, snapshots
from mailsift.operators.embedding import embed
from mailsift.operators.linear import LEARNERS, PASSIVE_AGGRESSIVE, PERCEPTRON, SGD, LinearState
from mailsift.plans.corpus import token_table
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import materialize, write_table

# Feature width each learner was originally run with.
ORIGINAL_WIDTH = {SGD: 128, PERCEPTRON: 32, PASSIVE_AGGRESSIVE: 32}

REPORT_COLUMNS = ["batch_date", "n_rows", "weights", "intercept", "steps", "train_accuracy"]


def feature_table(spark: SparkSession, tables_dir: str, dim: int, tokens: DataFrame | None = None) -> DataFrame:
    """Labelled mails with batch_date and frozen width-``dim`` features, written once per call.

    Training and scoring read the features several times.  ``tokens`` may supply the mails already
    tokenised."""
    feats = corpus.featurize(
        tables.mails(spark, tables_dir), tables.word_vectors(spark, tables_dir), dim, tokens
    ).select("mail_id", "split", "label", "batch_date", "features")
    return materialize(spark, feats, f"features_{dim}", partition_by=["split"])


def _train(feats: DataFrame, learner: str, dim: int, shards: int = 1,
           start: LinearState | None = None, snapshot_dir: str | None = None) -> DataFrame:
    rows = feats.where(F.col("split") == "train")
    snaps = linear.train_linear(rows, learner, dim, shards=shards, start=start,
                                snapshot_dir=snapshot_dir)
    return linear.training_report(rows, snaps).select(*REPORT_COLUMNS)


def train_learner(spark: SparkSession, tables_dir: str, learner: str, dim: int) -> DataFrame:
    return _train(feature_table(spark, tables_dir, dim), learner, dim)


def train_perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron over daily batches of width-32 training features; a snapshot per batch."""
    return train_learner(spark, tables_dir, PERCEPTRON, 32)


def train_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge-loss SGD (linear SVM) over daily batches of width-128 training features."""
    return train_learner(spark, tables_dir, SGD, 128)


def train_passive_aggressive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PA-I (C = 1) over daily batches of width-32 training features."""
    return train_learner(spark, tables_dir, PASSIVE_AGGRESSIVE, 32)


def train_linear_sharded(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """All three learners at width 32, four shards per batch mixed by row-weighted averaging."""
    feats = feature_table(spark, tables_dir, 32)
    parts = linear.side_by_side(
        spark, lambda learner: _train(feats, learner, 32, shards=shards).withColumn("learner", F.lit(learner)), LEARNERS
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("learner", *REPORT_COLUMNS)


def latest_model_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per learner and width, the stored snapshot that scoring or resuming must load."""
    return snapshots.latest_linear(tables.linear_models(spark, tables_dir)).select(
        "learner", "dim", "model_id", "batch_id", "steps", "saved_at"
    )


def resume_training(spark: SparkSession, tables_dir: str,
                    snapshot_dir: str | None = None) -> DataFrame:
    """Continue the newest complete stored width-32 perceptron over all training batches.

    Pointing ``snapshot_dir`` at the folder of an interrupted run resumes after its last
    saved batch, giving the same rows as an uninterrupted run.
    """
    chosen = (
        snapshots.latest_linear(tables.linear_models(spark, tables_dir))
        .where((F.col("learner") == PERCEPTRON) & (F.col("dim") == 32))
        .collect()
    )
    if not chosen:
        raise ValueError("no complete width-32 perceptron snapshot to resume from")
    s = chosen[0]
    start = LinearState.initial(32, s.weights, s.intercept, s.steps + 1, s.steps)
    return _train(feature_table(spark, tables_dir, 32), PERCEPTRON, 32, start=start,
                  snapshot_dir=snapshot_dir)


def _scored_snapshots(spark: SparkSession, tables_dir: str, split: str, models: str | None) -> DataFrame:
    """Rows of ``split`` scored by every chosen snapshot with features of its own width.

    Mails are tokenised once and embedded at all widths in the same pass."""
    models = models or tables_dir
    # At most one chosen snapshot per (learner, width): a small, bounded set of models.
    chosen = snapshots.latest_linear(tables.linear_models(spark, models)).select(
        "model_id", "learner", "dim", "weights", "intercept"
    ).collect()
    if not chosen:
        raise ValueError("no complete stored linear snapshot")
    meta = spark.createDataFrame([(s.model_id, s.learner, s.dim) for s in chosen],
                                 "model_id long, learner string, dim int")
    rows = token_table(spark, tables_dir).where(F.col("split") == split).select(
        "mail_id", "label", "stop_tokens"
    )
    for d in sorted({s.dim for s in chosen}):
        rows = embed(rows, tables.word_vectors(spark, models), d, out_col=f"features_{d}", key="mail_id")
    return (
        linear.score_snapshots(rows, chosen, ["mail_id", "label"], "features_{dim}")
        .join(F.broadcast(meta), "model_id")
        .withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
    )


def predict_linear(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Every labelled test mail scored by the newest complete snapshot of each learner/width.

    ``models`` is the folder of the models and word vectors, by default ``tables_dir``."""
    return _scored_snapshots(spark, tables_dir, "test", models).select(
        "mail_id", "model_id", "learner", "dim", "label", "margin", "prediction"
    )


def evaluate_saved_models(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Confusion counts and ratios of each chosen snapshot on the test mails, stored."""
    scored = _scored_snapshots(spark, tables_dir, "test", models)
    chosen = snapshots.latest_linear(tables.linear_models(spark, models or tables_dir)).select(
        "model_id", "learner", "dim")
    counts = scored.groupBy("model_id").agg(*confusion_aggs())
    result = (
        chosen.join(counts, "model_id", "left").na.fill(0, ["tn", "fp", "fn", "tp"])
        .select("*", *ratio_columns())
    )
    return write_table(result, f"{new_run_dir(spark, 'evaluate_saved_models')}/results")


def snapshot_training_accuracy(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Accuracy of each chosen snapshot on the training mails it was meant to fit."""
    scored = _scored_snapshots(spark, tables_dir, "train", models)
    return scored.groupBy("model_id", "learner", "dim").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"),
    )


def _evaluate_final(snaps: DataFrame, test: DataFrame) -> DataFrame:
    w, b, _steps, _t = linear.final_model(snaps)
    return linear.predict(test, w, b).agg(
        F.count(F.lit(1)).alias("n_test"), *confusion_aggs()
    )


def classify_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship run: perceptron over daily training batches, then spam detection on test mails."""
    feats = feature_table(spark, tables_dir, 32)
    train = feats.where(F.col("split") == "train")
    run = new_run_dir(spark, "classify_mails")
    snaps = linear.train_linear(train, PERCEPTRON, 32, snapshot_dir=f"{run}/snapshots")
    n_train = snaps.agg(F.sum("n_rows")).first()[0] or 0
    result = (
        _evaluate_final(snaps, feats.where(F.col("split") == "test"))
        .withColumn("n_train", F.lit(n_train).cast("bigint"))
        .select("n_train", "n_test", "tn", "fp", "fn", "tp", *ratio_columns())
    )
    return write_table(result, f"{run}/results")


def compare_learners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three learners as originally run (SGD 128-wide, others 32-wide) on one test set."""
    run = new_run_dir(spark, "compare_learners")
    feats = {d: feature_table(spark, tables_dir, d) for d in sorted(set(ORIGINAL_WIDTH.values()))}

    def train(learner: str) -> DataFrame:
        d = ORIGINAL_WIDTH[learner]
        return linear.train_linear(feats[d].where(F.col("split") == "train"), learner, d,
                                   snapshot_dir=f"{run}/snapshots/{learner}")

    parts = []
    for learner, snaps in zip(LEARNERS, linear.side_by_side(spark, train, LEARNERS)):
        d = ORIGINAL_WIDTH[learner]
        parts.append(_evaluate_final(snaps, feats[d].where(F.col("split") == "test"))
                     .withColumn("learner", F.lit(learner)).withColumn("dim", F.lit(d)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = out.select("learner", "dim", "n_test", "tn", "fp", "fn", "tp", *ratio_columns())
    return write_table(result, f"{run}/results", ["learner"])


SHARD_COUNTS = (1, 4, 16, 64)


def compare_shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron quality on the test mails as the shard count grows.

    Sharding is what lets a batch be trained by many tasks at once; this report shows what
    the row-weighted mixing of shard models costs in quality, from the exact sequential
    pass (one shard) upwards.  Width-32 stored word-vector features, daily batches."""
    run = new_run_dir(spark, "compare_shard_counts")
    feats = feature_table(spark, tables_dir, 32)

    def train(shards: int) -> DataFrame:
        return linear.train_linear(feats.where(F.col("split") == "train"), PERCEPTRON, 32,
                                   shards=shards, snapshot_dir=f"{run}/snapshots/{shards}")

    parts = []
    for s, snaps in zip(SHARD_COUNTS, linear.side_by_side(spark, train, SHARD_COUNTS)):
        parts.append(_evaluate_final(snaps, feats.where(F.col("split") == "test"))
                     .withColumn("shards", F.lit(s)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = out.select("shards", "n_test", "tn", "fp", "fn", "tp", *ratio_columns())
    return write_table(result, f"{run}/results")
