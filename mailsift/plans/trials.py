"""Jobs that compare models: learning curves, learner settings, and new models with stored runs.

``models`` names the folder that keeps trained models and their predictions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.metrics import ratio_columns
from mailsift.models import ModelStore
from mailsift.operators import linear, metrics, model_trials
from mailsift.operators.linear import PASSIVE_AGGRESSIVE, PERCEPTRON, SGD
from mailsift.plans.training import ORIGINAL_WIDTH, feature_table
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import write_table

#: Learners and their parameter: SGD's alpha and the passive-aggressive C.
SETTINGS = [
    (SGD, 0.00001), (SGD, 0.0001), (SGD, 0.001),
    (PASSIVE_AGGRESSIVE, 0.01), (PASSIVE_AGGRESSIVE, 0.1), (PASSIVE_AGGRESSIVE, 1.0),
    (PERCEPTRON, None),
]
FOLDS = 5


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality on the test mails after each daily batch, for the three learners as originally run."""
    run = new_run_dir(spark, "learning_curve")
    feats = {dim: feature_table(spark, tables_dir, dim) for dim in sorted(set(ORIGINAL_WIDTH.values()))}

    def train(learner: str) -> DataFrame:
        dim = ORIGINAL_WIDTH[learner]
        return linear.train_linear(feats[dim].where(F.col("split") == "train"), learner, dim,
                                   snapshot_dir=f"{run}/snapshots/{learner}")

    curves = []
    for learner, saved in zip(linear.LEARNERS, linear.side_by_side(spark, train, linear.LEARNERS)):
        dim = ORIGINAL_WIDTH[learner]
        rows = feats[dim]
        models = saved.withColumn("model", F.unix_date("batch_date").cast("long"))
        counts = model_trials.confusion_by_model(rows.where(F.col("split") == "test"), models, dim)
        curves.append(models.join(counts, "model").select(
            F.lit(learner).alias("learner"), "batch_date", F.lit(dim).alias("dim"), "steps",
            "tn", "fp", "fn", "tp", *ratio_columns(),
        ))
    return write_table(reduce(DataFrame.unionByName, curves), f"{run}/results", ["learner"])


def tune_linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank learner settings by cross-validation on the training mails."""
    run = new_run_dir(spark, "tune_linear_models")
    rows = feature_table(spark, tables_dir, 32).where(F.col("split") == "train").withColumn(
        "fold", F.pmod(F.col("mail_id"), F.lit(FOLDS)).cast("int")
    )
    trained = write_table(model_trials.train_without_folds(rows, SETTINGS, FOLDS, 32), f"{run}/models")
    # Folds without any training row outside them have a model that never learnt: zeros.
    known = {(r.setting, r.fold) for r in trained.select("setting", "fold").collect()}
    blank = [(s, f, [0.0] * 32, 0.0) for s in range(len(SETTINGS)) for f in range(FOLDS) if (s, f) not in known]
    models = trained.union(spark.createDataFrame(blank, trained.schema)).withColumn(
        "model", F.col("setting").cast("long") * FOLDS + F.col("fold")
    )
    counts = model_trials.confusion_by_model(rows, models, 32)
    named = spark.createDataFrame([(i, *s) for i, s in enumerate(SETTINGS)], "setting long, learner string, param double")
    cells = ("tn", "fp", "fn", "tp")
    summed = counts.groupBy(F.floor(F.col("model") / FOLDS).alias("setting")).agg(*[F.sum(c).alias(c) for c in cells])
    # One row per setting, so a single task can rank them.
    best_first = Window.orderBy(F.desc("f1"), F.desc("accuracy"), "learner", "param")
    result = named.join(summed, "setting", "left").na.fill(0, cells).select(
        "learner", "param", *cells, *ratio_columns()
    ).withColumn("place", F.row_number().over(best_first))
    return write_table(result, f"{run}/results")


def compare_with_stored_runs(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Train a new perceptron and compare it, mail by mail, with every stored evaluation run."""
    store = ModelStore(spark, models)
    feats = feature_table(spark, tables_dir, 32)
    snaps = linear.train_linear(feats.where(F.col("split") == "train"), PERCEPTRON, 32)
    saved = store.save("perceptron", linear_models=linear.stored_model(snaps, PERCEPTRON, 32))
    new = saved.table("linear_models").first()
    test = feats.where(F.col("split") == "test")
    # Without training mails there is no snapshot; such a model calls everything ham.
    scored = linear.predict(test, new.weights if new else [0.0] * 32, new.intercept if new else 0.0)
    written = store.save("perceptron_scores", scored_mails=scored.select(
        "mail_id", F.lit(new.model_id if new else None).cast("long").alias("model_id"), "label", "prediction",
        "margin", F.current_timestamp().alias("scored_at"),
    )).table("scored_mails")
    return metrics.compare_by_mail(
        written, metrics.usable_scores(tables.scored_mails(spark, tables_dir)), tables.linear_models(spark, tables_dir)
    )
