"""Jobs around the naive Bayes spam filter: train and measure it, use it, explain it, check labels.

``models`` names the folder that keeps the trained filter. Jobs that only use the filter load the
newest one from there and train it first if there is none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.functions.text import is_known_class
from mailsift.models import ModelStore, SavedModel
from mailsift.operators import naive_bayes
from mailsift.operators.embedding import with_tokens
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.plans.corpus import token_table
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import materialize, write_table

NAME = "naive_bayes"
#: Parts that training is repeated without, to judge the labels of each by the others.
FOLDS = 5


def _words(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    words = token_table(spark, tables_dir).where(F.col("split") == split)
    return words.select("mail_id", "label", "stop_tokens")


def _opened(saved: SavedModel) -> NaiveBayes:
    return NaiveBayes(saved.table("terms"), saved.table("classes"))


def _train(spark: SparkSession, tables_dir: str, store: ModelStore) -> NaiveBayes:
    model = naive_bayes.fit(materialize(spark, _words(spark, tables_dir, "train"), "training_words"))
    model.mails()  # fails before anything is saved if a label is missing
    return _opened(store.save(NAME, terms=model.terms, classes=model.classes))


def _trained(spark: SparkSession, tables_dir: str, models: str | None) -> NaiveBayes:
    store = ModelStore(spark, models)
    saved = store.find(NAME)
    return _opened(saved) if saved else _train(spark, tables_dir, store)


def classify_naive_bayes(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Train the filter on the training mails, save it, and measure it on the test mails."""
    store = ModelStore(spark, models)
    model = _train(spark, tables_dir, store)
    scored = naive_bayes.predict(_words(spark, tables_dir, "test"), model, ["mail_id", "label"])
    result = scored.agg(F.count("*").alias("n_test"), *confusion_aggs()).select(
        F.lit(sum(model.mails().values())).cast("long").alias("n_train"),
        F.lit(model.terms.count()).cast("long").alias("n_terms"),
        "n_test", "tn", "fp", "fn", "tp", *ratio_columns(),
    )
    return store.save(f"{NAME}_results", results=result).table("results")


def classify_unlabelled_mails(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Decide spam or ham for every mail with a body but without a usable label."""
    model = _trained(spark, tables_dir, models)
    open_mails = tables.mails(spark, tables_dir).where(F.col("body").isNotNull() & ~is_known_class("class"))
    result = naive_bayes.predict(with_tokens(open_mails), model, ["mail_id"])
    return write_table(result, f"{new_run_dir(spark, 'classify_unlabelled_mails')}/predictions")


def explain_decisions(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """The five terms that spoke most for each decision on the test mails."""
    model = _trained(spark, tables_dir, models)
    words = materialize(spark, _words(spark, tables_dir, "test"), "test_words")
    predicted = naive_bayes.predict(words, model, ["mail_id", "label"])
    result = naive_bayes.explain(words, predicted, model)
    return write_table(result, f"{new_run_dir(spark, 'explain_decisions')}/explanations")


def find_mislabelled_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mails whose label a filter trained on the other mails contradicts.

    Mails with the same body are judged together, so that copies can't vouch for each other."""
    train = token_table(spark, tables_dir).where(F.col("split") == "train").select(
        "mail_id", "label", "stop_tokens", F.sha2("body", 256).alias("digest")
    )
    train = materialize(spark, train, "training_words")
    first = train.groupBy("digest").agg(F.pmod(F.min("mail_id"), F.lit(FOLDS)).alias("fold"))
    dealt = materialize(spark, train.join(first, "digest").drop("digest"), "folds", partition_by=["fold"])
    suspects = []
    for row in dealt.select("fold").distinct().orderBy("fold").collect():
        others = naive_bayes.fit(dealt.where(F.col("fold") != row.fold))
        judged = naive_bayes.predict(dealt.where(F.col("fold") == row.fold), others, ["mail_id", "label"])
        suspects.append(judged.where("prediction <> label").select("mail_id", "label", "log_odds"))
    none = spark.createDataFrame([], "mail_id long, label double, log_odds double")
    return write_table(reduce(DataFrame.unionByName, suspects, none), f"{new_run_dir(spark, 'find_mislabelled_mails')}/suspects")
