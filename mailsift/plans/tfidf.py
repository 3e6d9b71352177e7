"""TF-IDF jobs: frozen vocabulary, counts, IDF, weights, assembled features and a
perceptron trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.operators import corpus, linear, terms
from mailsift.operators.linear import PERCEPTRON
from mailsift.plans.corpus import stored_tokens, token_table
from mailsift.plans.training import feature_table
from mailsift.session import new_run_dir
from mailsift.store import materialize, write_table

REPORT_COLUMNS = ["batch_date", "n_rows", "weights", "intercept", "steps", "train_accuracy"]


class FrozenTerms:
    """The vocabulary and IDF fitted once on the training split of ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tokens = stored_tokens(spark, tables_dir)
        train = self.tokens.where(F.col("split") == "train")
        self.vocab = materialize(spark, terms.term_vocabulary(train), "term_vocabulary")
        self.size, self.n_train = self.vocab.count(), train.count()
        self.idf = terms.inverse_document_frequency(self.vocab, self.n_train)


def term_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = token_table(spark, tables_dir).where(F.col("split") == "train")
    return terms.term_vocabulary(train)


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FrozenTerms(spark, tables_dir).idf


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FrozenTerms(spark, tables_dir)
    return terms.term_counts(ft.tokens, ft.vocab)


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FrozenTerms(spark, tables_dir)
    return terms.tfidf(terms.term_counts(ft.tokens, ft.vocab), ft.idf)


def assemble_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ft = FrozenTerms(spark, tables_dir)
    weights = terms.tfidf(terms.term_counts(ft.tokens, ft.vocab), ft.idf)
    return terms.assemble(weights, corpus.text_length(ft.tokens), ft.size)


def _tfidf_rows(spark: SparkSession, ft: FrozenTerms) -> DataFrame:
    """Every labelled mail's frozen TF-IDF vector, written once for all learning steps."""
    rows = terms.sparse_tfidf_rows(ft.tokens, ft.vocab, ft.idf, ["split", "batch_date", "label"])
    return materialize(spark, rows, "tfidf_rows", partition_by=["split"])


def _train_tfidf(spark: SparkSession, ft: FrozenTerms, rows: DataFrame, snapshot_dir=None):
    train = rows.where(F.col("split") == "train")
    snaps = linear.train_linear(train, PERCEPTRON, ft.size, sparse=True,
                                snapshot_dir=snapshot_dir)
    return train, snaps


def train_perceptron_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron over daily batches on frozen TF-IDF vectors (width = vocabulary size)."""
    ft = FrozenTerms(spark, tables_dir)
    rows = _tfidf_rows(spark, ft)
    train, snaps = _train_tfidf(spark, ft, rows)
    return linear.training_report(train, snaps, sparse=True).select(*REPORT_COLUMNS)


def _evaluate(test: DataFrame, margin) -> DataFrame:
    pred = F.when(margin > 0, 1.0).otherwise(0.0)
    return test.withColumn("prediction", pred).agg(
        F.count(F.lit(1)).alias("n_test"), *confusion_aggs()
    )


def compare_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perceptron on frozen word vectors (32) against frozen TF-IDF, same test mails."""
    run = new_run_dir(spark, "compare_encodings")
    ft = FrozenTerms(spark, tables_dir)
    feats = feature_table(spark, tables_dir, 32, ft.tokens)
    wv_snaps = linear.train_linear(feats.where(F.col("split") == "train"), PERCEPTRON, 32,
                                   snapshot_dir=f"{run}/snapshots/word_vectors")
    w, b, _, _ = linear.final_model(wv_snaps)
    wv = linear.predict(feats.where(F.col("split") == "test"), w, b).agg(
        F.count(F.lit(1)).alias("n_test"), *confusion_aggs()
    ).withColumn("encoding", F.lit("word_vectors"))

    rows = _tfidf_rows(spark, ft)
    _train, snaps = _train_tfidf(spark, ft, rows, snapshot_dir=f"{run}/snapshots/tfidf")
    tw, tb, _, _ = linear.final_model(snaps)
    test = rows.where(F.col("split") == "test")
    tf = _evaluate(test, linear.sparse_margin(spark, tw, tb)) \
        .withColumn("encoding", F.lit("tfidf"))
    result = wv.unionByName(tf).select("encoding", "n_test", "tn", "fp", "fn", "tp",
                                       *ratio_columns())
    return write_table(result, f"{run}/results")
