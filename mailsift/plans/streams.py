"""Streaming jobs run over the feed file of a table folder.

Each function reads ``mail_lines`` of ``tables_dir`` as a stream, processes everything
available, and returns the job's result. Its tables and checkpoint go to ``root``: a job that is
started again with the same ``root`` resumes where it stopped. Without one, each start gets a
fresh folder under the shared scratch root. Other options are those of
:class:`mailsift.streaming.feed.FeedStream`, such as ``max_files_per_trigger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.linear import PASSIVE_AGGRESSIVE, PERCEPTRON, SGD
from mailsift.session import new_run_dir
from mailsift.streaming import jobs
from mailsift.streaming.live_filter import LiveFilter


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or new_run_dir(spark, name)


def stream_ingest_feed(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.ingest(spark, tables_dir, _root(spark, "stream_ingest_feed", root), **options)


def stream_featurize_feed(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.featurize(spark, tables_dir, _root(spark, "stream_featurize_feed", root), tables_dir, **options)


def stream_score_feed(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.score(spark, tables_dir, _root(spark, "stream_score_feed", root), tables_dir, **options)


def stream_evaluate_saved_models(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.evaluate(spark, tables_dir, _root(spark, "stream_evaluate_saved_models", root),
                         tables_dir, **options)


def stream_assign_clusters(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.assign_clusters(spark, tables_dir, _root(spark, "stream_assign_clusters", root),
                                tables_dir, **options)


def stream_train_perceptron(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_linear_stream(spark, tables_dir, _root(spark, "stream_train_perceptron", root),
                                    tables_dir, PERCEPTRON, 32, **options)


def stream_train_sgd(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_linear_stream(spark, tables_dir, _root(spark, "stream_train_sgd", root),
                                    tables_dir, SGD, 128, **options)


def stream_train_passive_aggressive(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_linear_stream(spark, tables_dir,
                                    _root(spark, "stream_train_passive_aggressive", root),
                                    tables_dir, PASSIVE_AGGRESSIVE, 32, **options)


def stream_train_perceptron_tfidf(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_perceptron_tfidf_stream(
        spark, tables_dir, _root(spark, "stream_train_perceptron_tfidf", root), tables_dir, **options
    )


def stream_train_kmeans(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_kmeans_stream(spark, tables_dir, _root(spark, "stream_train_kmeans", root),
                                    tables_dir, **options)


def stream_cluster_label_mix(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.cluster_label_mix(spark, tables_dir, _root(spark, "stream_cluster_label_mix", root),
                                  tables_dir, **options)


def train_and_score_feed(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    return jobs.train_and_score(spark, tables_dir, _root(spark, "train_and_score_feed", root), **options)


def stream_training_scores(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    """Training accuracy after each micro-batch of the streaming perceptron."""
    root = _root(spark, "stream_training_scores", root)
    jobs.train_linear_stream(spark, tables_dir, root, tables_dir, PERCEPTRON, 32, **options)
    return jobs.training_scores(spark, root)


def run_live_filter(spark: SparkSession, tables_dir: str, root: str | None = None, **options) -> DataFrame:
    """How a filter fares that judges each day's records by what earlier days taught it."""
    return LiveFilter(spark, tables_dir, _root(spark, "run_live_filter", root), **options).run()
