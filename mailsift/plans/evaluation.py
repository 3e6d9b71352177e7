"""Jobs over stored evaluation runs (scored_mails): counts, ratios, reports, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators import metrics
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import write_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.usable_scores(tables.scored_mails(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(_scores(spark, tables_dir), ["model_id"])
    return counts.withColumn("n", counts.tn + counts.fp + counts.fn + counts.tp)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.with_ratios(metrics.confusion_counts(_scores(spark, tables_dir), ["model_id"]))


def confusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = metrics.confusion_counts(_scores(spark, tables_dir), ["model_id"])
    return metrics.confusion_report(counts, ["model_id"])


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.compare_runs(_scores(spark, tables_dir), tables.linear_models(spark, tables_dir))


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day and overall metrics of each run, written partitioned by day."""
    result = metrics.metrics_by_day(_scores(spark, tables_dir))
    return write_table(result, f"{new_run_dir(spark, 'metrics_by_day')}/metrics", ["day"])


def choose_spam_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking quality of each stored run, and the margin from which mails are best called spam."""
    return metrics.rank_quality(tables.scored_mails(spark, tables_dir))
