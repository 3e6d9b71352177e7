"""Approximate token statistics over the training mails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from mailsift.operators import sketches
from mailsift.plans.corpus import token_table


def approx_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ~1,000 most frequent training stop tokens with estimated counts."""
    train = token_table(spark, tables_dir).where(F.col("split") == "train")
    return sketches.heavy_hitters(train, "stop_tokens", top=1000)


def approx_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct training stop tokens per label and overall (label null)."""
    train = token_table(spark, tables_dir).where(F.col("split") == "train")
    return sketches.distinct_tokens(train, "stop_tokens", "label")
