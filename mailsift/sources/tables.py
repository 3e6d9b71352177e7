"""Declared-schema readers for the mail tables.

Nothing is inferred: each table is read with the schema below, so a file that drifts from it
fails loudly instead of changing types downstream.  Readers take the folder holding the
``<name>.parquet`` tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAILS = T.StructType([
    T.StructField("mail_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

MAIL_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCORED_MAILS = T.StructType([
    T.StructField("mail_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

LINEAR_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("learner", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("steps", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

KMEANS_MODELS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

SCHEMAS = {
    "mails": MAILS,
    "mail_lines": MAIL_LINES,
    "scored_mails": SCORED_MAILS,
    "word_vectors": WORD_VECTORS,
    "linear_models": LINEAR_MODELS,
    "kmeans_models": KMEANS_MODELS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the mail data set with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread the rows of a scan over the cluster's cores where few tasks would read most of them.

    Text featurisation is CPU-bound.  A small file has fewer partitions than there are cores; and
    one task reads a whole row group, so of a large file's partitions many may be empty.  Rows are
    counted from the files' footers.  An even scan is left as it is, without a shuffle.  ``key``
    tells rows apart."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if partitions < cores:
        return df.repartition(cores)
    rows = df.groupBy(F.spark_partition_id().alias("partition")).count()
    most, total = rows.agg(F.max("count"), F.sum("count")).first()
    # More than one and a half times a core's even share.
    return df.repartition(partitions, key) if total and 2 * most * cores > 3 * total else df


def mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus (the largest table), spread over the cluster's cores."""
    return spread(read_table(spark, tables_dir, "mails"), "mail_id")


def mail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_lines")


def scored_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_mails")


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_vectors")


def linear_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "linear_models")


def kmeans_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kmeans_models")
