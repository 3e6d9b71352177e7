"""Jobs over the labelled corpus: validation, labels, tokens, vocabulary and vectors.

Each job is a function ``(spark, tables_dir) -> DataFrame`` over the tables in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import corpus, labels
from mailsift.session import new_run_dir
from mailsift.sources import tables
from mailsift.store import materialize, write_table


TOKEN_COLUMNS = ["mail_id", "split", "label", "class_norm", "batch_date", "body", "tokens",
                 "stop_tokens"]


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mails with their tokens and stop tokens, computed as they are read."""
    return corpus.labelled_tokens(tables.mails(spark, tables_dir)).select(*TOKEN_COLUMNS)


def stored_tokens(spark: SparkSession, tables_dir: str, columns: list[str] = TOKEN_COLUMNS) -> DataFrame:
    """``columns`` of :func:`token_table`, written once for a job that reads them several times."""
    return materialize(spark, token_table(spark, tables_dir).select(*columns), "tokens", partition_by=["split"])


def validate_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row marked usable or rejected; rejected rows go to a quarantine table."""
    checked = labels.check_mails(tables.mails(spark, tables_dir))
    run = new_run_dir(spark, "validate_mails")
    write_table(checked.where(F.col("status") == "rejected"), f"{run}/quarantine")
    return checked.select("mail_id", "status", "reason", "class_norm")


def label_index_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable mails with the fixed label ham 0.0 / spam 1.0."""
    return labels.labelled_mails(tables.mails(spark, tables_dir)).select("mail_id", "split", "label")


def label_index_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw class strings coded by descending frequency, as per-batch frequency coding did."""
    return labels.label_index_by_frequency(tables.mails(spark, tables_dir))


def batch_label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training day, the code spam would get under per-batch frequency coding."""
    return labels.batch_label_codes(labels.labelled_mails(tables.mails(spark, tables_dir)))


def tokenize_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_table(spark, tables_dir).select("mail_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_table(spark, tables_dir).select("mail_id", "stop_tokens")


def word_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training stop tokens occurring at least five times: the words a vector fit keeps."""
    train = token_table(spark, tables_dir).where(F.col("split") == "train")
    return corpus.word_vocabulary(train)


def embed_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32-wide document vectors from the stored word-vector table."""
    feats = corpus.featurize(None, tables.word_vectors(spark, tables_dir), 32,
                             tokens=token_table(spark, tables_dir))
    return feats.select("mail_id", "features")


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.text_length(labels.labelled_mails(tables.mails(spark, tables_dir)))


def featurize_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the frozen feature step once and store the feature table (partitioned by split)."""
    feats = corpus.featurize(
        None, tables.word_vectors(spark, tables_dir), 32, tokens=token_table(spark, tables_dir)
    ).select("mail_id", "split", "label", "tokens", "stop_tokens", "features")
    return write_table(feats, f"{new_run_dir(spark, 'featurize_mails')}/features", ["split"])
