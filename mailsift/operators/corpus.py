"""Corpus-level feature steps shared by the jobs: labelled rows, tokens and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.embedding import embed, with_tokens
from mailsift.operators.labels import batch_date, labelled_mails

MIN_WORD_COUNT = 5


def labelled_tokens(mails: DataFrame) -> DataFrame:
    """Labelled mails with ``tokens``, ``stop_tokens`` and ``batch_date``."""
    return with_tokens(labelled_mails(mails)).withColumn("batch_date", batch_date())


def training_rows(mails: DataFrame) -> DataFrame:
    return labelled_tokens(mails).where(F.col("split") == "train")


def word_vocabulary(train_tokens: DataFrame, min_count: int = MIN_WORD_COUNT) -> DataFrame:
    """Distinct stop tokens (the empty token included) occurring at least ``min_count`` times.

    An exploded word count: partial counts per partition, then one shuffle on the word.
    """
    return (
        train_tokens.select(F.explode("stop_tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def featurize(mails: DataFrame, word_vectors: DataFrame, dim: int,
              tokens: DataFrame | None = None) -> DataFrame:
    """Labelled mails with tokens, stop tokens, batch date and ``features`` of width ``dim``.

    ``tokens`` may supply already tokenised labelled mails (see :func:`labelled_tokens`)."""
    source = tokens if tokens is not None else labelled_tokens(mails)
    return embed(source, word_vectors, dim, key="mail_id")


def text_length(labelled: DataFrame) -> DataFrame:
    """Body length in Unicode code points, as stored (no trimming)."""
    return labelled.select("mail_id", F.char_length("body").cast("int").alias("length"))
