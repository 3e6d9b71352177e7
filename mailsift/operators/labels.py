"""Row validation and label coding for the mail corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.text import fixed_label, is_known_class, normalized_class
from mailsift.operators.ranking import global_rank


def check_mails(mails: DataFrame) -> DataFrame:
    """All mail columns plus status ('ok' / 'rejected'), reason and class_norm.

    The first failing reason wins: 'null_body', then 'bad_class'.  Empty or whitespace-only
    bodies and missing subjects are usable.  class_norm is set on ok rows only.
    """
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~is_known_class("class"), F.lit("bad_class"))
    )
    return (
        mails.withColumn("reason", reason)
        .withColumn(
            "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected"))
        )
        .withColumn("class_norm", F.when(F.col("reason").isNull(), normalized_class("class")))
    )


def validate_mails(mails: DataFrame) -> DataFrame:
    """One row per mail: mail_id, status, reason, class_norm."""
    return check_mails(mails).select("mail_id", "status", "reason", "class_norm")


def labelled_mails(mails: DataFrame) -> DataFrame:
    """Usable rows with the fixed label (ham 0.0, spam 1.0), whatever the class frequencies.

    Keeps every input column and adds ``class_norm`` and ``label``.
    """
    return (
        mails.where(F.col("body").isNotNull() & is_known_class("class"))
        .withColumn("class_norm", normalized_class("class"))
        .withColumn("label", fixed_label("class_norm"))
    )


def batch_date(ts_col: str = "received_at"):
    """Daily training batch of a row: the UTC date of its arrival time."""
    return utc_date(F.col(ts_col))


def utc_date(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def label_index_by_frequency(mails: DataFrame) -> DataFrame:
    """Codes given to raw class strings by descending frequency (ties: code-point order).

    Raw strings are not normalised: 'Spam', 'spam ' and 'spam' are distinct classes.  The
    distinct classes form a small table, so numbering them needs no data-sized shuffle.
    """
    counts = (
        mails.where(F.col("body").isNotNull() & F.col("class").isNotNull())
        .groupBy("class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = global_rank(counts, [F.col("n").desc(), F.col("class").asc()], "_rank",
                         "label_codes")
    return ranked.select("class", "n", F.col("_rank").cast("double").alias("code"))


def batch_label_codes(labelled: DataFrame) -> DataFrame:
    """Per daily training batch, the code spam would get under per-batch frequency coding.

    ``spam_code`` is 0.0 when spam outnumbers ham in the batch, else 1.0 (ties code ham 0.0
    by alphabetical order); ``flips`` marks a change from the previous batch.
    """
    per_day = (
        labelled.where(F.col("split") == "train")
        .groupBy(batch_date().alias("batch_date"))
        .agg(
            F.count_if(F.col("label") == 1.0).alias("n_spam"),
            F.count_if(F.col("label") == 0.0).alias("n_ham"),
        )
        .withColumn(
            "spam_code",
            F.when(F.col("n_spam") > F.col("n_ham"), F.lit(0.0)).otherwise(F.lit(1.0)),
        )
    )
    prev = F.lag("spam_code").over(Window.orderBy("batch_date"))
    return per_day.withColumn("flips", F.coalesce(prev != F.col("spam_code"), F.lit(False)))
