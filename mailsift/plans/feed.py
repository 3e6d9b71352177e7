"""Jobs over the raw message feed: decode, quarantine and per-day delivery summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.session import new_run_dir
from mailsift.sources import feed, tables
from mailsift.store import write_table


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted labelled records of the feed; rejects are written to a quarantine table."""
    parsed = feed.parse_lines(feed.distinct_lines(tables.mail_lines(spark, tables_dir)))
    write_table(feed.rejected_records(parsed), f"{new_run_dir(spark, 'decode_feed')}/quarantine")
    return feed.accepted_records(parsed)


def quarantine_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable feed lines and records with a reason, stored in a quarantine table."""
    rejects = feed.quarantine(tables.mail_lines(spark, tables_dir))
    return write_table(rejects, f"{new_run_dir(spark, 'quarantine_feed')}/quarantine")


def feed_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.batch_summary(tables.mail_lines(spark, tables_dir))
