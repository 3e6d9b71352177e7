"""Structured Streaming over the raw message feed, with exactly-once file sinks.

* The feed is read with its declared schema from a folder of parquet files, or from any
  streaming DataFrame with the same columns.
* Each line gets through once, however often and however late it is delivered again.  The ids
  seen so far are kept in files by the day of arrival, which a copy shares with its line; so a
  micro-batch looks into the files of its own days only, and no streaming state builds up.
* Every attempt at a micro-batch writes its outputs to a fresh
  ``<table>/epoch=<batch id>/attempt=<id>`` folder; readers take the newest committed attempt
  of each epoch, so a micro-batch delivered again after a failure supersedes its earlier
  output instead of adding to it, and nothing is ever deleted.  Empty micro-batches write
  nothing.
* A stopped job restarted with the same root resumes from its checkpoint.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.labels import utc_date
from mailsift.sources import feed as feed_source
from mailsift.sources.tables import MAIL_LINES
from mailsift.store import read_if_written


#: How often a running job asks whether it should stop.
POLL_SECONDS = 1


class FeedStream:
    """One streaming job over the feed files in ``source_dir`` writing below ``root``.

    ``source_dir`` may also be a streaming DataFrame with the feed's columns.  By default a job
    takes what is there and stops.  With ``every``, such as ``"10 seconds"``, it keeps running and
    looks for new lines that often, until ``until()`` is true; what has arrived by then is still
    processed."""

    def __init__(self, spark: SparkSession, source_dir: str | DataFrame, root: str,
                 pattern: str = "mail_lines*.parquet", streams=("train", "test"),
                 max_files_per_trigger: int | None = None, every: str | None = None,
                 until: Callable[[], bool] = lambda: False):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.pattern = pattern
        self.streams = tuple(streams)
        self.max_files_per_trigger = max_files_per_trigger
        self.every = every
        self.until = until
        self.attempt = None

    def lines(self) -> DataFrame:
        feed = self.source_dir
        if not isinstance(feed, DataFrame):
            # The pattern names tables, each a file or a folder of part files.
            reader = self.spark.readStream.schema(MAIL_LINES)
            if self.max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
            feed = reader.parquet(f"{feed.rstrip('/')}/{self.pattern}")
        return feed.where(F.col("stream").isin(*self.streams))

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The lines that no earlier micro-batch had, each once, with their ``day``."""
        once = batch.dropDuplicates(["line_id"]).withColumn("day", utc_date(F.col("received_at")))
        seen = self.read("seen_lines")
        if seen is None:
            return once
        days = [r.day for r in once.select("day").distinct().collect()]
        old = seen.where((F.col("epoch") < epoch) & F.col("day").isin(days)).select("line_id")
        return once.join(old, "line_id", "left_anti")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def epoch_path(self, table: str, epoch: int) -> str:
        """This attempt's folder for ``epoch`` of ``table``."""
        return f"{self.path(table)}/epoch={epoch}/attempt={self.attempt}"

    def write_epoch(self, df: DataFrame, table: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.epoch_path(table, epoch))

    def read_epoch(self, table: str, epoch: int) -> DataFrame:
        return self.spark.read.parquet(self.epoch_path(table, epoch))

    def read(self, table: str) -> DataFrame | None:
        """All epochs of ``table``, each from its newest committed attempt (epoch column kept)."""
        return read_latest(self.spark, self.path(table))

    def run(self, handler: Callable[[DataFrame, int], None], name: str = "feed") -> None:
        """Process the feed, resuming from the checkpoint, until it ends (see the class)."""

        def each_batch(batch: DataFrame, epoch: int) -> None:
            # Attempt ids sort by time, so the newest committed attempt wins on read.
            self.attempt = f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
            batch = self.unseen(batch, epoch).persist()
            try:
                if batch.isEmpty():
                    return
                handler(batch.drop("day"), epoch)
                self.write_epoch(batch.select("line_id", "day").sort("line_id"), "seen_lines", epoch, ("day",))
            finally:
                batch.unpersist()

        writer = self.lines().writeStream.foreachBatch(each_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint/{name}"
        )
        writer = writer.trigger(processingTime=self.every) if self.every else writer.trigger(availableNow=True)
        query = writer.start()
        while not query.awaitTermination(POLL_SECONDS):
            if self.every and self.until():
                query.processAllAvailable()
                query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"stream {name} failed: {query.exception()}")

    def empty_records(self) -> DataFrame:
        """Accepted records of no lines: the record schema, for jobs that saw no input."""
        empty = self.spark.createDataFrame([], MAIL_LINES)
        return feed_source.accepted_records(feed_source.parse_lines(empty))

    def exists(self, table: str) -> bool:
        return self.read(table) is not None

    def table(self, table: str, when_empty: Callable[[], DataFrame],
              distinct: bool = True) -> DataFrame:
        """All epochs of ``table`` (see :func:`landed`), or ``when_empty()`` if no
        micro-batch wrote to it.  Counts per micro-batch may be equal and must all stay:
        read them with ``distinct=False``."""
        stored = self.read(table)
        if stored is None:
            return when_empty()
        rows = stored.drop("epoch")
        return rows.distinct() if distinct else rows

    def land(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Decode a micro-batch: write its accepted records and its rejects; return the
        accepted records read back from storage."""
        parsed = feed_source.parse_lines(batch)
        self.write_epoch(feed_source.rejected_records(parsed), "quarantine", epoch)
        self.write_epoch(feed_source.accepted_records(parsed), "records", epoch)
        return self.read_epoch("records", epoch)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """A stream table with, per epoch, only its newest committed attempt; None if empty.

    The (epoch, newest attempt) pairs form a small table with one row per micro-batch, so it goes to
    the rows; dealt out by epoch, all rows of a large micro-batch would meet in one task."""
    df = read_if_written(spark.read, path)
    if df is None:
        return None
    newest = df.groupBy("epoch").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(newest), ["epoch", "attempt"], "left_semi").drop("attempt")


def landed(spark: SparkSession, path: str) -> DataFrame:
    """All epochs of a stream table, each row once.

    Rows are written once per line thanks to the checkpointed de-duplication; should a
    checkpoint be lost and lines be landed again, their rows are exact copies, which the
    final ``distinct`` removes (a hash aggregate on the row, no sort)."""
    df = read_latest(spark, path)
    return None if df is None else df.drop("epoch").distinct()
