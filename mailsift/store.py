"""Result and model tables: write once, read back, pick the newest complete snapshot."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from mailsift.session import new_run_dir

#: Files that a task may write side by side.
OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write the folders of a partitioned table side by side.

    Otherwise each task first sorts all its rows by folder, and holds them in memory for it.  Only
    rows of folders beyond :data:`OPEN_FILES` are still sorted."""
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back from storage.

    Reading back cuts the lineage: later stages start from the stored files, so a lost
    executor never forces the upstream job to run again.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str = "table",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of this run and read it back."""
    return write_table(df, f"{new_run_dir(spark, job)}/{name}", partition_by)


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if no file was written there yet.

    Any other failure to read is raised: it must not pass for a fresh start."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
