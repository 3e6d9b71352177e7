"""Models kept under names in a folder that the caller chooses, for use in later sessions.

Every save makes a new version, a folder with one Parquet table for each part of the model. The tables
are named as in the data set, such as ``linear_models``, ``word_vectors`` and ``scored_mails``; so jobs
that read these from a folder of tables can read them from a saved version as well. A version
counts once its mark is written, which happens last; so a reader never sees half a model, and a save
that fails leaves the version before it in use. Nothing is overwritten or removed. Fitted Spark ML
models can be parts too.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import new_run_dir
from mailsift.sources.tables import table_path
from mailsift.store import read_if_written


@dataclass
class SavedModel:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def pipeline(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/{name}")


class ModelStore:
    """Named models below ``folder``; without one, below a fresh folder of the shared scratch root."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_run_dir(spark, "models")).rstrip("/")

    def save(self, name: str, **parts: DataFrame | PipelineModel) -> SavedModel:
        """Store all ``parts`` as the newest version of ``name`` and return it as stored."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        saved = SavedModel(self.spark, f"{self.folder}/{name}/{version}")
        for part, content in parts.items():
            if isinstance(content, PipelineModel):
                content.write().save(f"{saved.folder}/{part}")
            else:
                content.write.parquet(table_path(saved.folder, part))
        mark = self.spark.range(1).select(F.current_timestamp().alias("saved_at"))
        mark.coalesce(1).write.parquet(f"{self.folder}/{name}/complete/version={version}")
        return saved

    def find(self, name: str) -> SavedModel | None:
        """The newest complete version of ``name``, or None if there is none yet."""
        marks = read_if_written(self.spark.read.schema("saved_at timestamp, version string"), f"{self.folder}/{name}/complete")
        newest = marks.agg(F.max("version")).first()[0] if marks is not None else None
        return SavedModel(self.spark, f"{self.folder}/{name}/{newest}") if newest else None

    def load(self, name: str) -> SavedModel:
        saved = self.find(name)
        if saved is None:
            raise LookupError(f"no complete model {name!r} below {self.folder}")
        return saved
