"""Prepare a document corpus for training, stage by stage.

Each stage is a function of (spark, docs, tables_dir). Its result is stored as Parquet and read
again as the next stage's ``docs``. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import decontamination, jobs, lines, near_duplicates, tokens, toxicity
from mailsift.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on ``labels`` rejects."""
    model = toxicity.fit(docs, jobs.table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs, model)
    return scored.where(~F.col("rejected")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that three or more documents share; ``n_chars`` follows the new text."""
    kept = lines.deduplicate_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts; the decoded bytes are checked against the text."""
    ranks = jobs.default_ranks()
    encoded = tokens.encode_documents(docs, ranks)
    return tokens.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", "token_ids", "ids_sha256",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
