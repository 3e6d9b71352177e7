"""The corpus jobs: each applies one operator to its whole table in a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import chat, decontamination, fixity, lines, near_duplicates, personal_data, quality, quality_classifier, repeats, resampling, tokens, toxicity, whitening

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_ranks() -> bytes:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both for audits."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = default_ranks()
    encoded = tokens.encode_documents(docs, ranks).drop("text")
    return tokens.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, but in the last of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.deduplicate_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand all conversations into training examples; digests read back from these."""
    return chat.summarize_examples(chat.expand_conversations(conversations))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits and as an outlier of its language and source."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge_quality(docs).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "distance"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a classifier fitted on the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return decontamination.find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two replicas of web archives differ."""
    return fixity.compare_replicas(fixity.merkle_tree(records), fixity.merkle_tree(replica))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and numbers of persons in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs)).select("doc_id", "found")
    strict = F.filter("found", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    ), ",")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 100 bytes or more that already occur earlier in the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents that read most like the texts of the benchmark."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = resampling.score_documents(docs, table(spark, tables_dir, "benchmark"))
    return resampling.draw(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading uncorrelated components of every embedding, one row for each."""
    rows = whitening.usable(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(rows)
    explained = F.lit((model.values / (model.total or 1)).tolist()).cast("array<double>")
    return whitening.apply(rows, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by what documents labelled as good look like."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, table(spark, tables_dir, "labels"))
    return quality_classifier.score(docs, model).select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
