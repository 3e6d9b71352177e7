"""Frozen term vocabulary, term counts, IDF and sparse TF-IDF vectors.

The vocabulary is fitted once on the training split and then frozen, so every batch and
every job shares one feature space.  It is capped (262,144 terms by default), which bounds
every lookup table broadcast here.  Sparse vectors are carried as sorted ``indices`` /
``values`` arrays; nothing is densified to the vocabulary width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.operators.ranking import global_rank
from mailsift.session import ship_package

VOCAB_CAP = 262144
# Largest vocabulary lookup shipped to every executor; bigger ones are joined by shuffle.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

_VECTOR = T.StructType([
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def bounded_broadcast(lookup: DataFrame, text_col: str = "term") -> DataFrame:
    """Broadcast ``lookup`` when its size, measured, fits :data:`MAX_BROADCAST_BYTES`."""
    return F.broadcast(lookup) if text_bytes(lookup, text_col) <= MAX_BROADCAST_BYTES else lookup


def text_bytes(lookup: DataFrame, text_col: str = "term") -> int:
    """The size of ``lookup``: the term count is capped, but a term's length is not."""
    return lookup.agg(
        F.coalesce(F.sum(F.octet_length(text_col) + F.lit(32)), F.lit(0))
    ).first()[0]


def term_vocabulary(train_tokens: DataFrame, cap: int = VOCAB_CAP) -> DataFrame:
    """Training stop tokens ranked by occurrences (ties: code-point order), the top ``cap``.

    Columns: term, term_index (0-based rank), n (occurrences), df (mails containing it).
    One aggregate by term gives both counts, and all terms are ranked by a distributed sort.
    """
    entry = lambda n, df: lambda term: F.struct(term.alias("term"), F.lit(n).alias("n"), F.lit(df).alias("df"))
    entries = F.concat(
        F.transform("stop_tokens", entry(1, 0)), F.transform(F.array_distinct("stop_tokens"), entry(0, 1))
    )
    stats = train_tokens.select(F.inline(entries)).groupBy("term").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("df").cast("bigint").alias("df")
    )
    order = [F.col("n").desc(), F.col("term").asc()]
    ranked = global_rank(stats, order, "_rank", "term_vocabulary").where(F.col("_rank") < cap)
    return ranked.select("term", F.col("_rank").cast("int").alias("term_index"), "n", "df")


def inverse_document_frequency(vocab: DataFrame, n_train: int) -> DataFrame:
    """idf = ln((N + 1)/(df + 1)) with N the number of training mails."""
    return vocab.select(
        "term_index", "term", "df",
        F.log((F.lit(n_train) + 1.0) / (F.col("df") + 1.0)).alias("idf"),
    )


def term_counts(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """(mail_id, term_index, count) for vocabulary terms; other tokens are ignored.

    The vocabulary is capped, so it is broadcast and filters tokens before the shuffle.
    """
    exploded = tokens.select("mail_id", F.explode("stop_tokens").alias("term"))
    return (
        exploded.join(bounded_broadcast(vocab.select("term", "term_index")), "term")
        .groupBy("mail_id", "term_index")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """(mail_id, term_index, weight = count * idf); zero weights are kept."""
    return counts.join(F.broadcast(idf.select("term_index", "idf")), "term_index").select(
        "mail_id", "term_index", (F.col("count") * F.col("idf")).alias("weight")
    )


def assemble(weights: DataFrame, lengths: DataFrame, vocab_size: int) -> DataFrame:
    """Sparse (mail_id, index, value, width) rows: non-zero TF-IDF weights, then the raw
    body length at index V (always present).  width = V + 1."""
    tf = weights.where(F.col("weight") != 0).select(
        "mail_id", F.col("term_index").alias("index"), F.col("weight").alias("value")
    )
    ln = lengths.select(
        "mail_id", F.lit(vocab_size).cast("int").alias("index"),
        F.col("length").cast("double").alias("value"),
    )
    return tf.unionByName(ln).withColumn("width", F.lit(vocab_size + 1).cast("int"))


def sparse_tfidf_rows(tokens: DataFrame, vocab: DataFrame, idf: DataFrame,
                      keep: list[str], key: list[str] | None = None) -> DataFrame:
    """One row per mail with ``keep`` columns and its TF-IDF vector as sorted
    ``indices`` / ``values``.  Mails without vocabulary terms get empty arrays.

    Every mail is counted where it is read, so no token is shuffled; only a vocabulary too
    large to ship is joined instead.
    """
    key = key or ["mail_id"]
    lookup = vocab.select("term", "term_index").join(idf.select("term_index", "idf"), "term_index")
    if text_bytes(lookup) > MAX_BROADCAST_BYTES:
        return sparse_rows_by_join(tokens, lookup, keep, key)
    spark = tokens.sparkSession
    ship_package(spark)
    known = lookup.toPandas().sort_values("term_index")
    shared = spark.sparkContext.broadcast(
        (known["term"].tolist(), known["term_index"].to_numpy(), known["idf"].to_numpy())
    )
    kept = tokens.select(*key, *keep)
    schema = T.StructType([*kept.schema.fields, *_VECTOR.fields])
    return tokens.select(*key, *keep, "stop_tokens").mapInArrow(_count_terms(shared), schema)


def _count_terms(shared):
    """Replace ``stop_tokens``, the last column, by each row's sorted indices and weights."""
    def run(batches):
        words, term_index, idf = shared.value
        for batch in batches:
            tokens = batch.column(batch.num_columns - 1)
            flat = tokens.flatten()
            place = pc.fill_null(pc.index_in(flat, value_set=pa.array(words, flat.type)), -1).to_numpy()
            lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
            row = np.repeat(np.arange(len(tokens)), lengths)
            size = max(1, len(words))
            entries, count = np.unique((row * size + place)[place >= 0], return_counts=True)
            row, place = np.divmod(entries, size)
            starts = pa.array(np.searchsorted(row, np.arange(len(tokens) + 1)), pa.int32())
            vector = [pa.array(term_index[place], pa.int32()), pa.array(count * idf[place], pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.ListArray.from_arrays(starts, part) for part in vector]],
                names=[*batch.schema.names[:-1], *_VECTOR.names],
            )
    return run


def sparse_rows_by_join(tokens: DataFrame, lookup: DataFrame, keep: list[str], key: list[str]) -> DataFrame:
    """:func:`sparse_tfidf_rows` for a ``lookup`` (term, term_index, idf) too large to ship.

    Columns that depend only on the mail ride along in the grouping keys, so no join back
    to the mail table is needed.
    """
    exploded = tokens.select(*key, *keep, F.explode_outer("stop_tokens").alias("term"))
    counted = (
        exploded.join(lookup, "term", "left")
        .groupBy(*key, *keep, "term_index", "idf")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    entry = F.when(
        F.col("term_index").isNotNull(),
        F.struct(F.col("term_index").alias("i"), (F.col("count") * F.col("idf")).alias("v")),
    )
    per_mail = counted.groupBy(*key, *keep).agg(
        F.array_sort(F.collect_list(entry)).alias("_e")
    )
    return per_mail.select(
        *key, *keep,
        F.transform("_e", lambda e: e["i"]).alias("indices"),
        F.transform("_e", lambda e: e["v"]).alias("values"),
    )
