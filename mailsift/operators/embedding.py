"""Document vectors from a frozen word-vector table.

A document's vector is the sum of the vectors of its known stop tokens divided by the number
of *all* its stop tokens (unknown ones included); no known token gives zeros.

Two physical strategies, chosen by the size of the word-vector model:

* **Broadcast model, Arrow kernel (default).**  The model (``words x dim`` doubles) is checked
  against ``max_broadcast_bytes``, shipped once per executor, and a vectorised pandas UDF maps
  each Arrow batch of token lists to vectors with a hash-index lookup and a segmented sum.  No
  shuffle: the documents keep their partitioning and their other columns.
* **Join (large models).**  Tokens are exploded, joined to the model on the word (Catalyst
  picks broadcast or sort-merge; AQE splits hot words), summed per document in a partial +
  final aggregate, and joined back on the document key.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.functions.text import remove_stop_words, tokenize
from mailsift.session import ship_package

# Largest word-vector model shipped to every executor (bytes of the dense double matrix).
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Upper bound on token-vector rows materialised at once inside the Arrow kernel.
_TOKENS_PER_CHUNK = 65536

_MODEL_CACHE: dict = {}


def with_tokens(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Add ``tokens`` (tokenizer) and ``stop_tokens`` (stop words removed) columns."""
    return df.withColumn("tokens", tokenize(text_col)).withColumn(
        "stop_tokens", remove_stop_words("tokens")
    )


def word_vector_model(word_vectors: DataFrame, dim: int) -> DataFrame:
    """The (word, vector ARRAY<DOUBLE>) rows of one width; repeated rows are copies."""
    return (
        word_vectors.where(F.col("dim") == dim)
        .select("word", F.col("vector").cast("array<double>").alias("vector"))
        .dropDuplicates(["word"])
    )


def _load_model(bc):
    key, words, matrix = bc.value
    hit = _MODEL_CACHE.get(key)
    if hit is None:
        index = pd.Index(words)
        # One extra zero row that unknown words point at.
        ext = np.vstack([matrix, np.zeros((1, matrix.shape[1]))])
        hit = (index, ext)
        _MODEL_CACHE.clear()
        _MODEL_CACHE[key] = hit
    return hit


def _embed_series(tokens: pd.Series, bc, dim: int) -> pd.Series:
    index, ext = _load_model(bc)
    unknown = ext.shape[0] - 1
    n = len(tokens)
    valid = tokens.notna().to_numpy()
    lens = np.zeros(n, dtype=np.int64)
    for i in np.flatnonzero(valid):
        lens[i] = len(tokens.iat[i])
    out = np.zeros((n, dim))
    start = 0
    while start < n:
        # Rows [start, stop) whose tokens fit the chunk budget (at least one row).
        budget = np.cumsum(lens[start:])
        stop = start + max(1, int(np.searchsorted(budget, _TOKENS_PER_CHUNK, side="right")))
        rows = [i for i in range(start, stop) if lens[i] > 0]
        if rows:
            flat = np.concatenate([np.asarray(tokens.iat[i], dtype=object) for i in rows])
            idx = index.get_indexer(flat)
            idx[idx < 0] = unknown
            offsets = np.concatenate([[0], np.cumsum(lens[rows])[:-1]])
            out[rows] = np.add.reduceat(ext[idx], offsets, axis=0)
        start = stop
    out /= np.maximum(lens, 1)[:, None]
    result = pd.Series(list(out), index=tokens.index)
    result[~valid] = None
    return result


def _collect_model(model: DataFrame, dim: int, max_bytes: int):
    n_words = model.count()
    if n_words * dim * 8 > max_bytes:
        return None
    pdf = model.toPandas()
    words = pdf["word"].to_numpy(dtype=object)
    matrix = (
        np.vstack(pdf["vector"].to_numpy()).astype(np.float64)
        if len(pdf)
        else np.zeros((0, dim))
    )
    if matrix.shape[1] != dim:
        raise ValueError(f"word vectors are {matrix.shape[1]} wide, expected {dim}")
    # A unique token names this model in the executors' cache.
    return uuid.uuid4().hex, words, matrix


class FrozenEmbedding:
    """A word-vector model of one width, prepared once and applied to any token column.

    The model is collected and broadcast once (when it fits ``max_broadcast_bytes``), so a
    stream applying it to every micro-batch ships it only once.
    """

    def __init__(self, word_vectors: DataFrame, dim: int,
                 max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES):
        self.dim = dim
        self.model = word_vector_model(word_vectors, dim)
        spark: SparkSession = word_vectors.sparkSession
        shipped = _collect_model(self.model, dim, max_broadcast_bytes)
        self.udf = None
        if shipped is not None:
            ship_package(spark)
            bc = spark.sparkContext.broadcast(shipped)

            @F.pandas_udf(T.ArrayType(T.DoubleType()))
            def _embed(tokens: pd.Series) -> pd.Series:
                return _embed_series(tokens, bc, dim)

            self.udf = _embed

    def apply(self, df: DataFrame, tokens_col: str = "stop_tokens", out_col: str = "features",
              key: str | list[str] | None = None) -> DataFrame:
        if self.udf is not None:
            return df.withColumn(out_col, self.udf(F.col(tokens_col)))
        if key is None:
            raise ValueError("a unique key is needed to embed with a model too large to broadcast")
        return embed_by_join(df, self.model, self.dim, key, tokens_col, out_col)


def embed(
    df: DataFrame,
    word_vectors: DataFrame,
    dim: int,
    tokens_col: str = "stop_tokens",
    out_col: str = "features",
    key: str | list[str] | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``out_col`` (ARRAY<DOUBLE> of ``dim``) = mean word vector of ``tokens_col``.

    ``word_vectors`` is the stored table (word, dim, vector).  ``key`` names the unique row
    key, needed only when the model is too large to broadcast.
    """
    return FrozenEmbedding(word_vectors, dim, max_broadcast_bytes).apply(
        df, tokens_col, out_col, key
    )


def embed_by_join(
    df: DataFrame, model: DataFrame, dim: int, key, tokens_col: str, out_col: str
) -> DataFrame:
    """Shuffle-based strategy for word-vector models too large to broadcast."""
    keys = [key] if isinstance(key, str) else list(key)
    exploded = df.select(*keys, F.explode(tokens_col).alias("word"))
    joined = exploded.join(model, "word", "inner")
    sums = joined.groupBy(*keys).agg(
        *[F.sum(F.col("vector")[i]).alias(f"_s{i}") for i in range(dim)]
    )
    n = F.greatest(F.size(tokens_col), F.lit(1))
    vec = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / n for i in range(dim)])
    return (
        df.join(sums, keys, "left")
        .withColumn(out_col, F.when(F.col(tokens_col).isNotNull(), vec))
        .drop(*[f"_s{i}" for i in range(dim)])
    )
