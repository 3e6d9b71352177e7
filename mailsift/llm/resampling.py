"""Importance resampling: draw the documents that read most like a target collection.

Every run of one to three words falls into one of 10,000 buckets. A bucket's gain says how much more
often the target uses it than the documents do, and a document's weight is the sum of the gains of
its runs. With random noise added to the weights (Gumbel noise, fixed by the document's id), the
highest scores are a weighted draw without replacement.

The draw sorts only what it returns. The lowest drawn score is found by halving the range of scores,
each time with an exact count over the stored scores; ties are cut by id in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, id_or_lowest, slices, text_or_empty, without
from mailsift.llm.ngram_buckets import BUCKETS, runs
from mailsift.operators.ranking import global_rank
from mailsift.session import ship_package
from mailsift.store import materialize

#: Documents with fewer words are scored but never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: One count halves the range of scores so many times.
HALVINGS = 3


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket.

    Each task sends its sums once, at most one row per bucket; the driver gets one row per bucket.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for (texts,) in slices((batch.column(0),)):
                for buckets, _ in runs(texts.to_pylist())[1]:
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more often the target uses each bucket, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())
    ], np.int64)


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the id; a missing id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to every document.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Texts count whole. Null and empty
    texts have no runs and weigh 0. An empty target makes rare buckets gain. Columns with the names
    of the new ones are replaced; all others stay.
    """
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for (texts,) in slices((batch,)):
                words, found = runs(texts.to_pylist())
                features, weight = np.zeros_like(words), np.zeros_like(words)
                for buckets, owner in found:
                    features += np.bincount(owner, minlength=len(words))
                    # The sums are whole numbers far below 2^53, so doubles hold them exactly.
                    weight += np.bincount(owner, gains.value[buckets], len(words)).astype(np.int64)
                parts.append(np.stack([words, features, weight]))
            words, features, weight = np.concatenate(parts, 1) if parts else np.zeros((3, 0), np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(words), pa.array(features), pa.array(weight)], ["n_words", "n_features", "weight"]
            )

    found = arrow_function(spark, weigh, "struct<n_words:long,n_features:long,weight:long>")
    kept = without(docs, "n_words", "n_features", "weight", "score")
    others = [F.col(f"`{c}`") for c in kept.columns]
    weighed = kept.select(F.struct(*others).alias("row"), found(text_or_empty().cast("binary")).alias("found"))
    return weighed.select("row.*", "found.*").withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)
    )


def nth_lowest(rows: DataFrame, value: Column, n: int) -> int:
    """The n-th lowest of whole numbers, from counts alone; ``n`` is between 1 and their number."""
    ends = rows.agg(F.min(value).alias("low"), F.max(value).alias("high")).first()
    low, high = ends.low, ends.high
    while low < high:
        cuts = sorted({low + (high - low) * i // (1 << HALVINGS) for i in range(1, 1 << HALVINGS)})
        below = rows.agg(*[F.count_if(value <= cut) for cut in cuts]).first()
        enough = [cut for cut, count in zip(cuts, below) if count >= n]
        short = [cut for cut, count in zip(cuts, below) if count < n]
        low, high = max(short, default=low - 1) + 1, min(enough, default=high)
    return low


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on for the drawn rows by falling score, null for all others.

    Drawn is ``percent`` of the rows with at least ``least_words`` words, rounded down. Equal scores
    go by ``doc_id``, missing ids first; which of several rows equal in both is drawn is open.
    """
    stored = materialize(scored.sparkSession, without(scored, "rank"), "resampling")
    able = F.col("n_words") >= least_words
    most = percent * stored.where(able).count() // 100
    if not most:
        return stored.withColumn("rank", F.lit(None).cast("long"))
    lowest = -nth_lowest(stored.where(able), -F.col("score"), most)
    tied = stored.where(able & (F.col("score") == lowest))
    room = most - stored.where(able & (F.col("score") > lowest)).count()
    last = nth_lowest(tied, id_or_lowest(), room)
    drawn = able & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (id_or_lowest() <= last)))
    order = [F.col("score").desc(), id_or_lowest().asc()]
    ranked = global_rank(stored.where(drawn), order, "rank", "resampling").withColumn("rank", F.col("rank") + 1)
    # Rows that repeat the last drawn id can exceed the number to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(stored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Score all documents against ``target`` and draw ``percent`` of them (see ``draw``)."""
    return draw(score_documents(docs, target, seed), percent)
