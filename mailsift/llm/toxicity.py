"""Toxicity scores from a convolutional classifier, with a threshold for each language.

The classifier is fitted on all labelled documents outside the held-out fifth and then scores every
whole text. It sees words only; the language merely picks the threshold at which a document is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, slices, text_or_empty, without
from mailsift.llm.convolution import Classifier, Learner, WordCodes, word_codes

#: Tasks learn side by side if each has so many documents, at least,
TASK_DOCUMENTS = 2000
#: and none gets many more than these.
MOST_TASK_DOCUMENTS = 100_000
#: How often the classifier goes through all documents.
ROUNDS = 3
#: Labels of each kind that a language needs for a threshold of its own.
MIN_LABELS = 20


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the ids, never fitted on; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


@dataclass
class ToxicityModel:
    classifier: Classifier
    thresholds: dict[str, float]  # of scores, by language; "" for all others


def _codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = WordCodes()
    for (texts,) in (part for batch in batches for part in slices((batch,))):
        yield pa.array([word_codes(t, known).tobytes() for t in texts.to_pylist()], pa.binary())


def fit(docs: DataFrame, labels: DataFrame, steps: int = 400) -> ToxicityModel:
    """Fit on all labelled documents outside the held-out fifth.

    Every round goes through all of them: tasks learn side by side, each from its own documents, and
    the mean of what they learnt starts the next round. Tasks with few documents go on with them until
    they had ``steps`` batches in all. Null labels are skipped. Without both labels, nothing can be learnt and
    every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    share = (counts.get(1, 0) + 0.5) / (total + 1)
    codes = arrow_function(spark, _codes, "binary")
    tasks = max(1, min(spark.sparkContext.defaultParallelism, total // TASK_DOCUMENTS), total // MOST_TASK_DOCUMENTS)
    rows = (
        docs.where(~held_out()).select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), codes(text_or_empty()).alias("codes"))
        .repartition(tasks, "doc_id").join(known.repartition(tasks, "doc_id"), "doc_id")
        .select(F.xxhash64("doc_id").alias("place"), "lang", "toxic", "codes")
        .sortWithinPartitions("place", "toxic", "codes")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        found = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(found) < 2:
            model = Classifier.start()
            model.weights[:] = 0
            model.offset = float(np.log(share / (1 - share)))
            return ToxicityModel(model, {"": 0.5})
        learner = Learner.start()
        texts = rows.select("codes", "toxic").rdd.coalesce(tasks)
        for seed in range(ROUNDS):
            learner = _round(texts, learner, steps // ROUNDS, seed)
        # Both labels were shown equally often; this gives scores the labels' true shares.
        learner.model.offset += float(np.log(share / (1 - share)))
        return ToxicityModel(learner.model, _thresholds(rows, learner.model))
    finally:
        rows.unpersist()


def _round(texts: RDD, start: Learner, steps: int, seed: int) -> Learner:
    """Go through all ``texts`` once, from ``start`` on in every task."""
    shared = texts.context.broadcast(start)

    def learn(rows: Iterator[Row]) -> Iterator[list[np.ndarray]]:
        first = next(rows, None)
        if first is not None:
            own = deepcopy(shared.value)
            own.learn(((np.frombuffer(r.codes, np.uint32), r.toxic) for r in chain([first], rows)), steps, seed=seed)
            yield own.share(shared.value)

    learnt = start.mean(texts.mapPartitions(learn).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)]))
    shared.destroy()
    return learnt


def _thresholds(rows: DataFrame, model: Classifier) -> dict[str, float]:
    """The best threshold of all ``rows`` and of each language with enough labels.

    Scores are counted in steps of a thousandth, so only counts reach the driver."""
    score = _scores(rows.sparkSession, model, lambda codes: [np.frombuffer(c, np.uint32) for c in codes])
    counted = rows.select("lang", "toxic", F.round(score("codes"), 3).alias("score")).groupBy("lang", "toxic", "score").count()
    counts = counted.toPandas()
    best = lambda part: best_threshold(part["score"].to_numpy(), part["toxic"].to_numpy(), part["count"].to_numpy())
    enough = lambda part: min(part.loc[part["toxic"] == y, "count"].sum() for y in (0, 1)) >= MIN_LABELS
    return {"": best(counts)} | {lang: best(part) for lang, part in counts.groupby("lang") if lang and enough(part)}


def best_threshold(scores: np.ndarray, truth: np.ndarray, stands: np.ndarray) -> float:
    """The score with the fewest errors on either side; of equals the one nearest to a half."""
    if len(set(truth)) < 2:
        return 0.5
    values = np.unique(scores)
    cuts = np.concatenate([[0.5], (values[1:] + values[:-1]) / 2])
    errors = np.array([(stands * ((scores >= cut) != (truth == 1))).sum() for cut in cuts])
    best = cuts[errors <= errors.min() + 1e-9]
    return float(best[np.abs(best - 0.5).argmin()])


def _scores(spark: SparkSession, model: Classifier, read: Callable[[list], Iterable[np.ndarray]]) -> Callable[..., Column]:
    """A column function that scores texts; ``read`` makes word codes of the column's values."""
    shared = spark.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for (values,) in (part for batch in batches for part in slices((batch,))):
            logits = shared.value.logits(read(values.to_pylist()))
            yield pa.array(1 / (1 + np.exp(-logits.astype(float))), pa.float64())

    return arrow_function(spark, scores, "double")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``rejected`` to every document.

    The whole text counts, whatever its length. Null and empty texts have no words and get the
    score of such. Null and unknown languages use the threshold of all languages together.
    Columns named ``score`` or ``rejected`` are replaced.
    """
    known = WordCodes()
    scores = _scores(docs.sparkSession, model.classifier, lambda texts: (word_codes(t, known) for t in texts))
    threshold = F.lit(model.thresholds[""])
    for lang, value in model.thresholds.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold) if lang else threshold
    return without(docs, "score", "rejected").withColumn(
        "score", scores(text_or_empty())
    ).withColumn("rejected", F.col("score") >= threshold)
