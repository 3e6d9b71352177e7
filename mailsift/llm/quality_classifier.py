"""Quality scores learnt from trusted good documents and unlabelled ones.

The classifier sees what the words of a text look like, not which words they are: their shapes (such as
capitals, digits and symbols), how soon they come again, and how long text and words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, parts, slices, text_or_empty, without
from mailsift.llm.positive_unlabelled import Network, estimate_prior, sigmoid, train

#: Trusted documents, and unlabelled ones, that the classifier is fitted on, at most.
FIT_DOCUMENTS = 5000
SHAPES = 256
#: Words coming again after so many words, at most, are counted by their distance.
NEAREST = 3

_GAP = re.compile(r"\s")


class WordShapes(dict):
    """Maps a word to its hash and, below that, its shape's bucket; forgets all when it gets large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 16:
            self.clear()
        kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word]
        shape = "".join(k for k, last in zip(kinds, [""] + kinds) if k != last)
        code = self[word] = crc32(word.encode()) << 32 | crc32(shape.encode()) % SHAPES
        return code


def features(text: str, known: WordShapes) -> np.ndarray:
    """Shares of word shapes, then of near and far repeats and of repeated lines, and two lengths."""
    codes = [np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
             for words in map(str.split, parts(text, _GAP))]
    words = np.concatenate(codes)
    out = np.zeros(SHAPES + NEAREST + 4, np.float32)
    if n := len(words):
        out[:SHAPES] = np.sqrt(np.bincount((words & np.uint64(SHAPES - 1)).astype(np.int64), minlength=SHAPES) / n)
        again = [np.count_nonzero(words[k:] == words[:-k]) / n for k in range(1, NEAREST + 1)]
        lines = [hash(line) for line in text.split("\n") if line and not line.isspace()]
        out[SHAPES:] = [*again, len(np.unique(words)) / n, len(set(lines)) / len(lines), np.log1p(n) / 10, len(text) / n / 10]
    return out


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the ids, whose labels are never used; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of up to ``most`` documents, chosen by a hash of their ids."""
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordShapes()
        for texts in batches:
            yield pa.array([features(t, known).tobytes() for t in texts.to_pylist()], pa.binary())

    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    measured = arrow_function(docs.sparkSession, measure, "binary")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", measured(text_or_empty()).alias("features"))
    # Ids are few; rows that repeat one are measured once.
    found = rows.groupBy("doc_id").agg(F.min("features").alias("features")).collect()
    found.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id))
    return np.array([np.frombuffer(r.features, np.float32) for r in found], float)


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Network | None:
    """Fit on documents labelled as good and on documents taken regardless of labels.

    Both come from outside the held-out fifth; only labels of 1 are used. ``most`` bounds each side,
    and only their features reach the driver. Returns None if either side has fewer than two documents.
    """
    trusted = _sample(docs, labels.where((F.col("quality") == 1) & ~held_out()), most)
    unlabelled = _sample(docs, docs.where(~held_out()), most)
    if min(len(trusted), len(unlabelled)) < 2:
        return None
    return train(trusted, unlabelled, estimate_prior(trusted, unlabelled))


def score(docs: DataFrame, model: Network | None) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a document is good; its whole text counts.

    Null and empty texts have no words and share one score. Without a model every score is a half.
    An input column named ``score`` is replaced; all others stay.
    """
    kept = without(docs, "score")
    if model is None:
        return kept.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordShapes()
        for batch in batches:
            logits = [np.empty(0)]
            for (texts,) in slices((batch,)):
                logits.append(shared.value.logits(np.array([features(t, known) for t in texts.to_pylist()])))
            yield pa.array(sigmoid(np.concatenate(logits)), pa.float64())

    return kept.withColumn("score", arrow_function(docs.sparkSession, scores, "double")(text_or_empty()))
