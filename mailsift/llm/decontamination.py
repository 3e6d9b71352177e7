"""Benchmark decontamination: find passages of benchmark items in documents.

SimHash fingerprints of all item-sized windows of a document are looked up in an index of the
items' fingerprints; the exact similarity of shingle multisets then confirms each candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.bag_minhash import SHINGLE, WordHashes, mixed, shingles, similarity
from mailsift.llm.columns import arrow_function, text_or_empty
from mailsift.llm.simhash import HammingIndex, Windows

MIN_SIMILARITY = 0.8
#: Items looked for in one pass over the documents; more items take more passes.
PASS_ITEMS = 2000
#: Shingles that are searched at once.
BLOCK = 1 << 18


def window_step(size: int) -> int:
    """Windows start, and window sizes lie, at most a tenth of the size apart."""
    return max(1, size // 10)


class ItemIndex:
    def __init__(self, texts: list[str]):
        known = WordHashes()
        words = [t.lower().split() for t in texts]
        self.items = [np.sort(shingles(w, known)) if len(w) >= SHINGLE else None for w in words]
        by_size: dict[int, list[int]] = {}
        for i, item in enumerate(self.items):
            if item is not None:
                step = window_step(len(item))
                by_size.setdefault(len(item) // step * step, []).append(i)
        self.sizes = []
        for size, members in sorted(by_size.items()):
            prints = np.concatenate([Windows(self.items[i]).fingerprints(len(self.items[i])) for i in members])
            self.sizes.append((size, np.array(members), HammingIndex(prints)))

    def search(self, texts: list[np.ndarray]) -> list[list[tuple[int, int, int, float]]]:
        """For each text's shingles, the (item, first word, words, similarity) found in it."""
        found = [[] for _ in texts]
        if not self.sizes or not texts:
            return found
        largest = self.sizes[-1][0]
        # Texts lie end to end, with filler behind the last one so that short texts get windows.
        ends = np.cumsum([len(t) for t in texts])
        windows = Windows(np.concatenate([*texts, mixed(np.arange(1, largest + 1, dtype=np.uint64))]))
        for size, members, index in self.sizes:
            step = window_step(size)
            at, item = index.search(windows.fingerprints(size, step))
            at = at * step
            order = np.lexsort((at, item))
            at, item = at[order], item[order]
            # Windows of an item that overlap are one candidate.
            new = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(at) > size)])[:len(at)])
            for a, b in zip(new, [*new[1:], len(at)]):
                low, high = at[a] - size // 2, at[b - 1] + size + size // 2
                for row in range(np.searchsorted(ends, max(0, low), "right"), len(texts)):
                    start = ends[row] - len(texts[row])
                    if start >= high:
                        break
                    part = slice(max(0, low - start), max(0, high - start))
                    best = self.best_window(members[item[a]], texts[row][part])
                    if best:
                        found[row].append((int(members[item[a]]), part.start + best[0], *best[1:]))
        return found

    def best_window(self, i: int, near: np.ndarray) -> tuple[int, int, float] | None:
        """The most similar window of the item's size, if it is similar enough."""
        item = self.items[i]
        size = min(len(item), len(near))
        least = MIN_SIMILARITY * (len(item) + size) / (1 + MIN_SIMILARITY)
        hits = np.concatenate([[0], np.cumsum(np.isin(near, item))])
        hits = hits[size:] - hits[:len(hits) - size]
        best = None
        for at in np.flatnonzero(hits >= least - 1e-9) if size else ():
            if best and hits[at] <= best[2] * (len(item) + size) / (1 + best[2]):
                continue
            value = similarity(item, near[at:at + size])
            if value >= MIN_SIMILARITY and (best is None or value > best[2]):
                best = (int(at), size + SHINGLE - 1, float(value))
        return best


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage of a document that is a benchmark item or nearly one.

    Returns ``doc_id, item_id, first_word, n_words, similarity``. A passage counts if the
    multisets of five-word shingles, in lower case, of it and the item have a weighted Jaccard
    similarity of 0.8 or more. Items of fewer than five words, null texts among them, can't be
    found. Repeated documents or items give repeated rows; null ids stay null.

    ``benchmark`` has ``item_id`` and ``text``. Its items are the query set: they reach the driver
    and the executors in blocks of ``PASS_ITEMS``, and all documents are searched for each block.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    out = None
    for rows in _item_blocks(benchmark):
        found = texts.select("doc_id", F.explode(_search(spark, [r.text for r in rows])("text")).alias("m"))
        ids = spark.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {dict(benchmark.dtypes)['item_id']}"
        )
        part = found.select("doc_id", "m.*").join(F.broadcast(ids), "item").select(
            "doc_id", "item_id", "first_word", "n_words", "similarity"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """All items, in blocks that one pass over the documents looks for."""
    passes = max(1, ceil(benchmark.count() / (PASS_ITEMS // 2)))
    for k in range(passes):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield sorted(mine.select("item_id", text_or_empty().alias("text")).collect(), key=str)


def _search(spark: SparkSession, items: list[str]) -> Callable[..., Column]:
    """A column function that lists the passages of a text that are one of ``items``."""
    shared = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, known = ItemIndex(shared.value), WordHashes(1 << 17)
        match = pa.struct([("item", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])
        for batch in batches:
            found, block = [], []
            for text in batch.to_pylist():
                words = text.lower().split()
                block.append(shingles(words, known) if len(words) >= SHINGLE else np.empty(0, np.uint64))
                if sum(map(len, block)) > BLOCK:
                    found += index.search(block)
                    block = []
            found += index.search(block)
            rows = [[dict(zip(match.names, m)) for m in own] for own in found]
            yield pa.array(rows, pa.list_(match))

    kind = "array<struct<item:int,first_word:bigint,n_words:bigint,similarity:double>>"
    return arrow_function(spark, search, kind)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their ids."""
    kept = docs
    for rows in _item_blocks(benchmark):
        found = _search(docs.sparkSession, [r.text for r in rows])
        kept = kept.where(F.size(found(text_or_empty())) == 0)
    return kept
