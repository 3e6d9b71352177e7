"""Removal of long repeated strings, over all documents at once.

Every 100-byte window has an anchor, the 32-byte gram in it with the lowest hash, so equal windows
meet under equal anchors. Windows in a row with one anchor are kept together as a context. Only
contexts whose anchor occurs again are compared: equal ones by their first occurrence, different
ones by a suffix sort of their windows, anchor by anchor. A phrase shorter than a window can give
one anchor any number of different contexts, so under frequent anchors every window is a context of
its own, dealt out by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.columns import arrow_function, id_or_lowest, slices, text_or_empty, without
from mailsift.llm.suffixes import REPEAT, anchored_runs, repeated_windows
from mailsift.store import materialize

#: Bytes of contexts that are sorted at once; the contexts of one anchor stay together.
BLOCK = 1 << 19
#: Contexts that a task remembers, to pass on only the earliest of equal ones.
SEEN = 1 << 17
#: Contexts of one anchor that may meet in one task; above that, their windows are dealt out.
OFTEN = 1 << 12


def _anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for (texts,) in (part for batch in batches for part in slices((batch,))):
        yield pa.array([anchored_runs(t)[2] for t in texts.to_pylist()], pa.list_(pa.int64()))


def _cut(text: bytes, anchors: list[int], frequent: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """First and last window of each context, the key under which it is compared, and its anchor's place."""
    anchors, frequent = set(anchors), set(frequent)
    for first, last, anchor, at in zip(*(x.tolist() for x in anchored_runs(text))):
        if anchor in frequent:
            for start in range(first, last + 1):
                yield start, start, xxhash.xxh3_64_intdigest(text[start:start + REPEAT]) - (1 << 63), start
        elif anchor in anchors:
            yield first, last, anchor, at


def _contexts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The contexts of a text whose anchors are listed beside it, without known later copies."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    seen: dict[bytes, tuple[int, int]] = {}
    for part in (part for batch in batches for part in slices(batch, BLOCK)):
        ends, rows = [0], []
        for id_, text, *listed in zip(*(column.to_pylist() for column in part)):
            for first, last, anchor, at in _cut(text, *listed):
                context = text[first:last + REPEAT]
                if context not in seen or (id_, first) < seen[context]:
                    seen[context] = id_, first
                    rows.append((anchor, first, at - first, context))
            ends.append(len(rows))
            if len(seen) > SEEN:
                seen.clear()
        columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 4, kinds)]
        contexts = pa.StructArray.from_arrays(columns, names=["anchor", "start", "place", "context"])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), contexts)


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each context, the places of its windows that start earlier elsewhere."""
    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, starts, anchors, places = (table[c].to_numpy() for c in ("id", "start", "anchor", "place"))
        group = np.cumsum(np.concatenate([[0], np.diff(anchors) != 0]))
        more = np.flatnonzero(np.bincount(group)[group] > 1)
        found = [[] for _ in ids]
        if len(more):
            contexts = table["context"].take(pa.array(more)).to_pylist()
            text, place = repeated_windows(contexts, ids[more], starts[more], group[more], places[more])
            for row, at in zip(more[text].tolist(), place.tolist()):
                found[row].append(at)
        return pa.record_batch([pa.array(ids), pa.array(starts), pa.array(found, pa.list_(pa.int64()))], ["id", "start", "repeated"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > BLOCK:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if whole:
                yield compare(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if size:
        yield compare(pa.Table.from_batches(held))


def _kept(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for part in (part for batch in batches for part in slices(batch)):
        rows = []
        for text, anchors, frequent, first_here in zip(*(column.to_pylist() for column in part)):
            change = np.zeros(len(text) + 1, np.int64)
            if anchors:
                first_here = {f["start"]: f["repeated"] for f in first_here or ()}
                for first, last, _, _ in _cut(text, anchors, frequent):
                    if first not in first_here:
                        change[first] += 1
                        change[last + REPEAT] -= 1
                    else:
                        for at in first_here[first]:
                            change[first + at] += 1
                            change[first + at + REPEAT] -= 1
            gone = np.cumsum(change)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append({"kept": kept, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans})
        yield pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def _repeated_anchors(texts: DataFrame) -> DataFrame:
    """For each ``id``, the anchors that occur again, and which of them are frequent."""
    spark = texts.sparkSession
    anchors = arrow_function(spark, _anchors, "array<bigint>")
    runs = materialize(
        spark, texts.select("id", anchors("text").alias("anchors")).where(F.size("anchors") > 0), "anchors"
    ).select("id", F.explode("anchors").alias("anchor"))
    again = materialize(
        spark,
        runs.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > OFTEN).alias("often")),
        "anchors",
    )
    return materialize(
        spark,
        runs.join(again, "anchor").groupBy("id").agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(F.when(F.col("often"), F.col("anchor"))).alias("frequent"),
        ),
        "anchors",
    )


def _different_contexts(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """The first occurrence of each context under a listed anchor, sorted by anchor."""
    contexts = arrow_function(
        texts.sparkSession, _contexts, "array<struct<anchor:bigint,start:bigint,place:bigint,context:binary>>"
    )
    return (
        texts.join(listed, "id").select("id", F.explode(contexts("id", "text", "anchors", "frequent")).alias("c"))
        .select("id", "c.*")
        # Contexts move once: this partitioning serves the grouping and the sort.
        .repartition("anchor").groupBy("anchor", "place", "context").agg(F.min(F.struct("id", "start")).alias("first"))
        .select("anchor", "place", "context", "first.id", "first.start").sortWithinPartitions("anchor")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document. Strings
    are judged on the input and never cross documents. Replaces ``text`` by ``kept``, the remaining
    bytes (a cut may fall inside a character), and adds ``n_bytes``, ``n_removed`` and ``n_spans``,
    the number of removed stretches. Null and empty texts have no bytes. Ids should be unique: rows
    that share an id, or have none, are not earlier than each other.
    """
    spark = docs.sparkSession
    texts = docs.select(id_or_lowest().alias("id"), text_or_empty().cast("binary").alias("text"))
    listed = _repeated_anchors(texts)
    different = _different_contexts(texts, listed)
    firsts = different.mapInArrow(_sorted, "id bigint, start bigint, repeated array<bigint>").groupBy("id").agg(
        F.collect_list(F.struct("start", "repeated")).alias("firsts")
    )
    kept = arrow_function(
        spark, _kept, "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>"
    )
    rest = without(docs, "text", "kept", "n_bytes", "n_removed", "n_spans")
    given = [F.col(f"`{c}`") for c in rest.columns]
    marked = listed.join(materialize(spark, firsts, "first-contexts"), "id", "left").withColumnRenamed("id", "__id")
    return (
        docs.select(*given, id_or_lowest().alias("__id"), text_or_empty().cast("binary").alias("__text"))
        .join(marked, "__id", "left")
        .select(*given, kept("__text", "anchors", "frequent", "firsts").alias("__kept")).select(*given, "__kept.*")
    )
