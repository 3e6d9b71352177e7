"""Line de-duplication over levelled, sorted runs of line hashes.

A line's key is the line without white space at its ends and with A-Z in lower case. The index
counts, for every key, the documents that hold it. Batches come in falling order of document ids.
Each is anti-joined with the runs: a key that no run has yet gets its last document there and then.
The batch is then added as a sorted run of level 0; when a level has ``fanout`` runs, they are merged
into one run of the next level, so an index over n batches has about log(n) runs to read. Lines whose
keys are common are removed from all but the last document that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.columns import WORD_GAPS, arrow_function, id_or_lowest, slices, text_or_empty, without
from mailsift.store import materialize

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3
#: Runs per level before they are merged.
FANOUT = 4

_GAPS = WORD_GAPS.encode()


def key_of(line: bytes) -> bytes:
    """A 128-bit hash of the line's key, or no bytes if the key is too short to count."""
    key = line.strip(_GAPS).lower()
    # A code point takes one to four bytes.
    if len(key) < MIN_KEY_CHARS:
        return b""
    if len(key) < 4 * MIN_KEY_CHARS and len(key.decode()) < MIN_KEY_CHARS:
        return b""
    return xxhash.xxh3_128_digest(key)


def line_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct keys of each text."""
    for (texts,) in (part for batch in batches for part in slices((batch,))):
        lines = (text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist())
        keys = [list({key_of(line) for line in own} - {b""}) for own in lines]
        yield pa.array(keys, pa.list_(pa.binary()))


def drop_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the lines whose keys are listed beside it."""
    for texts, dropped in (part for batch in batches for part in slices(batch)):
        rows = []
        for text, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            lines = text.split(b"\n")
            keys = set(keys or ())
            kept = [line for line in lines if key_of(line) not in keys] if keys else lines
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.StructArray.from_arrays(
            [
                pa.array(columns[0], pa.binary()).cast(pa.string()),
                pa.array(columns[1], pa.int64()),
                pa.array(columns[2], pa.int64()),
            ],
            names=["text", "n_lines", "n_dropped"],
        )


@dataclass
class LineIndex:
    """How many documents hold each line key, and the largest document id among them.

    Among all runs, one row of each key has ``last_id``. Batches must come in falling order of ids,
    with rows that share an id in one batch; they count as one document.
    """

    spark: SparkSession
    fanout: int = FANOUT
    levels: list[list[DataFrame]] = field(default_factory=list)

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (id, keys) rows as a sorted run; merge the levels that are full."""
        held = keys.select("id", F.explode("keys").alias("key")).distinct()
        run = held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("last_id"))
        if runs := self._runs():
            known = reduce(DataFrame.unionByName, runs).where("last_id IS NOT NULL").select("key", F.lit(True).alias("known"))
            run = run.join(known, "key", "left").select(
                "key", "n_docs", F.when(F.col("known").isNull(), F.col("last_id")).alias("last_id")
            )
        self._put(run, 0)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        stored = materialize(self.spark, run.sortWithinPartitions("key"), "line-runs")
        self.levels[level].append(stored)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full), level + 1)

    def common(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """The keys that at least so many documents hold, with the last of these documents."""
        return _merged(self._runs()).where(F.col("n_docs") >= min_documents).select("key", "last_id")


def _merged(runs: list[DataFrame]) -> DataFrame:
    union = reduce(DataFrame.unionByName, runs)
    return union.groupBy("key").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id")
    )


def deduplicate_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = FANOUT
) -> DataFrame:
    """Remove lines that many documents share; add ``n_lines`` and ``n_dropped``.

    Keys of at least 20 code points found in ``min_documents`` documents or more lose all their
    lines except in the document with the largest ``doc_id``. Remaining lines are joined by line
    feeds; a text that loses all its lines becomes empty. The count needs every document, so all
    batches are added to the index before any line is removed.

    Null and empty texts are one empty line. Rows without ``doc_id`` count as one document with
    an id below all others, and rows that share an id as one document. Other columns stay;
    columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    keys_of = arrow_function(spark, line_keys, "array<binary>")
    kept_of = arrow_function(spark, drop_lines, "struct<text:string,n_lines:bigint,n_dropped:bigint>")
    ids = docs.select(id_or_lowest().alias("id"), text_or_empty().alias("text"))
    cuts = ids.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    keys = materialize(
        spark,
        ids.select(
            "id", keys_of("text").alias("keys"),
            # The highest ids make up batch 0.
            reduce(add, [(F.col("id") <= cut).cast("int") for cut in cuts], F.lit(0)).alias("batch"),
        ).where(F.size("keys") > 0),
        "line-keys", partition_by=["batch"],
    )
    index = LineIndex(spark)
    for batch in range(batches):
        index.add(keys.where(F.col("batch") == batch))

    # Stored, so that the join deals out its rows anew and can split a very common key.
    common = materialize(spark, index.common(min_documents), "common-lines")
    dropped = (
        keys.select("id", F.explode("keys").alias("key"))
        .join(common, "key")
        .where(F.col("id") < F.col("last_id"))
        .groupBy(F.col("id").alias("__id")).agg(F.collect_set("key").alias("__keys"))
    )
    rest = without(docs, "n_lines", "n_dropped")
    columns = [
        F.col("__kept.text").alias(c) if c.lower() == "text" else F.col(f"`{c}`")
        for c in rest.columns
    ]
    return (
        rest.withColumn("__id", id_or_lowest())
        .join(dropped, "__id", "left")
        .withColumn("__kept", kept_of(text_or_empty(), F.col("__keys")))
        .select(*columns, "__kept.n_lines", "__kept.n_dropped")
    )
