"""Near-duplicate documents: BagMinHash bands propose pairs, exact multiset overlap decides.

Texts with the same words are one node, however many documents hold it. Nodes that share a band
form a bucket. First each bucket's smallest node is compared with all others, which joins most
groups of near copies at a cost of one comparison per node. Buckets that still hold several
components are then cut into blocks of bounded size; every two blocks that differ in component are
compared exactly and whole in one task, which returns no pairs but only the links that join
components. So no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.bag_minhash import WordHashes, band_keys, shingles, signatures, similarity
from mailsift.llm.columns import NO_ID, arrow_function, id_or_lowest, slices, text_or_empty
from mailsift.llm.components import components
from mailsift.store import materialize

MIN_SIMILARITY = 0.8
#: Shingles whose signatures are computed at once.
BLOCK = 1 << 16
#: Shingles in a block of a bucket; a text counts as ``LEAST`` more than it has.
PART, LEAST = 1 << 18, 256
#: Shingles whose overlap is counted at once.
WIDTH = 1 << 12


def _name(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words))


def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = WordHashes()
    for (texts,) in (part for batch in batches for part in slices((batch,))):
        names, sizes, bands, block = [], [], [], []
        for text in texts.to_pylist():
            words = text.lower().split()
            names.append(_name(words))
            block.append(shingles(words, known))
            sizes.append(len(block[-1]))
            if sum(map(len, block)) > BLOCK:
                bands.extend(band_keys(signatures(block)))
                block = []
        if block:
            bands.extend(band_keys(signatures(block)))
        yield pa.StructArray.from_arrays(
            [pa.array(names, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["node", "size", "bands"],
        )


def _vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Sorted shingle hashes, repeats included; 32 bits tell the shingles of two texts apart."""
    known = WordHashes()
    for (texts,) in (part for batch in batches for part in slices((batch,))):
        vectors = []
        for text in texts.to_pylist():
            own = (shingles(text.lower().split(), known) >> np.uint64(32)).astype(np.uint32)
            vectors.append(np.sort(own).tobytes())
        yield pa.array(vectors, pa.binary())


def _similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pairs in batches:
        sides = ((np.frombuffer(x.as_py(), np.uint32) for x in pair) for pair in zip(*pairs))
        yield pa.array([similarity(*side) for side in sides], pa.float64())


def overlaps(vectors: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of every two of some sorted multisets."""
    sizes = np.array([len(v) for v in vectors])
    owner, values = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(vectors)
    # With its repeats numbered, a multiset overlaps others as a set does.
    new = np.concatenate([[True], (np.diff(values) != 0) | (np.diff(owner) != 0)])
    place = np.arange(len(values))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    _, item, count = np.unique(
        values.astype(np.uint64) << np.uint64(32) | repeat.astype(np.uint64), return_inverse=True, return_counts=True
    )
    column = np.cumsum(count > 1) - 1
    shared = np.flatnonzero(count[item] > 1)
    shared = shared[np.argsort(item[shared], kind="stable")]
    owner, item = owner[shared], column[item[shared]]
    both = np.zeros((len(sizes), len(sizes)))
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, WIDTH):
        some = slice(*np.searchsorted(item, [low, low + WIDTH]))
        held = np.zeros((len(sizes), WIDTH), np.float32)
        held[owner[some], item[some] - low] = 1
        both += held @ held.T
    np.fill_diagonal(both, sizes)
    return both / (sizes[:, None] + sizes - both)


def _joined(nodes: pa.Table) -> pa.Table:
    """Links that join the components of some nodes wherever two nodes are similar."""
    component = nodes["component"].combine_chunks().dictionary_encode().indices.to_numpy()
    near = overlaps([np.frombuffer(v, np.uint32) for v in nodes["vector"].to_pylist()]) >= MIN_SIMILARITY
    near |= component[:, None] == component
    label, before = np.arange(len(component)), None
    while not np.array_equal(label, before):
        before = label
        label = np.where(near, label, len(label)).min(1)
        label = label[label]
    first = np.unique(component, return_index=True)[1]
    first = first[label[first] != first]
    names = nodes["node"].combine_chunks()
    return pa.table({"a": names.take(pa.array(label[first])), "b": names.take(pa.array(first))})


def _blocks(buckets: DataFrame) -> DataFrame:
    """The nodes of every two blocks of a bucket that hold more than one component.

    ``buckets`` has ``key``, ``node``, ``size`` and ``component``. Nodes of one component lie
    together, so most blocks of a large component need no comparison with each other.
    """
    parts = buckets.groupBy("key", "component").agg(F.sum(F.col("size") + LEAST).alias("weight"))
    bucket = Window.partitionBy("key")
    before = bucket.orderBy("component").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "key", "component", "weight", F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("begin"),
        F.count("*").over(bucket).alias("parts"),
    ).where("parts > 1")
    at = F.col("begin") + F.pmod(F.xxhash64("node"), F.col("weight"))
    placed = materialize(
        buckets.sparkSession,
        buckets.join(parts, ["key", "component"]).select(
            "key", "component", "node", F.floor(at / PART).alias("block")
        ),
        "blocks",
    )
    blocks = placed.groupBy("key", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    side = lambda name: blocks.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("block", "low", "high")])
    pairs = side("a").join(side("b"), "key").where(
        "a_block <= b_block and least(a_low, b_low) < greatest(a_high, b_high)"
    )
    return pairs.select(
        "key", "a_block", "b_block", F.explode(F.array_distinct(F.array("a_block", "b_block"))).alias("block")
    ).join(placed, ["key", "block"])


def _row_key() -> list[Column]:
    """``id`` and ``digest``, which only rows with the same id and text share."""
    return [id_or_lowest().alias("id"), F.unhex(F.md5(text_or_empty().cast("binary"))).alias("digest")]


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the multisets of their five-word shingles, in lower case, have a
    weighted Jaccard similarity of 0.8 or more; a group is everything linked directly or through
    others, and ``group_id`` is its smallest ``doc_id``. Texts of fewer than five words are linked
    to texts of the same words only. Null and empty texts are copies of each other. Rows without
    ``doc_id`` keep it null and count as the lowest id; repeated rows are copies.
    """
    rows, linked = _components(docs)
    smallest = linked.groupBy("component").agg(F.min("id").alias("group_id"))
    named = linked.join(smallest, "component").select("node", "group_id")
    named = materialize(docs.sparkSession, named, "text-groups")
    real = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return rows.select("id", "node").join(named, "node").select(
        real("id").alias("doc_id"), real("group_id").alias("group_id")
    )


def _components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The node of each row, and each node's component with the lowest row key that has its text."""
    spark = docs.sparkSession
    texts = docs.select(*_row_key(), text_or_empty().alias("text"))
    signed = arrow_function(spark, _signed, "struct<node:binary,size:bigint,bands:array<bigint>>")
    rows = materialize(spark, texts.select("id", "digest", signed("text").alias("s")).select("id", "digest", "s.*"), "signatures")
    nodes = materialize(spark, rows.groupBy("node").agg(
        F.min(F.struct("id", "digest")).alias("row"), F.first("size").alias("size"), F.first("bands").alias("bands")
    ).select("node", "row.*", "size", "bands"), "text-nodes")

    entries = nodes.where("size > 0").select("node", "size", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    buckets = materialize(spark, entries.join(shared, "key"), "buckets")
    compared = nodes.join(buckets.select("node").distinct(), "node").select("id", "digest", "node")
    measured = arrow_function(spark, _vectors, "binary")
    vectors = materialize(
        spark,
        # Rows may share an id, so the text must be the node's too.
        texts.join(compared, ["id", "digest"]).select("node", measured("text").alias("vector"))
        .dropDuplicates(["node"]),
        "shingle-vectors",
    )
    side = lambda name: vectors.select(F.col("node").alias(name), F.col("vector").alias(f"{name}_vector"))
    similar = arrow_function(spark, _similar, "double")
    leaders = buckets.groupBy("key").agg(F.min(F.struct("node", "size")).alias("lead"))
    others = buckets.join(leaders, "key").where("node <> lead.node")
    pairs = (
        # Sizes too far apart rule out the similarity.
        others.where(F.least("size", "lead.size") >= MIN_SIMILARITY * F.greatest("size", "lead.size"))
        .select(F.col("lead.node").alias("a"), F.col("node").alias("b")).distinct()
    )
    links = materialize(
        spark,
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(similar("a_vector", "b_vector") >= MIN_SIMILARITY).select("a", "b"),
        "links",
    )
    known = components(links)
    rest = others.select("key", "node", "size").join(known, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    more = (
        _blocks(rest).join(vectors, "node").groupBy("key", "a_block", "b_block")
        .applyInArrow(_joined, "a binary, b binary")
    )
    # The known components are flat already and stand for their links.
    stars = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    labels = components(stars.unionByName(materialize(spark, more, "links")))

    linked = nodes.select("node", "id", "digest").join(labels, "node", "left")
    return rows, linked.withColumn("component", F.coalesce("component", "node"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the lowest id.

    Rows without ``doc_id`` count as the lowest id. Of repeated rows one stays.
    """
    _, linked = _components(docs.select("doc_id", "text"))
    first = linked.groupBy("component").agg(F.min(F.struct("id", "digest")).alias("__row")).select("__row")
    return (
        docs.withColumn("__row", F.struct(*_row_key())).join(first, "__row", "left_semi")
        .dropDuplicates(["__row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    )
