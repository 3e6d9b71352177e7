"""Fixity audit of web archives with Merkle trees.

A record's hash covers its offset and bytes. Records are gathered by ranges of offsets, ranges by
larger ranges, up to one root per archive, and each range's hash covers its children in order.
Replicas with equal roots are equal; below unequal roots, only ranges that differ are opened, so
an audit of mostly sound archives reads few rows beyond the roots. A lost record changes its own
range only, as offsets don't depend on the records before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.store import materialize

#: Bytes of the lowest ranges, and how many ranges make one of the next level.
RANGE_BYTES = 1 << 16
FANOUT = 16
ARCHIVE_RECORDS = 500


def archive_pages(pages: DataFrame) -> DataFrame:
    """Web pages as WARC records: ``archive, offset, record``.

    ``pages`` has ``page_id, url, html``. An archive holds the pages of 500 ids in a row, ordered
    by id, url and text. Nulls are written as empty; pages without an id share archive -1.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), text("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), text("url"), F.lit("\r\nContent-Length: "),
        F.octet_length(text("html")).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / ARCHIVE_RECORDS), F.lit(-1)).cast("long").alias("archive"),
        "page_id", F.concat(head, text("html"), F.lit("\r\n\r\n")).cast("binary").alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select(
        "archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record"
    )


def merkle_tree(records: DataFrame) -> DataFrame:
    """All nodes of the archives' trees: ``archive, level, place, n_bytes, hash``.

    Level 0 holds the records, placed by their offsets; null records are empty, and records
    repeated at one offset are all part of the range above. The highest level holds the roots.
    """
    spark = records.sparkSession
    record = F.coalesce("record", F.lit(b""))
    leaves = records.select(
        "archive", F.lit(0).alias("level"), F.col("offset").cast("long").alias("place"),
        F.octet_length(record).cast("long").alias("n_bytes"),
        F.sha2(F.concat(F.encode(F.concat(F.col("offset").cast("string"), F.lit(":")), "UTF-8"), record), 256).alias("hash"),
    )
    tree = level = materialize(spark, leaves, "merkle")
    last = level.agg(F.max("place")).first()[0] or 0
    width, number = RANGE_BYTES, 0
    while True:
        number += 1
        level = materialize(spark, _ranges(level, width, number), "merkle")
        tree, last = tree.unionByName(level), last // width
        if last == 0:
            return tree
        width = FANOUT


def _ranges(below: DataFrame, width: int, level: int) -> DataFrame:
    place = F.floor(F.col("place") / width).cast("long")
    children = F.sort_array(F.collect_list(F.struct("place", "hash")))
    return below.groupBy("archive", place.alias("place")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.sha2(F.to_json(children), 256).alias("hash")
    ).select("archive", F.lit(level).alias("level"), "place", "n_bytes", "hash")


def compare_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """The records that differ between two archives' trees.

    Returns ``archive, offset, n_bytes, problem``: ``changed``, ``missing`` from the other replica
    or ``added`` there; ``n_bytes`` is the first replica's, or the other's for added records.
    """
    spark = one.sparkSession
    top = max(t.agg(F.max("level")).first()[0] or 0 for t in (one, other))
    open_ranges = None
    for level in range(top, -1, -1):
        width = FANOUT if level else RANGE_BYTES
        sides = [
            tree.where(F.col("level") == level).groupBy("archive", "place").agg(
                # One hash in all cases but for records repeated at one offset.
                F.concat_ws(",", F.sort_array(F.collect_list("hash"))).alias(f"{name}_hash"),
                F.sum("n_bytes").alias(f"{name}_bytes"),
            ) for tree, name in ((one, "one"), (other, "other"))
        ]
        if open_ranges is not None:
            parent = F.floor(F.col("place") / width).cast("long")
            sides = [
                s.withColumn("parent", parent).join(open_ranges, ["archive", "parent"], "left_semi").drop("parent")
                for s in sides
            ]
        differ = sides[0].join(sides[1], ["archive", "place"], "full").where(
            ~F.col("one_hash").eqNullSafe(F.col("other_hash"))
        )
        differ = materialize(spark, differ, "fixity")
        open_ranges = differ.select("archive", F.col("place").alias("parent"))
    problem: Column = F.when(F.col("other_hash").isNull(), "missing").when(F.col("one_hash").isNull(), "added")
    return differ.select(
        "archive", F.col("place").alias("offset"), F.coalesce("one_bytes", "other_bytes").alias("n_bytes"),
        problem.otherwise("changed").alias("problem"),
    )
