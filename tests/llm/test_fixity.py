from pyspark.sql import functions as F

from mailsift.llm.fixity import archive_pages, compare_replicas, merkle_tree

PAGES = "page_id long, url string, html string, record int"


def test_locates_damage_and_nothing_else(spark):
    rows = [(i, f"u{i}", "<p>é" * (i * 37 % 900), 1) for i in range(1500)]
    rows += [(7, "u7", "x", 1), (7, "u7", "x", 1), (None, None, None, 1), (5000, "big", "y" * 3_000_000, 1), (5001, "after", "z", 1)]
    records = archive_pages(spark.createDataFrame(rows, PAGES))
    all_rows = records.collect()
    ends = {}
    for r in sorted(all_rows, key=lambda r: (r.archive, r.offset)):
        assert r.offset == ends.get(r.archive, 0)
        ends[r.archive] = r.offset + len(r.record)
    tree = merkle_tree(records)
    assert compare_replicas(tree, merkle_tree(records)).count() == 0

    # Damage made up for the test: two records changed, one lost, one archive gone, one record added.
    ordered = sorted(all_rows, key=lambda r: (r.archive, r.offset))
    changed, lost = {(r.archive, r.offset) for r in (ordered[5], ordered[-1])}, (ordered[40].archive, ordered[40].offset)
    replica = [
        (r.archive, r.offset, bytes(r.record) + b"!" if (r.archive, r.offset) in changed else bytes(r.record))
        for r in all_rows if (r.archive, r.offset) != lost and r.archive != 2
    ] + [(77, 0, None)]
    replica = spark.createDataFrame(replica, "archive long, offset long, record binary")
    got = {(r.archive, r.offset): r.problem for r in compare_replicas(tree, merkle_tree(replica)).collect()}
    expected = {c: "changed" for c in changed} | {lost: "missing", (77, 0): "added"}
    assert got == expected | {(r.archive, r.offset): "missing" for r in all_rows if r.archive == 2}


def test_empty_archives(spark):
    none = archive_pages(spark.createDataFrame([], PAGES))
    some = none.unionByName(spark.range(1).select(F.lit(1).cast("long").alias("archive"), F.lit(0).cast("long").alias("offset"), F.lit(b"a").alias("record")))
    assert compare_replicas(merkle_tree(none), merkle_tree(none)).count() == 0
    assert [r.problem for r in compare_replicas(merkle_tree(some), merkle_tree(none)).collect()] == ["missing"]
