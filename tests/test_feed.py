import os

import pytest
from pyspark.sql import functions as F

from mailsift.plans import feed, feed_sql
from mailsift.sources import feed as feed_source
from tests.compare import assert_matches_sql

CASES = [
    (feed.decode_feed, feed_sql.DECODE_FEED, ["line_id", "pos"]),
    (feed.feed_batch_summary, feed_sql.FEED_BATCH_SUMMARY, ["day", "stream"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_job_matches_sql(spark, data_root, job, sql, key, scale):
    tables_dir = os.path.join(data_root, scale)
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, key)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    df = feed.quarantine_feed(spark, tables_dir)
    assert_matches_sql(df, tables_dir, feed_sql.QUARANTINE_FEED, ["line_id", "pos"])


def test_accepted_plus_rejected_cover_all_records(spark, sf_mid):
    lines = feed_source.parse_lines(
        feed_source.distinct_lines(
            spark.read.parquet(os.path.join(sf_mid, "mail_lines.parquet"))
        )
    )
    total = lines.select(F.sum(F.coalesce(F.size("records"), F.lit(0)))).first()[0]
    acc = feed_source.accepted_records(lines).count()
    rej = feed_source.rejected_records(lines).where(F.col("pos").isNotNull()).count()
    assert acc + rej == total


LINES = [
    # Made-up feed lines covering each decoding outcome.
    (1, '[["s","b","spam"]]', [("b", "spam")], []),
    (2, '[[1,2,"ham","x"]]', [("2", "ham")], []),
    (3, '[["s",null,"ham"]]', [], ["null_body"]),
    (4, '[["s"]]', [], ["short_record"]),
    (5, "[null]", [], ["null_record"]),
    (6, "oops", [], ["malformed_line"]),
    (7, '{"0":{"a":"b"}}', [], ["malformed_line"]),
    (8, "[]", [], []),
    (9, "null", [], ["malformed_line"]),
    (10, '[["s","b"," Spam "],["s","b","unknown"],["s","b",null]]', [("b", "spam")],
     ["bad_class", "bad_class"]),
    (11, '[["s","b","spam"],["c"', [], ["malformed_line"]),
    (12, '[["1.0",1.50,"ham"],["a \\"2.5",-1e3,"ham"],["s",{"a": 1.5},"ham"],["s","3.10 \\\\","ham"]]',
     [("1.50", "ham"), ("-1e3", "ham"), ('{"a":1.5}', "ham"), ("3.10 \\", "ham")], []),
    (13, '[["s",01.5,"ham"]]', [], ["malformed_line"]),
]


def test_decoding_outcomes(spark):
    from datetime import datetime

    ts = datetime(2026, 3, 1)
    rows = [(i, "train", ts, ts, v) for i, v, _, _ in LINES]
    rows.append(rows[0])  # a redelivered copy counts once
    df = spark.createDataFrame(
        rows, "line_id long, stream string, sent_at timestamp, received_at timestamp, value string"
    )
    acc = {r.line_id: [] for r in df.collect()}
    for r in feed_source.decode(df).orderBy("line_id", "pos").collect():
        acc[r.line_id].append((r.body, r["class"]))
    rej = {r.line_id: [] for r in df.collect()}
    for r in feed_source.quarantine(df).orderBy("line_id", "pos").collect():
        rej[r.line_id].append(r.reason)
    for i, _, want_acc, want_rej in LINES:
        assert acc[i] == want_acc, i
        assert rej[i] == want_rej, i


@pytest.mark.parametrize("value,n_records", [
    # Made-up feed lines.
    ('[["s","b","spam"]]', 1), ('[]', 0), ('[null]', 1), ('null', None), ('{"a":1}', None), (None, None),
    ('[["s","b","spam"]] tail', None), ('[["s","b","spam"]],[["s","b","ham"]]', None),
    ('[["s","b","spam"]]]', None), ('[["s","b","spam"]]] junk', None), ('[["s","b","spam"]]}', None),
    ('[["s","b","spam"]],', None), ('[["s","b","spam"]]},{"v":[]', None), ('[["s","b","spam"]],"w":[]', None),
    ("[['s','b','spam']]", None), ('[["s",NaN,"spam"]]', None), ('[["s","b"', None), ("", None),
])
def test_only_valid_json_arrays_are_read(spark, value, n_records):
    lines = spark.createDataFrame([(1, value)], "line_id long, value string")
    records = feed_source.parse_lines(lines).first().records
    assert (None if records is None else len(records)) == n_records
