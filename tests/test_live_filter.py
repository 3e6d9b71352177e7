import datetime as dt
import json
import os

import pytest

from mailsift.operators import naive_bayes
from mailsift.plans import streams, streams_sql
from mailsift.sources.tables import MAIL_LINES
from mailsift.streaming.live_filter import LiveFilter
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    assert_matches_sql(streams.run_live_filter(spark, tables_dir), tables_dir, streams_sql.RUN_LIVE_FILTER, ["day"])


def day(n):
    return dt.date(2026, 3, n)


def deliver(spark, folder, name, lines):
    """A feed file of lines (id, stream, day of March, [(body, class), ...])."""
    sent = [dt.datetime(2026, 3, n, 12, tzinfo=dt.timezone.utc) for _, _, n, _ in lines]
    values = [json.dumps([["", *record] for record in records]) for *_, records in lines]
    known = {"line_id": [x[0] for x in lines], "stream": [x[1] for x in lines], "received_at": sent, "sent_at": sent, "value": values}
    rows = list(zip(*(known[f.name] for f in MAIL_LINES)))
    spark.createDataFrame(rows, MAIL_LINES).coalesce(1).write.parquet(f"{folder}/mail_lines_{name}.parquet")


# Invented mails.
FIRST = (1, "train", 1, [("win cash win", "spam"), ("memo cash", "ham")])
SECOND = (2, "test", 2, [("win", "spam"), ("memo", "ham"), ("memo new", "spam")])
THIRD = (3, "train", 2, [("plan", "ham")])
FOURTH = (4, "test", 3, [("plan", "ham"), ("cash", "ham")])


def figures(result):
    return {r.day: (r.n_known, r.n_terms, r.tn, r.fp, r.fn, r.tp) for r in result.collect()}


WHOLE = {day(2): (2, 3, 2, 0, 1, 1), day(3): (3, 4, 2, 0, 0, 0)}


@pytest.mark.parametrize("order", [[[FIRST, SECOND, THIRD, FOURTH]], [[FIRST], [SECOND, THIRD], [FOURTH, FIRST]], [[FOURTH, THIRD], [SECOND], [FIRST]]],
                         ids=["at once", "day by day, one line again", "backwards"])
def test_figures_do_not_depend_on_arrival(spark, tmp_path, order):
    for i, lines in enumerate(order):
        deliver(spark, tmp_path / "feed", str(i), lines)
        # Each start goes on from what the last one saved.
        service = LiveFilter(spark, str(tmp_path / "feed"), str(tmp_path / "root"), "spam")
        result = service.run()
    assert figures(result) == WHOLE
    assert service.predictions().count() == 4 + 2
    weights = {r.term: r.weight for r in service.filter_of(day(2)).weights().collect()}
    want = naive_bayes.fit(spark.createDataFrame([(1.0, ["win", "cash", "win"]), (0.0, ["memo", "cash"])], "label double, stop_tokens array<string>"))
    assert weights == {r.term: r.weight for r in want.weights().collect()}


def test_nothing_is_judged_before_both_labels_are_known(spark, tmp_path):
    deliver(spark, tmp_path / "feed", "0", [(1, "train", 1, [("memo", "ham")]), (2, "test", 2, [("memo", "ham")])])
    service = LiveFilter(spark, str(tmp_path / "feed"), str(tmp_path / "root"))
    assert service.run().count() == 0
    with pytest.raises(LookupError):
        service.filter_of(day(9))
