import numpy as np

from mailsift.operators import sketches
from mailsift.plans import sketches as plans
from mailsift.plans.corpus_sql import TOKENS_CTE
from tests.compare import duck


def _exact(sf_mid):
    sql = (f"WITH {TOKENS_CTE} SELECT s.label, u.t FROM stopped s, unnest(s.stop_tokens) "
           "AS u(t) WHERE s.split = 'train'")
    _c, rows = duck(sf_mid, sql)
    return rows


def test_heavy_hitters_within_bounds(spark, sf_mid):
    rows = _exact(sf_mid)
    counts = {}
    for _l, t in rows:
        counts[t] = counts.get(t, 0) + 1
    total = len(rows)
    got = {r.term: r.est_n for r in plans.approx_term_frequencies(spark, sf_mid).collect()}
    assert len(got) == min(1000, len(counts))
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * total
    ranked = sorted(counts.values(), reverse=True)
    n1000 = ranked[min(999, len(ranked) - 1)]
    must = [t for t, n in counts.items() if n > n1000 + 0.002 * total]
    assert all(t in got for t in must)


def test_heavy_hitters_under_skew_with_few_counters(spark):
    rng = np.random.default_rng(0)
    # Made-up token lists: one hot token holds about a third of all occurrences.
    docs = []
    for i in range(400):
        toks = ["hot"] * 5 + [f"w{int(x)}" for x in rng.zipf(1.3, size=10) % 3000]
        docs.append((i, toks))
    df = spark.createDataFrame(docs, "mail_id long, stop_tokens array<string>").repartition(6)
    exact = {}
    for _i, toks in docs:
        for t in toks:
            exact[t] = exact.get(t, 0) + 1
    total = sum(exact.values())
    got = {r.term: r.est_n for r in sketches.heavy_hitters(df, top=20, counters=200).collect()}
    assert "hot" in got
    for t, est in got.items():
        assert abs(exact[t] - est) <= 2 * total / 201


def test_equally_frequent_tokens_are_listed(spark):
    docs = [(i, [f"t{i}"]) for i in range(12_000)]
    df = spark.createDataFrame(docs, "mail_id long, stop_tokens array<string>")
    assert sketches.heavy_hitters(df, top=1000).count() == 1000


def test_empty_token_is_a_token(spark):
    df = spark.createDataFrame([(1.0, ["a", ""])], "label double, stop_tokens array<string>")
    assert [round(r.est_distinct) for r in sketches.distinct_tokens(df).collect()] == [2, 2]


def test_distinct_tokens_within_two_percent(spark, sf_mid):
    rows = _exact(sf_mid)
    exact = {None: len({t for _l, t in rows})}
    for lab in (0.0, 1.0):
        exact[lab] = len({t for l, t in rows if l == lab})
    got = {r.label: r.est_distinct for r in plans.approx_distinct_tokens(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v
