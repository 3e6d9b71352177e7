import numpy as np

from mailsift.operators.embedding import embed, with_tokens
from mailsift.sources import tables


def _docs(spark):
    # Made-up bodies: known and unknown words, repeats, empty and whitespace-only texts.
    rows = [(1, "win cash win"), (2, "zzz-unknown"), (3, ""), (4, "   "), (5, "cash"),
            (6, "the cash !")]
    return with_tokens(spark.createDataFrame(rows, "mail_id long, body string"), "body")


def _vectors(spark):
    rows = [("win", 2, [1.0, 0.0]), ("cash", 2, [0.0, 2.0]), ("!", 2, [4.0, 4.0]),
            ("cash", 2, [0.0, 2.0])]  # a repeated row is a copy
    return spark.createDataFrame(rows, "word string, dim int, vector array<float>")


EXPECTED = {1: [2 / 3, 2 / 3], 2: [0.0, 0.0], 3: [0.0, 0.0], 4: [0.0, 0.0], 5: [0.0, 2.0],
            6: [2.0, 3.0]}


def test_broadcast_kernel(spark):
    got = {r.mail_id: r.features for r in embed(_docs(spark), _vectors(spark), 2).collect()}
    for k, v in EXPECTED.items():
        assert np.allclose(got[k], v), k


def test_join_plan_for_large_models(spark):
    got = {r.mail_id: r.features for r in
           embed(_docs(spark), _vectors(spark), 2, key="mail_id", max_broadcast_bytes=0)
           .collect()}
    for k, v in EXPECTED.items():
        assert np.allclose(got[k], v), k


def test_both_plans_agree_on_corpus(spark, sf_mid):
    docs = with_tokens(tables.mails(spark, sf_mid).where("body IS NOT NULL"), "body")
    wv = tables.word_vectors(spark, sf_mid)
    a = {r.mail_id: r.features for r in embed(docs, wv, 32).select("mail_id", "features")
         .collect()}
    b = {r.mail_id: r.features for r in
         embed(docs, wv, 32, key="mail_id", max_broadcast_bytes=0)
         .select("mail_id", "features").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k], atol=1e-12)
