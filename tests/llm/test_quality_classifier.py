import random

import numpy as np

from mailsift.llm import positive_unlabelled, quality_classifier
from mailsift.llm.quality_classifier import WordShapes, features, held_out


def made_up(n=900):
    """Invented texts; every third is full of capitals, symbols or one repeated phrase."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 120))
        if i % 3 == 0:
            text = [[w.upper() + "!" for w in text], [w + "$$" for w in text], text[:2] * 40][i // 3 % 3]
        docs.append((i, " ".join(text), "old"))
        if i % 2:
            labels.append((i, 0 if i % 3 == 0 else 1))
    return docs, labels


def test_the_prior_and_the_risk_need_no_negative_labels():
    rng = np.random.default_rng(3)
    good, bad = rng.normal(0, 1, (4000, 3)), rng.normal(0, 1, (4000, 3)) + [3, 0, 0]
    unlabelled = np.concatenate([good[:1400], bad[:600]])
    rng.shuffle(unlabelled)
    prior = positive_unlabelled.estimate_prior(good[2000:], unlabelled)
    assert abs(prior - 0.7) < 0.08
    model = positive_unlabelled.train(good[2000:], unlabelled, prior)
    # The best possible classifier is right in about 94 % of cases.
    assert (model.logits(good[1400:2000]) > 0).mean() > 0.9
    assert (model.logits(bad[1000:]) < 0).mean() > 0.8


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_up()
    odd = [(None, "a text without an id", "old"), (5000, None, "old"), (5001, "", "old"), (1, docs[1][1], "old")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, score string").repartition(6)
    marks = spark.createDataFrame(labels + [(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.fit(frame, marks)
    found = quality_classifier.score(frame, model)
    assert found.columns == ["doc_id", "text", "score"] and found.count() == len(docs) + 4
    rows = found.where(held_out()).where("doc_id < 5000").collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows]
    assert len(rows) > 100 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_labels_of_held_out_documents_change_nothing(spark):
    docs, labels = made_up(300)
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    turned = marks.where(held_out()).selectExpr("doc_id", "1 - quality AS quality").union(marks.where(~held_out()))
    first, second = (quality_classifier.fit(frame, m) for m in (marks, turned))
    assert all((a == b).all() for a, b in zip(first.layers, second.layers))


def test_tables_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for frame in (docs, docs.limit(0)):
        model = quality_classifier.fit(frame, none)
        assert [r.score for r in quality_classifier.score(frame, model).collect()] == [0.5] * frame.count()


def test_long_texts_count_whole():
    text = "word " * 300_000
    assert features(text + "X9 " * 300_000, WordShapes())[quality_classifier.SHAPES] > 0.99
    assert not np.array_equal(features(text, WordShapes()), features(text + "X9 " * 300_000, WordShapes()))
    assert features("z" * 3_000_000, WordShapes()).max() > 1000
