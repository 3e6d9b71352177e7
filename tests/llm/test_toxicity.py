import random
from zlib import crc32

import numpy as np

from mailsift.llm import toxicity
from mailsift.llm.convolution import BLOCK_WORDS, Classifier, Learner, WordCodes, word_codes


def made_up(n=600):
    """Invented word soup; a third of the texts has words of an invented insult."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    docs, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), "zorkel" + rng.choice(["", "s", "ing", "ation"]))
        docs.append((i, " ".join(text), "xx" if i % 2 else None, 0.5))
        labels.append((i, 1 if i % 3 == 0 else 0))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = made_up()
    odd = [(None, "no id", "xx", 0.0), (9000, None, "xx", 0.0), (9001, "", None, 0.0), (3, docs[3][1], "xx", 0.0),
           (9002, "word " * (2 * BLOCK_WORDS) + "zorkels", "yy", 0.0)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, SCORE double")
    marks = spark.createDataFrame(labels + [(9001, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(frame, marks, steps=150)
    out = toxicity.score(frame, model).select("*", toxicity.held_out().alias("held_out")).collect()
    assert len(out) == len(docs) + len(odd)
    truth = dict(labels)
    unseen = [r for r in out if r.held_out and r.doc_id in truth]
    assert all((crc32(str(r.doc_id).encode()) % 5 == 0) == r.held_out for r in out if r.doc_id is not None)
    assert np.mean([r.rejected == (truth[r.doc_id] == 1) for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in out)
    assert next(r.rejected for r in out if r.doc_id == 9002)  # its last word decides


def test_every_labelled_document_is_learnt_from(spark):
    """However long the texts are, and however many. The words are invented."""
    docs = [(i, "word " * 20_001 + ("zorkel" if i % 3 == 0 else "fine"), "xx") for i in range(60)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(frame, toxicity.fit(frame, marks, steps=40)).collect()}
    assert min(scores[i] for i in range(0, 60, 3)) > max(s for i, s in scores.items() if i % 3)

    # Both labels come up in every batch, and no text is left out.
    seen = []
    learner = Learner.start()
    learner.step = lambda texts, labels: seen.append(([int(t[0]) for t in texts], labels.mean()))
    learner.learn((np.array([i], np.uint32), int(i % 10 == 0)) for i in range(5000))
    assert {i for texts, _ in seen for i in texts} == set(range(5000))
    assert all(share == 0.5 for _, share in seen[1:-1])


def test_without_labels_or_documents(spark):
    frame = spark.createDataFrame([(1, "a b", "xx")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    out = toxicity.score(frame, toxicity.fit(frame, none)).collect()
    assert out[0].score == 0.5
    assert toxicity.score(frame.limit(0), toxicity.fit(frame, none)).count() == 0


def test_blocks_do_not_change_answers():
    model, codes = Classifier.start(), WordCodes()
    texts = [word_codes(t, codes) for t in ("", "a", "a b c d e f " * 20000, "x y")]
    whole = np.concatenate([np.maximum(model.highest([t]) + model.bias, 0) @ model.weights for t in texts])
    assert np.allclose(model.logits(texts), whole, atol=1e-5)
