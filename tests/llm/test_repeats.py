import hashlib
import random

import pytest

from mailsift.llm import repeats
from mailsift.llm.repeats import remove_repeats


def expected(rows):
    """Mark every byte of every 100-byte string seen before, in order of ids."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choices("abcdé fgh漢 ", k=n))
    passages = [prose(n) for n in (90, 99, 100, 101, 130, 170, 400, 1500)]
    texts = [None, "", "x", "ab" * 300, "ab" * 40, "a" * 5000, "a" * 101, prose(30000)]
    for _ in range(80):
        texts.append("".join(prose(rng.randint(0, 150)) + rng.choice(passages) for _ in range(rng.randint(0, 3))) + prose(20))
    texts += [texts[20], texts[20], texts[30][50:400], texts[7][1000:1100] + texts[7]]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_bytes int")
    out = remove_repeats(docs).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in out)
    assert got == expected(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(map(str, range(200)))
    rows = spark.createDataFrame([(None, text), (1, text), (2, None)], schema)
    assert {r.doc_id: r.n_removed for r in remove_repeats(rows).collect()} == {None: 0, 1: len(text), 2: 0}


def test_phrase_in_many_surroundings(spark, monkeypatch):
    """A phrase shorter than a window gives nearly every text a context of its own."""
    monkeypatch.setattr(repeats, "OFTEN", 20)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrase, longer = prose(90), prose(130)
    texts = [prose(120) + phrase + prose(120) for _ in range(150)]
    texts += [prose(60) + longer + prose(60) for _ in range(60)]
    texts += [texts[3], texts[7][100:260], texts[9][40:] + texts[9][:200], texts[160], "a" * 400]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = remove_repeats(docs).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest()) for r in out)
    assert got == expected(rows)
    encoded = docs.selectExpr("doc_id AS id", "cast(text AS binary) AS text")
    contexts = repeats._different_contexts(encoded, repeats._repeated_anchors(encoded))
    assert max(r["count"] for r in contexts.groupBy("anchor").count().collect()) <= 20
