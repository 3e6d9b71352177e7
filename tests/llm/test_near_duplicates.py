import random
from collections import Counter

import numpy as np

from mailsift.llm import bag_minhash, near_duplicates
from mailsift.llm.components import components
from mailsift.llm.near_duplicates import group_near_duplicates, keep_one_per_group


def bag(text):
    words = (text or "").lower().split()
    size = max(1, min(5, len(words)))
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute_force(rows):
    """Compare all pairs, then follow the links."""
    group = list(range(len(rows)))
    bags = [bag(t) for _, t in rows]

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both, either = bags[i] & bags[j], bags[i] | bags[j]
            if not either or both.total() >= 0.8 * either.total():
                group[root(i)] = root(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[root(i)] = min(low.get(root(i), 1 << 62), doc)
    return sorted((doc, low[root(i)]) for i, (doc, _) in enumerate(rows))


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 80))) for _ in range(60)]
    base = rng.choices(vocabulary, k=200)
    texts += [edited(rng, base, rng.choice([1, 2, 3, 4, 5])) for _ in range(60)]  # near 0.8 among each other
    texts += [" ".join(base[:80] + rng.choices(vocabulary, k=60)) for _ in range(30)]  # a shared passage
    texts += ["", None, " \n", "a b", "A  b", "a b c", "x " * 3000, "x " * 3100, "x " * 9000, texts[0], texts[0]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group_id string")
    got = sorted((r.doc_id, r.group_id) for r in group_near_duplicates(docs).collect())
    assert got == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f"), (1, "g h i j k l m"), (2, "g h i j k l m"), (None, "z"), (3, "z")], "doc_id long, text string"
    )
    got = sorted(((r.doc_id, r.group_id) for r in group_near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (2, 1), (None, None), (3, None)], key=str)
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_without_ids(spark):
    words = [f"w{i}" for i in range(60)]
    near = [" ".join([*words[:-1], f"end{i}"]) for i in range(5)]
    rows = [(None, t) for t in [*near, near[0], "a b c d e f", "g h i j k l", None, ""]]
    rows += [(1, near[1]), (2, "m n o p q r"), (2, "m n o p q r"), (2, "s t u v w x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text or "") for r in keep_one_per_group(docs).collect()]
    assert len([t for i, t in kept if i is None and t in near]) == 1
    assert sorted(((i, t) for i, t in kept if t not in near), key=str) == sorted([
        (None, "a b c d e f"), (None, "g h i j k l"), (None, ""), (2, "m n o p q r"), (2, "s t u v w x")
    ], key=str)
    assert len(kept) == 6


def test_each_text_is_measured_once_without_ids(spark, monkeypatch):
    """Rows that share an id meet only the text they hold."""
    stored = {}

    def keep(spark, df, job):
        stored[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(spark, df, job)

    materialize = near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", keep)
    docs = spark.createDataFrame([(None, f"a b c d e f {i}") for i in range(9)], "doc_id long, text string")
    group_near_duplicates(docs)
    join = next(line for line in stored["shingle-vectors"].splitlines() if "Join Inner" in line)
    assert "digest" in join


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    a = np.repeat(shared, rng.integers(1, 9, 40))
    b = np.repeat(shared, rng.integers(1, 9, 40))
    signed = bag_minhash.signatures([a, b, a[:1]], registers=20000)
    assert abs((signed[0] == signed[1]).mean() - bag_minhash.similarity(a, b)) < 0.015


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    out = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in out} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)}


def test_groups_match_brute_force_over_several_blocks(spark, monkeypatch):
    """Texts that drift apart step by step, compared in blocks of a few texts."""
    monkeypatch.setattr(near_duplicates, "PART", 2000)
    rng = random.Random(5)
    words, texts = [f"w{i}" for i in range(60)], []
    for _ in range(120):
        words = edited(rng, words, 1).split()
        texts.append(" ".join(words))
    rows = list(enumerate(texts + [edited(rng, texts[0].split(), 4) for _ in range(40)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, group_near_duplicates(docs).collect())) == brute_force(rows)


def test_overlaps_of_multisets():
    rng = np.random.default_rng(2)
    vectors = [np.sort(rng.integers(0, 30, n).astype(np.uint32)) for n in (1, 5, 40, 41, 300)]
    vectors.append(vectors[2])
    expected = [[bag_minhash.similarity(a, b) for b in vectors] for a in vectors]
    assert np.array_equal(near_duplicates.overlaps(vectors), expected)
