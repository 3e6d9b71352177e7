import random
from collections import Counter

import numpy as np

from mailsift.llm import decontamination
from mailsift.llm.decontamination import drop_contaminated, find_contamination
from mailsift.llm.simhash import HammingIndex, Windows


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best(item, text):
    """The highest similarity of any window of the item's size."""
    a, words = bag(item), text.lower().split()
    value = 0
    for at in range(max(1, len(words) - len(item) + 1)):
        b = bag(words[at:at + len(item)])
        value = max(value, (a & b).total() / max(1, (a | b).total()))
    return value


def test_finds_what_brute_force_finds(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 60)) for _ in range(30)] + [rng.choices(vocabulary, k=400), ["too", "short"]]
    texts = []
    for i in range(150):
        around = rng.choices(vocabulary, k=rng.randint(0, 300))
        passage = list(items[i % len(items)])
        if i % 3 == 1:
            passage[0] = "changed"
        if i % 3 == 2:
            passage[::6] = ["different"] * len(passage[::6])
        at = rng.randint(0, len(around))
        texts.append(" ".join(around[:at] + passage + around[at:]).capitalize())
    texts += ["", None, "a b", "word " * 100000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, similarity double")
    bench = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(items)] + [(99, None, 0)], "item_id long, text string, doc_id int")
    rows = find_contamination(docs, bench).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    expected = {(d, i) for d, t in enumerate(texts[:150]) for i, item in enumerate(items[:-1]) if best(item, t) >= 0.8}
    assert got == expected and len(expected) > 90
    for r in rows[::10]:
        passage = texts[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
        a, b = bag(items[r.item_id]), bag(passage)
        assert abs((a & b).total() / (a | b).total() - r.similarity) < 1e-9
    assert find_contamination(docs.limit(0), bench).count() == 0
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_clean_rows_stay_whatever_their_ids(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 2)
    items = [" ".join(f"{tag}{i}" for i in range(20)) for tag in "abc"]
    rows = [(None, items[0]), (None, "clean"), (None, None), (1, f"x {items[1]} y"), (1, "clean too"), (2, items[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    kept = sorted(map(tuple, drop_contaminated(docs, bench).collect()), key=str)
    assert kept == sorted([(None, "clean"), (None, None), (1, "clean too")], key=str)


def test_index_finds_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(2)
    stored = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    queries = stored[rng.integers(0, 50, 400)]
    for bits in range(20):
        queries[bits * 20:] ^= np.uint64(1) << rng.integers(0, 64, len(queries) - bits * 20).astype(np.uint64)
    got = set(zip(*map(np.ndarray.tolist, HammingIndex(stored).search(queries))))
    near = np.bitwise_count(queries[:, None] ^ stored) <= 15
    assert got == {(int(i), int(j)) for i, j in zip(*np.nonzero(near))} and len(got) > 200


def test_window_fingerprints_are_majorities():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 900).astype(np.uint64)
    for size, step in ((7, 1), (40, 4), (250, 7), (300, 30)):
        got = Windows(hashes).fingerprints(size, step)
        bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        starts = range(0, 900 - size + 1, step)
        wanted = [sum(1 << b for b in range(64) if bits[s:s + size, b].sum() > size // 2) for s in starts]
        assert got.tolist() == wanted
