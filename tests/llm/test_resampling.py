import hashlib
import math
import random
import re
from functools import partial
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from mailsift.llm import ngram_buckets, resampling
from mailsift.llm.columns import parts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank_key int"


def plain_runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    joined = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in joined]


def plain_draw(docs, target, percent):
    """Scores and ranks by sorting everything."""
    counts = [np.zeros(10_000, int), np.zeros(10_000, int)]
    for side, texts in enumerate(([text for _, text in docs], target)):
        for text in texts:
            for bucket in plain_runs(text)[1]:
                counts[side][bucket] += 1
    s, t = counts
    gain = [math.floor(1000 * math.log((int(t[b]) + 1) * (int(s.sum()) + 10_000) / ((int(s[b]) + 1) * (int(t.sum()) + 10_000))))
            for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        words, buckets = plain_runs(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (r[2], r[3], r[4], ranks.get(r[0])) for r in rows}


def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["the", "The", "Élan", "ß", "naïve", "x9", "İ", "日本語", "a" * 45, "of", "and"]
    words += ["".join(rng.choices("abcdef", k=6)) for _ in range(60)]
    return [" ,\n"[rng.randrange(3)].join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(n)]


def test_runs_are_hashed_like_joined_words(monkeypatch):
    monkeypatch.setattr(ngram_buckets, "parts", partial(parts, size=100))
    texts = made_up(40) + ["", "one", "two words", "z" * 5000 + " after a very long word"]
    counts, found = ngram_buckets.runs([t.encode() for t in texts])
    got = [[] for _ in texts]
    for buckets, owner in found:
        for bucket, row in zip(buckets, owner):
            got[row].append(bucket)
    for text, count, buckets in zip(texts, counts, got):
        assert (count, buckets) == plain_runs(text)


def test_scores_and_ranks_equal_a_full_sort(spark):
    docs = list(enumerate(made_up(300))) + [(1000, None), (1001, ""), (1002, "!!! ...")]
    target = made_up(10, seed=8) + [None]
    frame = spark.createDataFrame([(i, t, "old", 7) for i, t in docs], SCHEMA).repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 20)
    assert found.columns == ["doc_id", "text", "rank_key", "n_words", "n_features", "weight", "score", "rank"]
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert got == plain_draw(docs, target, 20)
    assert sum(r[3] is not None for r in got.values()) > 30


def test_equal_scores_go_by_id_and_repeated_rows_do_not_add_to_the_draw(spark):
    ids = [None, None, 9, 5, 5, 5, 7, 1, 3, 2]
    rows = spark.createDataFrame([(i, 30, 4) for i in ids] + [(0, 5, 99)], "doc_id long, n_words int, score long")
    drawn = resampling.draw(rows, percent=70).where("rank is not null").orderBy("rank").collect()
    assert [r["rank"] for r in drawn] == list(range(1, 8))
    assert [r.doc_id for r in drawn] == [None, None, 1, 2, 3, 5, 5]


def test_nothing_to_draw(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(empty, empty.select("text")).count() == 0
    few = resampling.resample(spark.createDataFrame([(1, "word " * 30, "", 0)], SCHEMA), empty.select("text"))
    assert few.collect()[0]["rank"] is None


def test_counting_finds_the_nth_lowest(spark):
    values = [random.Random(4).randint(-10**12, 10**12) for _ in range(50)] + [5, 5, 5, -(1 << 63)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 2, 27, len(values)):
        assert resampling.nth_lowest(rows, F.col("v"), n) == sorted(values)[n - 1]
