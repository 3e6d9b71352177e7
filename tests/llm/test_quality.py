import random
import re
from collections import Counter

from mailsift.llm.quality import judge_quality, text_statistics

ODD = [
    "", None, "one", "one two", "a b c a b c", "a b c b c a b c", "x x x x x x", "\x0b\x1c a\tb\n\na\tb\n \n",
    "é漢 #|x\n" * 3, "a b\nc a b c\n", "w1 w2 w3 " * 3000, "ab " * 50, "abc ab c abc",
]


def counts(text):
    """The same counts, taken the plain way."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {
        i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)
    }
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def test_statistics_match_plain_counts(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("abcdef", k=rng.randint(3, 90))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, N_WORDS int")
    got = {r.doc_id: r for r in text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert counts(text or "") == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)


def prose(rng, marks=""):
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) + marks for _ in range(rng.randint(60, 200))
    )


def test_outliers_of_a_source_go_and_other_documents_stay(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng), "en", None if i % 9 == 0 else "big") for i in range(400)]
    rows += [(1000 + i, prose(rng, "###"), "en", "big") for i in range(60)]
    rows += [(2000, prose(rng), None, None), (2001, None, "en", "big"), (2002, "few words", "xx", "y"), (0, rows[0][1], "en", None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, lang string, source string, kept string")
    out = judge_quality(docs).collect()
    assert len(out) == len(rows)
    gone = {r.doc_id for r in out if not r.kept}
    assert gone == {1000 + i for i in range(60)} | {2001, 2002}
    assert {r.doc_id for r in out if r.base_failed} == {2001, 2002}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert judge_quality(docs).count() == 0


def test_the_larger_of_two_kinds_of_text_sets_the_centre(spark):
    from mailsift.llm import quality

    rng = random.Random(4)
    # Two kinds of one source: the median of the parts lies between them, and only one start finds the wide kind.
    kinds = [[rng.gauss(2, 0.05), rng.gauss(0.1, 0.02)] for _ in range(780)] + [[rng.gauss(0.5, 0.02), rng.gauss(0.9, 0.02)] for _ in range(220)]
    vectors = spark.createDataFrame([("en", "s", *v, 0.0, 0.0) for v in kinds], ["__lang", "__source", *quality.VECTOR])
    pools = spark.createDataFrame([("en", "s", "=s")], "__lang string, __source string, pool string")
    best = quality.minimum_determinants(vectors, pools).first()
    assert abs(best.m0 - 2) < 0.05 and abs(best.m1 - 0.1) < 0.05


def test_documents_without_a_source_are_not_judged_with_small_sources(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng), "en", None, "k") for i in range(200)] + [(1000 + i, prose(rng, "###"), "en", "small", "k") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, url_key string")
    out = judge_quality(docs)
    assert "url_key" in out.columns and all(r.kept for r in out.collect() if r.doc_id >= 1000)
