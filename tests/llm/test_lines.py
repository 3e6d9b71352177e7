from collections import defaultdict

import pytest

from mailsift.llm.lines import LineIndex, deduplicate_lines

GAPS = " \t\n\x0b\x0c\r"
SHARED = "This line is shared by some texts"
ACCENTS = "é" * 19


def expected(rows):
    """The rule, document by document, without any index."""
    def key(line):
        k = line.strip(GAPS)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in k)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-(1 << 63) if i is None else i)
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        low = -(1 << 63) if i is None else i
        kept = [
            x for x in own
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or low == max(holders[key(x)])
        ]
        out.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


ROWS = [
    (1, f"{SHARED}\nonly here, but long enough"), (2, f"a\n  {SHARED.upper()}\t\n{SHARED}"),
    (3, f"\x0b{SHARED}\r\nb"), (9, SHARED), (None, SHARED), (None, None), (4, ""), (5, None),
    (6, f"{ACCENTS}\n{ACCENTS}x"), (7, f"{ACCENTS}\n{ACCENTS}X"), (8, f"{ACCENTS}\n{ACCENTS}x"),
    (10, f"{ACCENTS.upper()}x\nin two texts, so it stays"), (11, "in two texts, so it stays"),
    (12, "short\n" * 30000), (13, f"{SHARED}\n" * 2000), (13, SHARED), (14, "x\n\n"),
]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_the_rule(spark, batches):
    docs = spark.createDataFrame([(*r, "s", 7) for r in ROWS],
                                 "doc_id long, text string, source string, N_LINES int")
    out = deduplicate_lines(docs, batches=batches)
    assert out.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    got = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()), key=str)
    assert got == expected(ROWS)


def test_full_levels_are_merged(spark):
    index = LineIndex(spark, fanout=2)
    for i in reversed(range(5)):
        index.add(spark.createDataFrame([(i, [b"k", bytes([i])])], "id long, keys array<binary>"))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert [(bytes(r.key), r.last_id) for r in index.common(5).collect()] == [(b"k", 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert deduplicate_lines(docs).count() == 0
