import hashlib
import os

import numpy as np
import pytest

from mailsift.llm import tokens
from mailsift.llm.jobs import RANK_FILE

TEXTS = [
    "", None, "a", "it's 3 o'clock\n\n  now", "word " * 5000, "é漢字🙂 " * 300, " " * 4000 + "x",
    " " * 5000 + "x" + "\n\u3000\x85" * 3000 + "\x1cy" + "\t" * 9000,
    "abc" * 4000, "</s><|endoftext|>", "tab\tand\x1cgroup line", "\n" * 50, "a",
]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_round_trip_and_ids_match_the_library(spark, ranks):
    rows = [(i // 2, t, "old") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS string")
    encoded = tokens.encode_documents(docs, ranks)
    out = tokens.decode_documents(encoded, ranks).collect()
    assert len(out) == len(TEXTS)
    encoder = tokens.encoding(ranks)
    expected = sorted((t or "", encoder.encode_ordinary(t or "")) for t in TEXTS)
    got = sorted((bytes(r.decoded).decode(), r.token_ids) for r in out)
    assert got == expected
    for r in out:
        assert r.n_tokens == len(r.token_ids)
        packed = np.array(r.token_ids, "<u4").tobytes()
        assert r.ids_sha256 == hashlib.sha256(packed).hexdigest()


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_cutting_long_texts_changes_no_id(ranks, text):
    encoder = tokens.encoding(ranks)
    for size in (1, 7, 100):
        assert "".join(tokens.pieces(text, size)) == text
        ids = tokens.encode_text(encoder, text, size)
        assert ids.tolist() == encoder.encode_ordinary(text)


def test_very_long_white_space(ranks):
    encoder = tokens.encoding(ranks)
    text = "a" + " " * 3_000_000 + "b" + "\n" * 1_000_000
    ids = tokens.encode_text(encoder, text)
    assert encoder.decode(ids.tolist()) == text


def test_null_ids_and_empty_tables(spark, ranks):
    null = spark.createDataFrame([(None, [5]), (None, None)], "doc_id long, token_ids array<int>")
    assert sorted(len(r.decoded) for r in tokens.decode_documents(null, ranks).collect()) == [0, 1]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.encode_documents(empty, ranks).count() == 0
