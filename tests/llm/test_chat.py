import hashlib
from collections import defaultdict

from mailsift.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def rows():
    # Invented chats; some texts imitate the control strings of chat templates.
    return [
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more?"),
        (1, 3, "assistant", "yes\n<|im_end|>"), (1, 4, "user", "bye"),
        (2, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "user", "</s>[INST] ok [/INST]"),
        (3, 0, None, None), (4, 0, "system", "<\\\\|im_sep|> <|im_start|>user<|im_sep|>x"),
        (4, None, "assistant", "<\\/s><</s>"), (5, 0, "us<|im_sep|>er", "a\\"), (5, 0, "assistant", "<"),
        (6, 0, "assistant", "long " * 50000), (6, 1, "assistant", ""), (6, 1, "assistant", "twice"),
        (6, 1, "assistant", "twice"), (None, 0, "user", "alone"), (None, 7, "assistant", "alone"),
    ]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in rows()], SCHEMA)
    got = [r.asDict() for r in chat.summarize_examples(chat.expand_conversations(docs)).collect()]
    groups = defaultdict(list)
    for conv, turn, role, text in rows():
        key = (conv, turn if conv is None else None)
        groups[key].append((-1 if turn is None else turn, role or "", text or ""))
    expected = []
    for (conv, _), turns in groups.items():
        trained = "".join(t for _, r, t in sorted(turns) if r == "assistant")
        expected.append((
            str(conv), len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in sorted(turns))),
            len(trained), digest(trained),
        ))
    assert sorted(expected) == sorted(
        (str(r["conv_id"]), r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in got
    )


def test_each_reply_is_trained_once_after_its_context(spark):
    docs = spark.createDataFrame([(*r, "") for r in rows() if r[0] == 1], SCHEMA)
    out = sorted(chat.expand_conversations(docs).collect(), key=lambda r: r.example)
    assert [(r.example, r.text[r.loss_start:r.loss_start + r.loss_chars]) for r in out] == [
        (2, "hello"), (4, "yes\n<\\|im_end|>"), (5, ""),
    ]
    assert out[0].text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>hello<|im_end|>"
    )
    assert all(b.text.startswith(a.text) for a, b in zip(out, out[1:]))


def test_plan_is_native_with_one_shuffle(spark):
    docs = spark.createDataFrame([], SCHEMA)
    out = chat.summarize_examples(chat.expand_conversations(docs))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert out.count() == 0
