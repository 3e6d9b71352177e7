"""Chat formatting by prefix expansion.

Every assistant turn becomes a training example of its own: all turns before it are context and
only its text is under the loss mask. A turn is written as

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts get a backslash after their first character, so they can
neither end a turn nor be read as special tokens, and reading an example gives back the exact
turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of the strings that common chat templates give a meaning.
_CONTROL = r"(\|(?:im_start|im_sep|im_end|endoftext|eot_id|start_header_id|end_header_id)\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def expand_conversations(rows: DataFrame) -> DataFrame:
    """One row per training example of every conversation.

    ``rows`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, then role and text,
    nulls first; repeated rows are repeated turns. Null roles and texts are empty. Rows without
    ``conv_id`` can't be put together and are each a conversation (equal ones share it).

    Returns ``conv_id, part`` (these two name a conversation; ``part`` is 0 where there is a
    ``conv_id``), ``example`` (how many turns it shows), ``text``, ``loss_start`` and
    ``loss_chars`` (the trained code points of ``text``). Turns after the last assistant turn, or
    a conversation without one, make a last example with nothing to train, so that no text is lost.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    part = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0)
    turns = (
        rows.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    written = turns.select(
        "conv_id", "part",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("trained"),
            F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
            escape(t["text"]).alias("text"),
        )).alias("turns"),
    )
    last = F.size("turns")
    examples = written.select(
        "conv_id", "part", "turns", F.posexplode("turns").alias("at", "turn")
    ).where(F.col("turn.trained") | (F.col("at") == last - 1))
    context = F.array_join(
        F.transform(
            F.slice("turns", F.lit(1), F.col("at")),
            lambda t: F.concat(t["head"], t["text"], F.lit(END)),
        ), "",
    )
    return examples.select(
        "conv_id", "part", (F.col("at") + 1).alias("example"), "turn",
        F.concat(context, F.col("turn.head")).alias("before"),
    ).select(
        "conv_id", "part", "example",
        F.concat("before", "turn.text", F.lit(END)).alias("text"),
        F.char_length("before").alias("loss_start"),
        F.when(F.col("turn.trained"), F.char_length("turn.text")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of (role, text)."""
    written = F.split(text, rf"\Q{END}\E")
    turns = F.slice(written, F.lit(1), F.size(written) - 1)

    def read(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(START) + 1)), rf"\Q{SEPARATOR}\E")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, read)


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its examples.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn; ``loss_sha256``
    the trained text of all examples in order.
    """
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = examples.select("*", F.struct("example", trained.alias("text")).alias("trained")).groupBy(
        "conv_id", "part"
    ).agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list("trained")).alias("trained"),
        F.sum(F.char_length("text").cast("long")).alias("formatted_chars"),
    )
    line = F.lit("\n")
    return whole.select(
        "conv_id", read_turns(F.col("text")).alias("turns"),
        F.array_join("trained.text", "").alias("trained"), "formatted_chars",
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(
            F.transform("turns", lambda t: F.concat(t["role"], line, t["text"], line)), ""
        ), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
