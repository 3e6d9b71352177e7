import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from mailsift.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, tokenize
from mailsift.operators import labels

TOKEN_CASES = [
    ("A  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a ", ["a"]),
    ("", [""]),
    (" ", []),
    ("Hi,\nYOU .", ["hi,", "you", "."]),
    ("a\u00a0b", ["a\u00a0b"]),
    ("a\u000bb", ["a", "b"]),
    ("a\u200bb", ["a\u200bb"]),
    ("x\r\ny\t", ["x", "", "y"]),
    ("\u0130x \u00df", ["i\u0307x", "\u00df"]),
    ("a \u2028", ["a", "\u2028"]),
    ("\t\n", []),
]


@pytest.mark.parametrize("text,tokens", TOKEN_CASES)
def test_tokenizer(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "t string").select(tokenize("t").alias("x")).first().x
    assert got == tokens


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokenize("t").alias("x")).first().x is None


def test_stop_words_are_sparks_english_list():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_stop_word_removal_keeps_order_repeats_and_empty(spark):
    df = spark.createDataFrame([(["The", "win", "", "win", "the,", "a"],)], "t array<string>")
    assert df.select(remove_stop_words("t").alias("x")).first().x == ["win", "", "win", "the,"]


@pytest.mark.parametrize("classes,codes", [
    (["spam", "spam", "ham"], {"spam": 0.0, "ham": 1.0}),
    (["ham", "ham", "spam"], {"ham": 0.0, "spam": 1.0}),
    (["spam", "ham"], {"ham": 0.0, "spam": 1.0}),
    (["Spam", "spam ", "spam", "spam"], {"spam": 0.0, "Spam": 1.0, "spam ": 2.0}),
])
def test_frequency_label_codes(spark, classes, codes):
    df = spark.createDataFrame([(i, "b", c) for i, c in enumerate(classes)],
                               "mail_id long, body string, class string")
    got = {r["class"]: r.code for r in labels.label_index_by_frequency(df).collect()}
    assert got == codes


def test_fixed_labels_ignore_case_and_spaces(spark):
    rows = [(1, "b", " Spam "), (2, "b", "HAM"), (3, "b", "unknown"), (4, "b", None),
            (5, None, "spam"), (6, "", "")]
    df = spark.createDataFrame(rows, "mail_id long, body string, class string")
    got = {r.mail_id: r.label for r in labels.labelled_mails(df).collect()}
    assert got == {1: 1.0, 2: 0.0}
    checked = {r.mail_id: (r.status, r.reason) for r in
               labels.validate_mails(df.withColumn("split", F.lit("train"))).collect()}
    assert checked[5] == ("rejected", "null_body")
    assert checked[6] == ("rejected", "bad_class")
    assert checked[3] == ("rejected", "bad_class")
    assert checked[1] == ("ok", None)
