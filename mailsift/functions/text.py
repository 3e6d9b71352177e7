"""Text column expressions: class normalisation, tokenizer and English stop-word removal.

All of these are native Spark expressions, so they run inside whole-stage code generation
(the stop-word filter is a higher-order function over the token array; its membership test
is a hash-set lookup).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the tokenizer defines it: space, tab, LF, CR, FF and VT.  No-break space,
# zero-width space and the other Unicode spaces are ordinary characters.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B]"

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in their published order.  Token matching ignores case.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

SPAM = "spam"
HAM = "ham"


def normalized_class(col: Column | str) -> Column:
    """Trimmed, lower-cased class string ('Spam ' -> 'spam')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_known_class(col: Column | str) -> Column:
    """True when the class, normalised, is 'spam' or 'ham' (null-safe: null -> false)."""
    return F.coalesce(normalized_class(col).isin(SPAM, HAM), F.lit(False))


def fixed_label(class_norm: Column | str) -> Column:
    """Fixed numeric label of a normalised class: ham 0.0, spam 1.0."""
    c = F.col(class_norm) if isinstance(class_norm, str) else class_norm
    return F.when(c == SPAM, F.lit(1.0)).when(c == HAM, F.lit(0.0)).cast("double")


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at every single whitespace character.

    A text made only of whitespace gives ``[]``.  Otherwise trailing whitespace is dropped
    first, and inner (and leading) empty tokens are kept:
    ``'A  b' -> ['a', '', 'b']``, ``' a' -> ['', 'a']``, ``'a ' -> ['a']``, ``'' -> ['']``.
    Lower-casing follows Unicode default rules (not a locale).  Null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(F.lower(t), WHITESPACE_CLASS + "+\\z", "")
    split = F.split(trimmed, WHITESPACE_CLASS, -1)
    only_space = t.rlike("\\A" + WHITESPACE_CLASS + "+\\z")
    return F.when(only_space, F.array().cast("array<string>")).otherwise(split)


def remove_stop_words(tokens: Column | str) -> Column:
    """Drop tokens equal (ignoring case) to an English stop word; keep order and repeats."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.filter(t, lambda tok: ~F.lower(tok).isin(*ENGLISH_STOP_WORDS))


def stop_words_sql_list() -> str:
    """The stop words as a SQL list literal, for SQL statements over the same data."""
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"
