"""Reference SQL (DuckDB dialect) for the corpus jobs, over views named after the tables.

Each constant states what the job of the same name returns; the test suite runs it with
DuckDB and compares it with the Spark job.  DuckDB lower-cases the dotted capital I to a
plain 'i', so the statements spell out the Unicode default mapping (i + combining dot).
"""

from __future__ import annotations

from mailsift.functions.text import stop_words_sql_list

WS = "[ \\t\\n\\r\\f\\x0B]"

LABELLED_CTE = """
labelled AS (
  SELECT mail_id, subject, body, split, received_at, lower(trim(class)) AS class_norm,
         CASE WHEN lower(trim(class)) = 'spam' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
         CAST(timezone('UTC', received_at) AS DATE) AS batch_date
  FROM mails
  WHERE body IS NOT NULL AND lower(trim(class)) IN ('spam', 'ham')
)"""

def tokens_cte(source: str = "labelled") -> str:
    """CTEs ``tokenized`` and ``stopped``: ``source`` rows with tokens and stop tokens."""
    return f"""
tokenized AS (
  SELECT *,
    CASE WHEN regexp_matches(body, '\\A{WS}+\\z') THEN []::VARCHAR[]
         ELSE string_split_regex(
                regexp_replace(lower(replace(body, 'İ', 'i' || chr(775))), '{WS}+\\z', ''),
                '{WS}')
    END AS tokens
  FROM {source}
),
stopped AS (
  SELECT *, list_filter(tokens, lambda t: NOT list_contains({stop_words_sql_list()}, lower(t)))
           AS stop_tokens
  FROM tokenized
)"""


TOKENS_CTE = LABELLED_CTE + "," + tokens_cte("labelled")


def seq_dot(a: str, b: str) -> str:
    """Dot product of two DOUBLE lists accumulated in element order."""
    return f"list_reduce(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]), lambda u, v: u + v)"


def embedded_cte(dim: int, name: str = "embedded", source: str = "stopped",
                 key: tuple[str, ...] = ("mail_id",)) -> str:
    """CTE ``name``: every row of ``source`` plus ``features`` of width ``dim``.

    Known tokens' vectors are added in token order, then divided by the stop-token count.
    """
    sk = ", ".join(f"s.{k}" for k in key)
    tk = ", ".join(f"t.{k}" for k in key)
    using = ", ".join(key)
    return f"""
wv_{name} AS (SELECT DISTINCT word, vector FROM word_vectors WHERE dim = {dim}),
tok_{name} AS (
  SELECT {sk}, unnest(s.stop_tokens) AS word, generate_subscripts(s.stop_tokens, 1) AS tpos
  FROM {source} s
),
vec_{name} AS (
  SELECT {tk},
    list_reduce(list(w.vector::DOUBLE[] ORDER BY t.tpos),
                lambda a, b: list_transform(list_zip(a, b), lambda p: p[1] + p[2])) AS sums
  FROM tok_{name} t JOIN wv_{name} w ON t.word = w.word
  GROUP BY {tk}
),
{name} AS (
  SELECT s.*,
    CASE WHEN v.sums IS NULL THEN list_transform(range(0, {dim}), lambda k: 0.0::DOUBLE)
         ELSE list_transform(v.sums, lambda x: x / len(s.stop_tokens)) END AS features
  FROM {source} s LEFT JOIN vec_{name} v USING ({using})
)"""


VALIDATE_MAILS = """
SELECT mail_id,
  CASE WHEN body IS NULL OR lower(trim(class)) IS NULL OR lower(trim(class)) NOT IN ('spam', 'ham')
       THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN lower(trim(class)) IS NULL OR lower(trim(class)) NOT IN ('spam', 'ham') THEN 'bad_class'
  END AS reason,
  CASE WHEN body IS NOT NULL AND lower(trim(class)) IN ('spam', 'ham')
       THEN lower(trim(class)) END AS class_norm
FROM mails
"""

LABEL_INDEX_FIXED = f"WITH {LABELLED_CTE} SELECT mail_id, split, label FROM labelled"

LABEL_INDEX_BY_FREQUENCY = """
WITH c AS (
  SELECT class, count(*)::BIGINT AS n FROM mails
  WHERE body IS NOT NULL AND class IS NOT NULL GROUP BY class
)
SELECT class, n,
  (row_number() OVER (ORDER BY n DESC, encode(class) ASC) - 1)::DOUBLE AS code
FROM c
"""

TOKENIZE_MAILS = f"WITH {TOKENS_CTE} SELECT mail_id, tokens FROM stopped"

REMOVE_STOP_WORDS = f"WITH {TOKENS_CTE} SELECT mail_id, stop_tokens FROM stopped"

WORD_VOCABULARY = f"""
WITH {TOKENS_CTE}
SELECT u.word, count(*)::BIGINT AS n
FROM stopped s, unnest(s.stop_tokens) AS u(word)
WHERE s.split = 'train'
GROUP BY u.word HAVING count(*) >= 5
"""

EMBED_MAILS = f"WITH {TOKENS_CTE}, {embedded_cte(32)} SELECT mail_id, features FROM embedded"

TEXT_LENGTH = f"WITH {LABELLED_CTE} SELECT mail_id, length(body)::INTEGER AS length FROM labelled"

FEATURIZE_MAILS = f"""
WITH {TOKENS_CTE}, {embedded_cte(32)}
SELECT mail_id, split, label, tokens, stop_tokens, features FROM embedded
"""

BATCH_LABEL_CODES = f"""
WITH {LABELLED_CTE},
d AS (
  SELECT batch_date,
    count(*) FILTER (WHERE label = 1.0)::BIGINT AS n_spam,
    count(*) FILTER (WHERE label = 0.0)::BIGINT AS n_ham
  FROM labelled WHERE split = 'train' GROUP BY batch_date
),
c AS (
  SELECT *, CASE WHEN n_spam > n_ham THEN 0.0 ELSE 1.0 END::DOUBLE AS spam_code FROM d
)
SELECT batch_date, n_spam, n_ham, spam_code,
  coalesce(lag(spam_code) OVER (ORDER BY batch_date) <> spam_code, false) AS flips
FROM c
"""
