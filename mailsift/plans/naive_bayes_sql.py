"""Reference SQL (DuckDB dialect) for the naive Bayes jobs."""

from __future__ import annotations

from mailsift.plans.corpus_sql import TOKENS_CTE, tokens_cte
from mailsift.plans.evaluation_sql import COUNTS, RATIOS


def _model(train: str) -> str:
    """CTEs ``odds`` (term, weight) and ``prior`` from the rows of the relation ``train``."""
    return f"""
terms AS (
  SELECT u.term, count(*) FILTER (WHERE label = 1) AS spam, count(*) FILTER (WHERE label = 0) AS ham
  FROM {train}, unnest(stop_tokens) AS u(term) GROUP BY u.term
  ORDER BY count(*) DESC, encode(u.term) LIMIT 262144
),
sums AS (SELECT count(*) AS v, sum(spam) AS spam, sum(ham) AS ham FROM terms),
odds AS (
  SELECT term, ln((t.spam + 1.0::DOUBLE) / (s.spam + s.v)) - ln((t.ham + 1.0::DOUBLE) / (s.ham + s.v)) AS weight
  FROM terms t, sums s
),
prior AS (
  SELECT ln((count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) FILTER (WHERE label = 0)) AS prior FROM {train}
)"""


def _scores(rows: str) -> str:
    return f"""
SELECT mail_id, any_value(label) AS label, any_value(prior) + coalesce(sum(weight), 0) AS log_odds
FROM (SELECT mail_id, label, unnest(CASE WHEN len(stop_tokens) = 0 THEN [NULL] ELSE stop_tokens END) AS term FROM {rows})
LEFT JOIN odds USING (term), prior GROUP BY mail_id"""


_TRAINED = f"{TOKENS_CTE}, train AS (SELECT * FROM stopped WHERE split = 'train'), {_model('train')}"

CLASSIFY_NAIVE_BAYES = f"""
WITH {_TRAINED}, test AS (SELECT * FROM stopped WHERE split = 'test'),
scored AS (SELECT *, (log_odds > 0)::INT::DOUBLE AS prediction FROM ({_scores('test')})),
c AS (SELECT count(*) AS n_test, {COUNTS} FROM scored)
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT v FROM sums) AS n_terms, *, {RATIOS} FROM c
"""

_UNLABELLED = """
SELECT mail_id, body, NULL::DOUBLE AS label FROM mails
WHERE body IS NOT NULL AND coalesce(lower(trim(class)), '') NOT IN ('spam', 'ham')"""

CLASSIFY_UNLABELLED_MAILS = f"""
WITH {_TRAINED.replace('tokenized', 'known_tokens').replace('stopped', 'known')},
undecided AS ({_UNLABELLED}), {tokens_cte('undecided')}
SELECT mail_id, log_odds, (log_odds > 0)::INT::DOUBLE AS prediction FROM ({_scores('stopped')})
"""

EXPLAIN_DECISIONS = f"""
WITH {_TRAINED}, test AS (SELECT * FROM stopped WHERE split = 'test'),
scored AS (SELECT *, (log_odds > 0)::INT::DOUBLE AS prediction FROM ({_scores('test')})),
counts AS (SELECT mail_id, u.term, count(*) AS n FROM test, unnest(stop_tokens) AS u(term) GROUP BY ALL),
spoken AS (
  SELECT mail_id, label, prediction, term, n, round(n * CASE WHEN prediction = 1 THEN weight ELSE -weight END, 9) AS weight
  FROM counts JOIN odds USING (term) JOIN scored USING (mail_id)
)
SELECT mail_id, (row_number() OVER (PARTITION BY mail_id ORDER BY weight DESC, encode(term)))::INT AS place,
       label, prediction, term, n, weight
FROM spoken WHERE weight > 0 QUALIFY place <= 5
"""
