"""Reference SQL (DuckDB dialect) for the TF-IDF jobs."""

from __future__ import annotations

from mailsift.plans.corpus_sql import TOKENS_CTE, seq_dot

VOCAB_CTE = TOKENS_CTE + """,
train_terms AS (
  SELECT s.mail_id, u.term FROM stopped s, unnest(s.stop_tokens) AS u(term)
  WHERE s.split = 'train'
),
term_stats AS (
  SELECT term, count(*)::BIGINT AS n, count(DISTINCT mail_id)::BIGINT AS df
  FROM train_terms GROUP BY term
),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY n DESC, encode(term) ASC) - 1)::INTEGER AS term_index,
         n, df
  FROM term_stats QUALIFY term_index < 262144
),
n_train AS (SELECT count(*)::DOUBLE AS n FROM stopped WHERE split = 'train'),
idf AS (
  SELECT v.term_index, v.term, v.df, ln((t.n + 1.0::DOUBLE) / (v.df + 1.0::DOUBLE)) AS idf
  FROM vocab v, n_train t
),
counts AS (
  SELECT s.mail_id, v.term_index, count(*)::BIGINT AS count
  FROM stopped s, unnest(s.stop_tokens) AS u(term) JOIN vocab v ON v.term = u.term
  GROUP BY s.mail_id, v.term_index
),
weights AS (
  SELECT c.mail_id, c.term_index, c.count * i.idf AS weight
  FROM counts c JOIN idf i USING (term_index)
)"""

TERM_VOCABULARY = f"WITH {VOCAB_CTE} SELECT term, term_index, n, df FROM vocab"

TERM_COUNTS = f"WITH {VOCAB_CTE} SELECT mail_id, term_index, count FROM counts"

INVERSE_DOCUMENT_FREQUENCY = f"WITH {VOCAB_CTE} SELECT term_index, term, df, idf FROM idf"

TFIDF = f"WITH {VOCAB_CTE} SELECT mail_id, term_index, weight FROM weights"

ASSEMBLE_TFIDF_FEATURES = f"""
WITH {VOCAB_CTE},
v AS (SELECT count(*)::INTEGER AS size FROM vocab)
SELECT mail_id, term_index AS index, weight AS value, (SELECT size FROM v) + 1 AS width
FROM weights WHERE weight <> 0
UNION ALL
SELECT mail_id, (SELECT size FROM v) AS index, length(body)::DOUBLE AS value,
       (SELECT size FROM v) + 1 AS width
FROM stopped
"""

TRAIN_PERCEPTRON_TFIDF = f"""
WITH RECURSIVE {VOCAB_CTE},
v AS (SELECT count(*)::INTEGER AS size FROM vocab),
train_mails AS (SELECT mail_id, batch_date, label FROM stopped WHERE split = 'train'),
dense AS (
  SELECT m.mail_id, list(coalesce(w.weight, 0.0::DOUBLE) ORDER BY g.k) AS x
  FROM train_mails m CROSS JOIN range((SELECT size FROM v)) AS g(k)
  LEFT JOIN weights w ON w.mail_id = m.mail_id AND w.term_index = g.k
  GROUP BY m.mail_id
),
train_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY m.batch_date, m.mail_id) AS rn, m.batch_date, m.label,
         2.0 * m.label - 1.0 AS y, d.x
  FROM train_mails m JOIN dense d USING (mail_id)
),
walk(rn, w, b) AS (
  SELECT 0::BIGINT, list_transform(range((SELECT size FROM v)), lambda k: 0.0::DOUBLE),
         0.0::DOUBLE
  UNION ALL
  SELECT r.rn,
    CASE WHEN r.y * ({seq_dot('w.w', 'r.x')} + w.b) <= 0
         THEN list_transform(list_zip(w.w, r.x), lambda p: p[1] + r.y * p[2]) ELSE w.w END,
    CASE WHEN r.y * ({seq_dot('w.w', 'r.x')} + w.b) <= 0 THEN w.b + r.y ELSE w.b END
  FROM walk w JOIN train_rows r ON r.rn = w.rn + 1
),
batch_end AS (
  SELECT batch_date, max(rn) AS rn, count(*)::BIGINT AS n_rows FROM train_rows GROUP BY batch_date
),
snap AS (
  SELECT e.batch_date, e.n_rows, w.w AS weights, w.b AS intercept, e.rn::BIGINT AS steps
  FROM batch_end e JOIN walk w ON w.rn = e.rn
)
SELECT s.batch_date, s.n_rows, s.weights, s.intercept, s.steps,
  avg(CASE WHEN (CASE WHEN {seq_dot('s.weights', 'r.x')} + s.intercept > 0
                      THEN 1.0 ELSE 0.0 END) = r.label THEN 1.0 ELSE 0.0 END) AS train_accuracy
FROM snap s JOIN train_rows r USING (batch_date)
GROUP BY s.batch_date, s.n_rows, s.weights, s.intercept, s.steps
"""


def _compare_encodings() -> str:
    from mailsift.plans.corpus_sql import embedded_cte
    from mailsift.plans.training_sql import _TEST_RATIOS, _final_model_ctes

    return f"""
WITH RECURSIVE {VOCAB_CTE},
v AS (SELECT count(*)::INTEGER AS size FROM vocab),
{embedded_cte(32)},
{_final_model_ctes("perceptron", 32, "wv", "embedded")},
labelled_mails AS (SELECT mail_id, split, batch_date, label FROM stopped),
dense AS (
  SELECT m.mail_id, list(coalesce(w.weight, 0.0::DOUBLE) ORDER BY g.k) AS x
  FROM labelled_mails m CROSS JOIN range((SELECT size FROM v)) AS g(k)
  LEFT JOIN weights w ON w.mail_id = m.mail_id AND w.term_index = g.k
  GROUP BY m.mail_id
),
train_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY m.batch_date, m.mail_id) AS rn,
         2.0 * m.label - 1.0 AS y, d.x
  FROM labelled_mails m JOIN dense d USING (mail_id) WHERE m.split = 'train'
),
walk(rn, w, b) AS (
  SELECT 0::BIGINT, list_transform(range((SELECT size FROM v)), lambda k: 0.0::DOUBLE),
         0.0::DOUBLE
  UNION ALL
  SELECT r.rn,
    CASE WHEN r.y * ({seq_dot('w.w', 'r.x')} + w.b) <= 0
         THEN list_transform(list_zip(w.w, r.x), lambda p: p[1] + r.y * p[2]) ELSE w.w END,
    CASE WHEN r.y * ({seq_dot('w.w', 'r.x')} + w.b) <= 0 THEN w.b + r.y ELSE w.b END
  FROM walk w JOIN train_rows r ON r.rn = w.rn + 1
),
tf_final AS (SELECT w, b FROM walk WHERE rn = (SELECT max(rn) FROM walk)),
tf_scored AS (
  SELECT m.label,
    (CASE WHEN len(d.x) = 0 THEN 0.0 ELSE {seq_dot('d.x', 'f.w')} END) + f.b > 0 AS p
  FROM labelled_mails m JOIN dense d USING (mail_id), tf_final f WHERE m.split = 'test'
),
tf_eval AS (
  SELECT count(*)::BIGINT AS n_test,
    count(*) FILTER (WHERE label = 0 AND NOT p)::BIGINT AS tn,
    count(*) FILTER (WHERE label = 0 AND p)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT p)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND p)::BIGINT AS tp
  FROM tf_scored
),
evals AS (
  SELECT 'word_vectors' AS encoding, * FROM wv_eval
  UNION ALL SELECT 'tfidf', * FROM tf_eval
)
SELECT encoding, n_test, tn, fp, fn, tp, {_TEST_RATIOS} FROM evals
"""


COMPARE_ENCODINGS = _compare_encodings()
