"""Reference SQL (DuckDB dialect) for the stream jobs, stated over the whole feed table.

A stream job's final tables must equal these whatever the micro-batch boundaries.
"""

from __future__ import annotations

from mailsift.plans.corpus_sql import embedded_cte, seq_dot, tokens_cte
from mailsift.plans.evaluation_sql import COUNTS, RATIOS
from mailsift.plans.feed_sql import DECODE_FEED, RECORDS_CTE
from mailsift.plans.training_sql import _step

ACCEPTED_CTE = RECORDS_CTE + """,
accepted AS (
  SELECT line_id, pos, stream, received_at,
    json_extract_string(rec, '$[0]') AS subject,
    json_extract_string(rec, '$[1]') AS body,
    lower(trim(json_extract_string(rec, '$[2]'))) AS class,
    CASE WHEN lower(trim(json_extract_string(rec, '$[2]'))) = 'spam' THEN 1.0 ELSE 0.0 END::DOUBLE
      AS label
  FROM checked_records WHERE reason IS NULL
),""" + tokens_cte("accepted")

KEY = ("line_id", "pos")

STREAM_INGEST_FEED = DECODE_FEED

STREAM_FEATURIZE_FEED = f"""
WITH {ACCEPTED_CTE}, {embedded_cte(32, key=KEY)}
SELECT line_id, pos, stream, label, features FROM embedded
"""


def _scored_records() -> str:
    parts = []
    for d in (32, 64, 128):
        parts.append(f"""
  SELECT e.line_id, e.pos, c.model_id, c.learner, c.dim, e.label,
         {seq_dot('e.features', 'c.weights')} + c.intercept AS margin
  FROM embedded_{d} e JOIN chosen c ON c.dim = {d}
  WHERE e.stream = 'test'""")
    ctes = ", ".join(embedded_cte(d, name=f"embedded_{d}", key=KEY) for d in (32, 64, 128))
    return f"""
WITH {ACCEPTED_CTE}, {ctes},
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY learner, dim
                                 ORDER BY batch_id DESC, saved_at DESC, model_id DESC) AS rk
    FROM linear_models WHERE weights IS NOT NULL AND len(weights) = dim
  ) WHERE rk = 1
),
scored AS (
  SELECT *, CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM (
    {" UNION ALL ".join(parts)}
  )
)"""


STREAM_SCORE_FEED = _scored_records() + """
SELECT line_id, pos, model_id, label, margin, prediction FROM scored
"""

STREAM_EVALUATE_SAVED_MODELS = _scored_records() + """,
counted AS (
  SELECT model_id,
    count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
  FROM scored GROUP BY model_id
),
c AS (
  SELECT ch.model_id, ch.learner, ch.dim, coalesce(k.tn, 0)::BIGINT AS tn,
         coalesce(k.fp, 0)::BIGINT AS fp, coalesce(k.fn, 0)::BIGINT AS fn,
         coalesce(k.tp, 0)::BIGINT AS tp
  FROM chosen ch LEFT JOIN counted k USING (model_id)
)
SELECT *,
  CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def stream_train_sql(learner: str, dim: int) -> str:
    """Final model of ``learner`` folded over every training record in arrival order."""
    new_w, new_b, new_t = _step(learner)
    return f"""
WITH RECURSIVE {ACCEPTED_CTE}, {embedded_cte(dim, key=KEY)},
train_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY received_at, line_id, pos) AS rn, label,
         2.0 * label - 1.0 AS y, features AS x
  FROM embedded WHERE stream = 'train'
),
walk(rn, w, b, t) AS (
  SELECT 0::BIGINT, list_transform(range({dim}), lambda k: 0.0::DOUBLE), 0.0::DOUBLE, 1::BIGINT
  UNION ALL
  SELECT r.rn, {new_w}, {new_b}, {new_t}
  FROM walk w JOIN train_rows r ON r.rn = w.rn + 1
)
SELECT rn::BIGINT AS n_rows, w AS weights, b AS intercept, rn::BIGINT AS steps
FROM walk WHERE rn = (SELECT max(rn) FROM walk)
"""


STREAM_TRAIN_PERCEPTRON = stream_train_sql("perceptron", 32)
STREAM_TRAIN_SGD = stream_train_sql("sgd", 128)
STREAM_TRAIN_PASSIVE_AGGRESSIVE = stream_train_sql("passive_aggressive", 32)

RUN_LIVE_FILTER = f"""
WITH {ACCEPTED_CTE},
dated AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM stopped),
known AS (
  SELECT d.day, count(*) AS n_known, count(*) FILTER (WHERE label = 1) AS spam, count(*) FILTER (WHERE label = 0) AS ham
  FROM (SELECT DISTINCT day FROM dated) d JOIN dated r ON r.stream = 'train' AND r.day < d.day
  GROUP BY d.day HAVING spam > 0 AND ham > 0
),
counted AS (
  SELECT day, u.term, count(*) FILTER (WHERE label = 1) AS spam, count(*) FILTER (WHERE label = 0) AS ham
  FROM dated, unnest(stop_tokens) AS u(term) WHERE stream = 'train' GROUP BY day, u.term
),
terms AS (
  SELECT k.day, term, sum(c.spam) AS spam, sum(c.ham) AS ham FROM known k JOIN counted c ON c.day < k.day GROUP BY k.day, term
),
sums AS (SELECT day, count(*) AS n_terms, sum(spam) AS spam, sum(ham) AS ham FROM terms GROUP BY day),
odds AS (
  SELECT day, term,
    ln((t.spam + 1.0::DOUBLE) / (s.spam + n_terms)) - ln((t.ham + 1.0::DOUBLE) / (s.ham + n_terms)) AS weight
  FROM terms t JOIN sums s USING (day)
),
words AS (
  SELECT line_id, pos, day, label, unnest(CASE WHEN len(stop_tokens) = 0 THEN [NULL] ELSE stop_tokens END) AS term FROM dated
),
scored AS (
  SELECT day, label, (any_value(ln(k.spam::DOUBLE / k.ham)) + coalesce(sum(weight), 0) > 0)::INT::DOUBLE AS prediction
  FROM words JOIN known k USING (day) LEFT JOIN odds USING (day, term) GROUP BY line_id, pos, day, label
),
c AS (SELECT day, {COUNTS} FROM scored GROUP BY day)
SELECT day, n_known, coalesce(n_terms, 0)::BIGINT AS n_terms, tn, fp, fn, tp, {RATIOS}
FROM c JOIN known USING (day) LEFT JOIN sums USING (day)
"""
