"""Reference SQL (DuckDB dialect) for the jobs over stored evaluation runs."""

from __future__ import annotations

SCORES_CTE = """
scores AS (
  SELECT DISTINCT model_id, mail_id, label, prediction FROM scored_mails
  WHERE prediction IS NOT NULL
)"""

SCORES_DAY_CTE = """
scores AS (
  SELECT model_id, mail_id, label, prediction,
         CAST(timezone('UTC', any_value(scored_at)) AS DATE) AS day
  FROM scored_mails WHERE prediction IS NOT NULL
  GROUP BY model_id, mail_id, label, prediction
)"""

COUNTS = """
count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp"""

RATIOS = """
CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tn + fp + fn + tp) END AS accuracy,
CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1"""

CONFUSION_MATRIX = f"""
WITH {SCORES_CTE}, c AS (SELECT model_id, {COUNTS} FROM scores GROUP BY model_id)
SELECT *, (tn + fp + fn + tp)::BIGINT AS n FROM c
"""

CLASSIFICATION_METRICS = f"""
WITH {SCORES_CTE}, c AS (SELECT model_id, {COUNTS} FROM scores GROUP BY model_id)
SELECT *, {RATIOS} FROM c
"""

CONFUSION_REPORT = f"""
WITH {SCORES_CTE}, c AS (SELECT model_id, {COUNTS} FROM scores GROUP BY model_id),
cells AS (
  SELECT model_id, 'True Neg' AS cell, tn AS n, 0.0::DOUBLE AS truth, 0.0::DOUBLE AS predicted,
         tn + fp + fn + tp AS total FROM c
  UNION ALL SELECT model_id, 'False Pos', fp, 0.0, 1.0, tn + fp + fn + tp FROM c
  UNION ALL SELECT model_id, 'False Neg', fn, 1.0, 0.0, tn + fp + fn + tp FROM c
  UNION ALL SELECT model_id, 'True Pos', tp, 1.0, 1.0, tn + fp + fn + tp FROM c
)
SELECT model_id, cell, n, truth, predicted,
  CASE WHEN total = 0 THEN 0.0 ELSE n::DOUBLE / total END AS share,
  cell || chr(10) || n::VARCHAR || chr(10)
    || printf('%.2f', CASE WHEN total = 0 THEN 0.0 ELSE n::DOUBLE / total END * 100) || '%' AS text
FROM cells
"""

COMPARE_MODELS = f"""
WITH {SCORES_CTE},
j AS (SELECT s.*, m.learner, m.dim FROM scores s LEFT JOIN linear_models m USING (model_id)),
c AS (
  SELECT learner, dim, count(DISTINCT model_id)::BIGINT AS runs, {COUNTS}
  FROM j GROUP BY learner, dim
)
SELECT *, {RATIOS} FROM c
"""

METRICS_BY_DAY = f"""
WITH {SCORES_DAY_CTE},
d AS (SELECT model_id, day, {COUNTS} FROM scores GROUP BY model_id, day),
a AS (
  SELECT model_id, NULL::DATE AS day, sum(tn)::BIGINT AS tn, sum(fp)::BIGINT AS fp,
         sum(fn)::BIGINT AS fn, sum(tp)::BIGINT AS tp
  FROM d GROUP BY model_id
),
u AS (SELECT * FROM d UNION ALL SELECT * FROM a)
SELECT *, {RATIOS} FROM u
"""

CHOOSE_SPAM_THRESHOLD = """
WITH s AS (
  SELECT DISTINCT model_id, mail_id, label, margin FROM scored_mails
  WHERE margin IS NOT NULL AND NOT isnan(margin) AND label IN (0, 1)
),
n AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS n_spam, count(*) FILTER (WHERE label = 0) AS n_ham FROM s GROUP BY ALL),
pairs AS (
  SELECT a.model_id, avg(CASE WHEN a.margin > b.margin THEN 1.0 WHEN a.margin = b.margin THEN 0.5 ELSE 0.0 END) AS auc
  FROM s a JOIN s b ON a.model_id = b.model_id AND a.label = 1 AND b.label = 0 GROUP BY ALL
),
cuts AS (
  SELECT t.model_id, t.margin AS threshold, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label = 0) AS fp
  FROM (SELECT DISTINCT model_id, margin FROM s) t JOIN s ON s.model_id = t.model_id AND s.margin >= t.margin GROUP BY ALL
)
SELECT model_id, n_spam, n_ham, auc, threshold, tp / (tp + fp) AS precision,
       CASE WHEN n_spam = 0 THEN 0.0 ELSE tp / n_spam END AS recall, 2 * tp / (tp + fp + n_spam) AS f1
FROM cuts JOIN n USING (model_id) LEFT JOIN pairs USING (model_id)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY 2 * tp / (tp + fp + n_spam) DESC, threshold DESC) = 1
"""
