"""Reference SQL (DuckDB dialect) for the linear-learner jobs.

Sequential learners are stated as recursive CTEs that carry the weight list from one
training row to the next, in (batch_date, mail_id) order.  The sharded variant walks the
rows in (batch_date, shard, mail_id) order carrying the batch-start model, the current
shard's model and the running row-weighted sums of finished shards.
"""

from __future__ import annotations

from mailsift.plans.corpus_sql import TOKENS_CTE, embedded_cte, seq_dot

_ZEROS = "list_transform(range({dim}), lambda k: 0.0::DOUBLE)"


def _step(learner: str) -> tuple[str, str, str]:
    """(new w, new b, new t) expressions over walk columns w, b, t and row columns x, y."""
    m = f"({seq_dot('w.w', 'r.x')} + w.b)"
    if learner == "perceptron":
        upd = f"r.y * {m} <= 0"
        new_w = f"CASE WHEN {upd} THEN list_transform(list_zip(w.w, r.x), lambda p: p[1] + r.y * p[2]) ELSE w.w END"
        new_b = f"CASE WHEN {upd} THEN w.b + r.y ELSE w.b END"
        return new_w, new_b, "w.t + 1"
    if learner == "passive_aggressive":
        sq = seq_dot("r.x", "r.x")
        tau = f"least(1.0::DOUBLE, greatest(0.0::DOUBLE, 1.0::DOUBLE - r.y * {m}) / {sq})"
        new_w = (f"CASE WHEN {sq} = 0 THEN w.w ELSE "
                 f"list_transform(list_zip(w.w, r.x), lambda p: p[1] + {tau} * r.y * p[2]) END")
        new_b = f"CASE WHEN {sq} = 0 THEN w.b ELSE w.b + {tau} * r.y END"
        return new_w, new_b, "w.t + 1"
    if learner == "sgd":
        eta = "(1.0::DOUBLE / (0.0001::DOUBLE * (1000.0::DOUBLE + w.t - 1)))"
        decay = f"(1.0::DOUBLE - {eta} * 0.0001::DOUBLE)"
        upd = f"r.y * {m} <= 1"
        new_w = (f"CASE WHEN {upd} THEN list_transform(list_zip(w.w, r.x), "
                 f"lambda p: p[1] * {decay} + {eta} * r.y * p[2]) "
                 f"ELSE list_transform(w.w, lambda v: v * {decay}) END")
        new_b = f"CASE WHEN {upd} THEN w.b + {eta} * r.y ELSE w.b END"
        return new_w, new_b, "w.t + 1"
    raise ValueError(learner)


def train_sql(learner: str, dim: int, start: str | None = None) -> str:
    """Per-batch report of one learner trained from zero (or from ``start``: a SELECT of
    w, b, steps) over the training mails' width-``dim`` features."""
    new_w, new_b, new_t = _step(learner)
    seed = (f"SELECT 0::BIGINT AS rn, {_ZEROS.format(dim=dim)} AS w, 0.0::DOUBLE AS b, "
            f"1::BIGINT AS t, 0::BIGINT AS steps0" if start is None else
            f"SELECT 0::BIGINT AS rn, w, b, (steps + 1)::BIGINT AS t, steps::BIGINT AS steps0 "
            f"FROM ({start})")
    return f"""
WITH RECURSIVE {TOKENS_CTE}, {embedded_cte(dim)},
train_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY batch_date, mail_id) AS rn, batch_date, label,
         2.0 * label - 1.0 AS y, features AS x
  FROM embedded WHERE split = 'train'
),
walk(rn, w, b, t, steps0) AS (
  {seed}
  UNION ALL
  SELECT r.rn, {new_w}, {new_b}, {new_t}, w.steps0
  FROM walk w JOIN train_rows r ON r.rn = w.rn + 1
),
batch_end AS (
  SELECT batch_date, max(rn) AS rn, count(*)::BIGINT AS n_rows FROM train_rows GROUP BY batch_date
),
snap AS (
  SELECT e.batch_date, e.n_rows, w.w AS weights, w.b AS intercept,
         (w.steps0 + e.rn)::BIGINT AS steps
  FROM batch_end e JOIN walk w ON w.rn = e.rn
)
SELECT s.batch_date, s.n_rows, s.weights, s.intercept, s.steps,
  avg(CASE WHEN (CASE WHEN {seq_dot('s.weights', 'r.x')} + s.intercept > 0
                      THEN 1.0 ELSE 0.0 END) = r.label THEN 1.0 ELSE 0.0 END) AS train_accuracy
FROM snap s JOIN train_rows r USING (batch_date)
GROUP BY s.batch_date, s.n_rows, s.weights, s.intercept, s.steps
"""


TRAIN_PERCEPTRON = train_sql("perceptron", 32)
TRAIN_SGD = train_sql("sgd", 128)
TRAIN_PASSIVE_AGGRESSIVE = train_sql("passive_aggressive", 32)

LATEST_MODEL_SNAPSHOT = """
SELECT learner, dim, model_id, batch_id, steps, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY learner, dim
                               ORDER BY batch_id DESC, saved_at DESC, model_id DESC) AS rk
  FROM linear_models WHERE weights IS NOT NULL AND len(weights) = dim
) WHERE rk = 1
"""

_LATEST_PERCEPTRON_32 = """
SELECT weights AS w, intercept AS b, steps FROM (
  SELECT *, row_number() OVER (ORDER BY batch_id DESC, saved_at DESC, model_id DESC) AS rk
  FROM linear_models
  WHERE weights IS NOT NULL AND len(weights) = dim AND learner = 'perceptron' AND dim = 32
) WHERE rk = 1
"""

RESUME_TRAINING = train_sql("perceptron", 32, start=_LATEST_PERCEPTRON_32)


def _scored(split: str) -> str:
    parts = []
    for d in (32, 64, 128):
        parts.append(f"""
  SELECT e.mail_id, c.model_id, c.learner, c.dim, e.label,
         {seq_dot('e.features', 'c.weights')} + c.intercept AS margin
  FROM embedded_{d} e JOIN chosen c ON c.dim = {d}
  WHERE e.split = '{split}'""")
    ctes = ", ".join(embedded_cte(d, name=f"embedded_{d}") for d in (32, 64, 128))
    return f"""
WITH {TOKENS_CTE}, {ctes},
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


PREDICT_LINEAR = _scored("test") + """
SELECT mail_id, model_id, learner, dim, label, margin, prediction FROM scored
"""

EVALUATE_SAVED_MODELS = _scored("test") + """,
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

SNAPSHOT_TRAINING_ACCURACY = _scored("train") + """
SELECT model_id, learner, dim, count(*)::BIGINT AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS train_accuracy
FROM scored GROUP BY model_id, learner, dim
"""


def _update(learner: str, w: str, b: str, t: str) -> tuple[str, str, str]:
    """(new w, new b, new t) of one row ``r`` applied to the model ``w``, ``b``, ``t``."""
    m = f"({seq_dot(w, 'r.x')} + {b})"
    if learner == "perceptron":
        upd = f"r.y * {m} <= 0"
        return (f"CASE WHEN {upd} THEN list_transform(list_zip({w}, r.x), "
                f"lambda p: p[1] + r.y * p[2]) ELSE {w} END",
                f"CASE WHEN {upd} THEN {b} + r.y ELSE {b} END", f"{t} + 1")
    if learner == "passive_aggressive":
        sq = seq_dot("r.x", "r.x")
        tau = f"least(1.0::DOUBLE, greatest(0.0::DOUBLE, 1.0::DOUBLE - r.y * {m}) / {sq})"
        return (f"CASE WHEN {sq} = 0 THEN {w} ELSE list_transform(list_zip({w}, r.x), "
                f"lambda p: p[1] + {tau} * r.y * p[2]) END",
                f"CASE WHEN {sq} = 0 THEN {b} ELSE {b} + {tau} * r.y END", f"{t} + 1")
    eta = f"(1.0::DOUBLE / (0.0001::DOUBLE * (1000.0::DOUBLE + {t} - 1)))"
    decay = f"(1.0::DOUBLE - {eta} * 0.0001::DOUBLE)"
    upd = f"r.y * {m} <= 1"
    return (f"CASE WHEN {upd} THEN list_transform(list_zip({w}, r.x), "
            f"lambda p: p[1] * {decay} + {eta} * r.y * p[2]) "
            f"ELSE list_transform({w}, lambda v: v * {decay}) END",
            f"CASE WHEN {upd} THEN {b} + {eta} * r.y ELSE {b} END", f"{t} + 1")


def sharded_sql(learner: str, dim: int, shards: int) -> str:
    """Per-batch report of ``learner`` with ``shards`` shards per batch mixed by row-weighted
    averaging (a single non-empty shard is taken as is)."""
    zeros = _ZEROS.format(dim=dim)
    # Mixed model of the batch the walk row ``q`` belongs to, closing its current shard.
    mix_w = ("CASE WHEN q.k = 0 THEN q.ws ELSE list_transform(list_zip(q.acc_w, q.ws), "
             "lambda p: (p[1] + q.ns * p[2]) / (q.n_tot + q.ns)) END")
    mix_b = "CASE WHEN q.k = 0 THEN q.bs ELSE (q.acc_b + q.ns * q.bs) / (q.n_tot + q.ns) END"
    mix_t = "CASE WHEN q.k = 0 THEN q.ts ELSE q.t0 + greatest(q.n_max, q.ns) END"
    new_w, new_b, new_t = _update(learner, "s.ws0", "s.bs0", "s.ts0")
    return f"""
WITH RECURSIVE {TOKENS_CTE}, {embedded_cte(dim)},
train_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY batch_date, ((mail_id % {shards}) + {shards}) % {shards},
                            mail_id) AS rn,
         batch_date, ((mail_id % {shards}) + {shards}) % {shards} AS shard, label,
         2.0 * label - 1.0 AS y, features AS x
  FROM embedded WHERE split = 'train'
),
walk(rn, batch_date, shard, w0, b0, t0, ws, bs, ts, ns, acc_w, acc_b, n_tot, n_max, k) AS (
  SELECT 0::BIGINT, NULL::DATE, NULL::BIGINT, {zeros}, 0.0::DOUBLE, 1::BIGINT,
         {zeros}, 0.0::DOUBLE, 1::BIGINT, 0::BIGINT, {zeros}, 0.0::DOUBLE, 0::BIGINT,
         0::BIGINT, 0::BIGINT
  UNION ALL
  SELECT s.rn, s.batch_date, s.shard, s.w0n, s.b0n, s.t0n, {new_w}, {new_b}, {new_t},
         s.ns0 + 1, s.acc_w0, s.acc_b0, s.n_tot0, s.n_max0, s.k0
  FROM (
    SELECT r.*, q.*,
      r.rn AS rn, r.batch_date AS batch_date, r.shard AS shard,
      (q.batch_date IS NULL OR r.batch_date <> q.batch_date) AS nb,
      CASE WHEN q.batch_date IS NULL THEN q.w0
           WHEN r.batch_date <> q.batch_date THEN {mix_w} ELSE q.w0 END AS w0n,
      CASE WHEN q.batch_date IS NULL THEN q.b0
           WHEN r.batch_date <> q.batch_date THEN {mix_b} ELSE q.b0 END AS b0n,
      CASE WHEN q.batch_date IS NULL THEN q.t0
           WHEN r.batch_date <> q.batch_date THEN {mix_t} ELSE q.t0 END AS t0n
    FROM walk q JOIN train_rows r ON r.rn = q.rn + 1
  ) s0(rr, rbd, rsh, rlabel, ry, rx, qrn, qbd, qsh, qw0, qb0, qt0, qws, qbs, qts, qns, qaccw,
       qaccb, qntot, qnmax, qk, rn, batch_date, shard, nb, w0n, b0n, t0n),
  LATERAL (
    SELECT s0.rn, s0.batch_date, s0.shard, s0.w0n, s0.b0n, s0.t0n,
      CASE WHEN s0.nb OR s0.shard <> s0.qsh THEN s0.w0n ELSE s0.qws END AS ws0,
      CASE WHEN s0.nb OR s0.shard <> s0.qsh THEN s0.b0n ELSE s0.qbs END AS bs0,
      CASE WHEN s0.nb OR s0.shard <> s0.qsh THEN s0.t0n ELSE s0.qts END AS ts0,
      CASE WHEN s0.nb OR s0.shard <> s0.qsh THEN 0 ELSE s0.qns END AS ns0,
      CASE WHEN s0.nb THEN {zeros}
           WHEN s0.shard <> s0.qsh THEN list_transform(list_zip(s0.qaccw, s0.qws),
                                                       lambda p: p[1] + s0.qns * p[2])
           ELSE s0.qaccw END AS acc_w0,
      CASE WHEN s0.nb THEN 0.0::DOUBLE
           WHEN s0.shard <> s0.qsh THEN s0.qaccb + s0.qns * s0.qbs ELSE s0.qaccb END AS acc_b0,
      CASE WHEN s0.nb THEN 0 WHEN s0.shard <> s0.qsh THEN s0.qntot + s0.qns
           ELSE s0.qntot END AS n_tot0,
      CASE WHEN s0.nb THEN 0 WHEN s0.shard <> s0.qsh THEN greatest(s0.qnmax, s0.qns)
           ELSE s0.qnmax END AS n_max0,
      CASE WHEN s0.nb THEN 0 WHEN s0.shard <> s0.qsh THEN s0.qk + 1 ELSE s0.qk END AS k0
  ) s,
  LATERAL (SELECT s0.ry AS y, s0.rx AS x) r
),
batch_end AS (
  SELECT batch_date, max(rn) AS rn, count(*)::BIGINT AS n_rows FROM train_rows GROUP BY batch_date
),
snap AS (
  SELECT e.batch_date, e.n_rows, {mix_w} AS weights, {mix_b} AS intercept,
         e.rn::BIGINT AS steps
  FROM batch_end e JOIN walk q ON q.rn = e.rn
)
SELECT '{learner}' AS learner, s.batch_date, s.n_rows, s.weights, s.intercept, s.steps,
  avg(CASE WHEN (CASE WHEN {seq_dot('s.weights', 'r.x')} + s.intercept > 0
                      THEN 1.0 ELSE 0.0 END) = r.label THEN 1.0 ELSE 0.0 END) AS train_accuracy
FROM snap s JOIN train_rows r USING (batch_date)
GROUP BY s.batch_date, s.n_rows, s.weights, s.intercept, s.steps
"""


TRAIN_LINEAR_SHARDED = " UNION ALL ".join(
    f"SELECT * FROM ({sharded_sql(learner, 32, 4)})"
    for learner in ("sgd", "perceptron", "passive_aggressive")
)


def _final_model_ctes(learner: str, dim: int, name: str, source: str) -> str:
    """CTEs ``{name}_final`` (weights, intercept, n_train): ``learner`` after every training
    row of ``source`` in (batch_date, mail_id) order, from zero."""
    new_w, new_b, new_t = _step(learner)
    return f"""
{name}_rows AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY batch_date, mail_id) AS rn, 2.0 * label - 1.0 AS y,
         features AS x
  FROM {source} WHERE split = 'train'
),
{name}_walk(rn, w, b, t) AS (
  SELECT 0::BIGINT, {_ZEROS.format(dim=dim)}, 0.0::DOUBLE, 1::BIGINT
  UNION ALL
  SELECT r.rn, {new_w}, {new_b}, {new_t}
  FROM {name}_walk w JOIN {name}_rows r ON r.rn = w.rn + 1
),
{name}_final AS (
  SELECT w AS weights, b AS intercept, rn::BIGINT AS n_train FROM {name}_walk
  WHERE rn = (SELECT max(rn) FROM {name}_walk)
),
{name}_eval AS (
  SELECT count(*)::BIGINT AS n_test,
    count(*) FILTER (WHERE e.label = 0 AND NOT p)::BIGINT AS tn,
    count(*) FILTER (WHERE e.label = 0 AND p)::BIGINT AS fp,
    count(*) FILTER (WHERE e.label = 1 AND NOT p)::BIGINT AS fn,
    count(*) FILTER (WHERE e.label = 1 AND p)::BIGINT AS tp
  FROM (SELECT e.label, {seq_dot('e.features', 'f.weights')} + f.intercept > 0 AS p
        FROM {source} e, {name}_final f WHERE e.split = 'test') e
)"""


_TEST_RATIOS = """
CASE WHEN n_test = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / n_test END AS accuracy,
CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1"""

CLASSIFY_MAILS = f"""
WITH RECURSIVE {TOKENS_CTE}, {embedded_cte(32)},
{_final_model_ctes("perceptron", 32, "p", "embedded")}
SELECT f.n_train, e.n_test, e.tn, e.fp, e.fn, e.tp, {_TEST_RATIOS}
FROM p_eval e, p_final f
"""

COMPARE_LEARNERS = f"""
WITH RECURSIVE {TOKENS_CTE}, {embedded_cte(32, name="embedded_32")},
{embedded_cte(128, name="embedded_128")},
{_final_model_ctes("sgd", 128, "sgd", "embedded_128")},
{_final_model_ctes("perceptron", 32, "per", "embedded_32")},
{_final_model_ctes("passive_aggressive", 32, "pa", "embedded_32")},
evals AS (
  SELECT 'sgd' AS learner, 128 AS dim, * FROM sgd_eval
  UNION ALL SELECT 'perceptron', 32, * FROM per_eval
  UNION ALL SELECT 'passive_aggressive', 32, * FROM pa_eval
)
SELECT learner, dim, n_test, tn, fp, fn, tp, {_TEST_RATIOS} FROM evals
"""


def _shard_reports() -> str:
    return " UNION ALL ".join(
        f"SELECT {s} AS shards, * FROM ({sharded_sql('perceptron', 32, s)})"
        for s in (1, 4, 16, 64)
    )


COMPARE_SHARD_COUNTS = f"""
WITH {TOKENS_CTE}, {embedded_cte(32)},
reports AS ({_shard_reports()}),
finals AS (
  SELECT r.shards, r.weights, r.intercept FROM reports r
  WHERE r.batch_date = (SELECT max(batch_date) FROM reports q WHERE q.shards = r.shards)
),
scored AS (
  SELECT f.shards, e.label, {seq_dot('e.features', 'f.weights')} + f.intercept > 0 AS p
  FROM embedded e, finals f WHERE e.split = 'test'
),
evals AS (
  SELECT shards, count(*)::BIGINT AS n_test,
    count(*) FILTER (WHERE label = 0 AND NOT p)::BIGINT AS tn,
    count(*) FILTER (WHERE label = 0 AND p)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND NOT p)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND p)::BIGINT AS tp
  FROM scored GROUP BY shards
)
SELECT shards, n_test, tn, fp, fn, tp, {_TEST_RATIOS} FROM evals
"""
