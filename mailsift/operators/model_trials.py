"""Many linear models at once: train learners side by side, and measure all of their snapshots.

Models are small and many, rows are large: so the models go to the rows.  One pass over the rows
scores them all, and each task sends one row of counts per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators.linear import chunked, pass_dense
from mailsift.session import ship_package

#: Rows scored at once; their margins under every model are held together.
BLOCK_ROWS = 1024


def _matrix(column: pd.Series, dim: int) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column]) if len(column) else np.empty((0, dim))


def confusion_by_model(rows: DataFrame, models: DataFrame, dim: int) -> DataFrame:
    """``model``, tn, fp, fn and tp of every model over ``rows`` (``label``, ``features``).

    ``models`` has ``model`` (a number), ``weights`` and ``intercept``; it goes to the driver and to
    every task, so it must stay model-sized: a year of daily snapshots at width 128 takes 0.4 MB.
    If both sides have a column ``fold``, models are measured on the rows of their fold alone.
    Margins add up in element order, as everywhere, so no prediction differs from single scoring.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folds = "fold" in rows.columns and "fold" in models.columns
    chosen = models.select("model", "weights", "intercept", (F.col("fold") if folds else F.lit(0)).alias("fold")).toPandas()
    weights = _matrix(chosen["weights"], dim)
    shared = spark.sparkContext.broadcast((weights, chosen["intercept"].to_numpy(float), chosen["fold"].to_numpy(), chosen["model"].to_numpy()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, intercept, fold, model = shared.value
        cells = np.zeros((len(model), 4), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.iloc[at:at + BLOCK_ROWS]
                x, label = _matrix(block["features"], dim), block["label"].to_numpy(float)
                margin = np.zeros((len(x), len(model)))
                for k in range(dim):
                    margin += x[:, k, None] * weights[:, k]
                guess = margin + intercept > 0
                mine = block["fold"].to_numpy()[:, None] == fold
                for cell, (truth, called) in enumerate([(0, False), (0, True), (1, False), (1, True)]):
                    cells[:, cell] += ((label == truth)[:, None] & mine & (guess == called)).sum(0)
        yield pd.DataFrame({"model": model, **dict(zip(("tn", "fp", "fn", "tp"), cells.T))})

    source = rows.select("label", "features", (F.col("fold") if folds else F.lit(0)).alias("fold"))
    counts = source.mapInPandas(count, "model long, tn long, fp long, fn long, tp long")
    return counts.groupBy("model").agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp")])


def train_without_folds(rows: DataFrame, settings: list[tuple[str, float | None]], folds: int, dim: int) -> DataFrame:
    """One model for every setting and fold, trained on the rows of all other folds.

    ``settings`` are pairs of a learner and its parameter.  ``rows`` has ``fold``, ``batch_date``,
    ``mail_id``, ``label`` and ``features``, and each model takes them by date and id.  The models
    learn side by side, one task each, from one chunk of the rows after another; so no task reads
    more than a chunk, and only the models travel between chunks.  Returns ``setting`` (its place in
    the list), ``fold``, ``weights`` and ``intercept``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    tasks, order = len(settings) * folds, ["batch_date", "mail_id"]
    others = F.filter(F.sequence(F.lit(0), F.lit(tasks - 1)), lambda task: task % folds != F.col("fold"))
    staged, chunks = chunked(spark, rows.select("fold", *order, "label", "features"), order, 64 + 8 * dim, "trial_rows")
    known = {}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = None
        for batch in batches:
            if len(batch):
                if task is None:
                    task = int(batch["task"].iloc[0])
                    weights, b, t = known.get(task, (np.zeros(dim), 0.0, 1))
                    w = np.array(weights, dtype=np.float64)
                learner, param = settings[task // folds]
                y = 2 * batch["label"].to_numpy(float) - 1
                w, b, t = pass_dense(learner, w, b, t, _matrix(batch["features"], dim), y, param)
        if task is not None:
            yield pd.DataFrame({"task": [task], "weights": [w], "intercept": [b], "t": [t]})

    for k in range(chunks):
        copies = staged.where(F.col("chunk") == k).select(F.explode(others).alias("task"), *order, "label", "features")
        ordered = copies.repartitionById(tasks, F.col("task")).sortWithinPartitions("task", *order)
        learnt = ordered.mapInPandas(fit, "task int, weights array<double>, intercept double, t long").collect()
        known |= {r.task: (r.weights, r.intercept, r.t) for r in learnt}
    return spark.createDataFrame(
        [(task // folds, task % folds, w, b) for task, (w, b, _) in sorted(known.items())],
        "setting int, fold int, weights array<double>, intercept double",
    )
