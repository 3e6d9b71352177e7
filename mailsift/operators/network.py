"""A small neural network that turns a mail's features into a probability of spam.

One hidden layer, trained by L-BFGS: every step is one distributed aggregate over all rows, so the
order of the rows doesn't matter and only weights reach the driver.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 16
SEED = 42


def fit(rows: DataFrame, dim: int, hidden: int = HIDDEN) -> PipelineModel:
    """Train on ``rows`` (``label``, ``features`` of width ``dim``), which must hold both labels.

    Features are centred and scaled first.  At the start the output knows only how frequent the labels
    are, and no step raises the loss; so the network never does worse than this guess in training."""
    seen = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if missing := {0.0, 1.0} - set(seen):
        raise ValueError(f"no training mails with label {', '.join(map(str, sorted(missing)))}")
    first = np.random.default_rng(SEED).normal(scale=dim ** -0.5, size=dim * hidden)
    start = [*first, *np.zeros(hidden), *np.zeros(2 * hidden), log(seen[0.0]), log(seen[1.0])]
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True)
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=[dim, hidden, 2], initialWeights=Vectors.dense(start)
    )
    return Pipeline(stages=[scaler, network]).fit(_with_vector(rows).select("label", "vector"))


def predict(rows: DataFrame, network: PipelineModel) -> DataFrame:
    """``split``, ``label``, ``prediction`` (1.0 if the probability of spam exceeds 0.5) and ``loss`` of each row.

    The loss is -ln of the probability given to the true label, computed from the log odds, so it is
    finite even where that probability rounds to 0."""
    raw = vector_to_array("rawPrediction")
    odds = network.transform(_with_vector(rows)).select("split", "label", (F.get(raw, F.lit(1)) - F.get(raw, F.lit(0))).alias("odds"))
    wrong = F.when(F.col("label") == 1.0, -F.col("odds")).otherwise(F.col("odds"))
    return odds.select(
        "split", "label", F.when(F.col("odds") > 0, 1.0).otherwise(0.0).alias("prediction"),
        (F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))).alias("loss"),
    )


def _with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vector", array_to_vector("features"))
