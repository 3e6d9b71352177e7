import math
import threading

import pytest
from pyspark.sql import functions as F
from mailsift.operators import network


def test_network_learns_what_no_line_can_separate(spark):
    # Spam if both features agree; repeated rows count each.
    rows = [(float(a == b), [float(a), float(b)]) for a in (0, 1) for b in (0, 1)] * 5
    rows = spark.createDataFrame(rows + [(1.0, [0.0, 0.0])] * 3, "label double, features array<double>")
    found = network.predict(rows.withColumn("split", F.lit("train")), network.fit(rows, 2)).collect()
    assert all(r.label == r.prediction for r in found)
    assert all(math.isfinite(r.loss) and 0 <= r.loss < math.log(2) for r in found)


def test_network_needs_both_labels(spark):
    rows = spark.createDataFrame([(0.0, [1.0]), (0.0, [2.0])], "label double, features array<double>")
    with pytest.raises(ValueError, match="label 1.0"):
        network.fit(rows, 1)
