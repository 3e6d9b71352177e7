"""Binary classification metric expressions (positive class 1.0; zero denominator -> 0.0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """tn, fp, fn, tp as four conditional counts in one aggregate (rows truth, columns guess)."""
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
    ]


def accuracy() -> Column:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return _ratio(tp + tn, tn + fp + fn + tp)


def precision() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1() -> Column:
    """F1 of class 1.0 (not the class-weighted average)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return _ratio(2 * tp, 2 * tp + fp + fn)


def ratio_columns() -> list[Column]:
    return [
        accuracy().alias("accuracy"),
        precision().alias("precision"),
        recall().alias("recall"),
        f1().alias("f1"),
    ]
