"""Multinomial naive Bayes over word counts.

Training is one aggregate over the terms, so the order of the mails doesn't matter. The model is two
tables: ``terms`` with each term's count in ham and in spam, and ``classes`` with the mails of each
label.  Log odds are summed as decimals, so equal texts get equal results however rows are dealt out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.ranking import global_rank
from mailsift.operators.terms import VOCAB_CAP, bounded_broadcast


@dataclass
class NaiveBayes:
    terms: DataFrame  # term, ham, spam
    classes: DataFrame  # label, mails

    def mails(self) -> dict[float, int]:
        """Training mails of each label; training must have seen both."""
        found = {r.label: r.mails for r in self.classes.collect()}
        if missing := {0.0, 1.0} - set(found):
            raise ValueError(f"no training mails with label {', '.join(map(str, sorted(missing)))}")
        return found

    def prior(self) -> Column:
        """ln of the share of spam over the share of ham."""
        mails = self.mails()
        return F.log(F.lit(float(mails[1.0])) / F.lit(float(mails[0.0])))

    def weights(self) -> DataFrame:
        """``term`` and ``weight``, by how much one occurrence moves the log odds towards spam."""
        sums = self.terms.agg(
            F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ham", "spam")]
        ).first()
        chance = lambda c: (F.col(c) + 1.0) / F.lit(float(sums[c] + sums.n))
        return self.terms.select("term", (F.log(chance("spam")) - F.log(chance("ham"))).alias("weight"))


def fit(train: DataFrame, cap: int = VOCAB_CAP) -> NaiveBayes:
    """Count the terms of ``train`` (``label``, ``stop_tokens``); the ``cap`` most frequent ones stay.

    Equally frequent terms go by code points."""
    words = train.select("label", F.explode("stop_tokens").alias("term"))
    terms = words.groupBy("term").agg(
        F.count_if(F.col("label") == 0.0).alias("ham"), F.count_if(F.col("label") == 1.0).alias("spam")
    )
    order = [(F.col("ham") + F.col("spam")).desc(), F.col("term").asc()]
    ranked = global_rank(terms, order, "_rank", "term_counts").where(F.col("_rank") < cap)
    return NaiveBayes(ranked.drop("_rank"), train.groupBy("label").agg(F.count("*").alias("mails")))


def predict(mails: DataFrame, model: NaiveBayes, keep: list[str]) -> DataFrame:
    """``keep``, ``log_odds`` of spam and ``prediction`` (1.0 if they are positive) of every mail.

    ``keep`` starts with a unique key. Tokens outside the vocabulary count nothing; a mail without any
    known term gets the odds of the training mails' labels."""
    exact = F.col("weight").cast("decimal(28,18)")
    words = mails.select(*keep, F.explode_outer("stop_tokens").alias("term"))
    summed = words.join(bounded_broadcast(model.weights()), "term", "left").groupBy(*keep).agg(F.sum(exact).alias("sum"))
    odds = F.coalesce(F.col("sum").cast("double"), F.lit(0.0)) + model.prior()
    return summed.select(*keep, odds.alias("log_odds")).withColumn(
        "prediction", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0)
    )


def explain(mails: DataFrame, predicted: DataFrame, model: NaiveBayes, most: int = 5) -> DataFrame:
    """The terms that spoke most for each prediction, as ``place`` 1 to ``most`` of every mail.

    ``predicted`` has ``mail_id``, ``label`` and ``prediction``. Terms that spoke against it, or for
    neither side, are left out."""
    counts = mails.select("mail_id", F.explode("stop_tokens").alias("term")).groupBy("mail_id", "term").agg(
        F.count("*").alias("n")
    )
    toward = F.when(F.col("prediction") == 1.0, F.col("weight")).otherwise(-F.col("weight"))
    spoken = (
        counts.join(bounded_broadcast(model.weights()), "term")
        .join(predicted.select("mail_id", "label", "prediction"), "mail_id")
        .withColumn("weight", F.round(F.col("n") * toward, 9)).where(F.col("weight") > 0)
    )
    order = Window.partitionBy("mail_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    return spoken.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select(
        "mail_id", "place", "label", "prediction", "term", "n", "weight"
    )
