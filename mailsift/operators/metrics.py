"""Evaluation aggregates: confusion counts, ratios, heatmap cells and run comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.operators.labels import utc_date
from mailsift.operators.ranking import running_sums

CELLS = (
    # (cell name, count column, truth, predicted) in heatmap order.
    ("True Neg", "tn", 0.0, 0.0),
    ("False Pos", "fp", 0.0, 1.0),
    ("False Neg", "fn", 1.0, 0.0),
    ("True Pos", "tp", 1.0, 1.0),
)


def usable_scores(scored: DataFrame) -> DataFrame:
    """Stored predictions, each (mail_id, model_id) once, failed scorings left out."""
    return scored.where(F.col("prediction").isNotNull()).dropDuplicates(["model_id", "mail_id"])


def confusion_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    """tn, fp, fn, tp per group: one partial + final aggregate."""
    return scored.groupBy(*by).agg(*confusion_aggs())


def with_ratios(counts: DataFrame) -> DataFrame:
    return counts.select("*", *ratio_columns())


def confusion_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Four named cells per group with count, truth, prediction, share and display text."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("cell"),
            F.col(col).cast("bigint").alias("n"),
            F.lit(truth).alias("truth"),
            F.lit(pred).alias("predicted"),
        )
        for name, col, truth, pred in CELLS
    ])
    out = counts.select(*by, total.alias("_total"), F.inline(cells))
    share = F.coalesce(F.try_divide(F.col("n").cast("double"), F.col("_total").cast("double")),
                       F.lit(0.0))
    text = F.concat_ws(
        "\n", F.col("cell"), F.col("n").cast("string"),
        F.concat(F.format_string("%.2f", share * 100), F.lit("%")),
    )
    return out.select(*by, "cell", "n", "truth", "predicted", share.alias("share"),
                      text.alias("text"))


def metrics_by_day(scored: DataFrame) -> DataFrame:
    """Per (model_id, UTC scoring day) counts and ratios, plus an all-days row (day null)
    whose ratios come from the summed day counts."""
    daily = confusion_counts(
        scored.withColumn("day", utc_date(F.col("scored_at"))), ["model_id", "day"]
    )
    overall = daily.groupBy("model_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")]
    ).withColumn("day", F.lit(None).cast("date"))
    both = daily.unionByName(overall)
    return with_ratios(both).select(
        "model_id", "day", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"
    )


def compare_runs(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Runs grouped by (learner, dim) with summed counts and ratios of the sums.

    Counts are aggregated per model_id first, so the join with the model table involves one
    row per run; runs missing from the model table form a (null, null) group.
    """
    per_run = confusion_counts(scored, ["model_id"])
    meta = models.select("model_id", "learner", "dim").dropDuplicates(["model_id"])
    grouped = (
        per_run.join(meta, "model_id", "left")
        .groupBy("learner", "dim")
        .agg(
            F.countDistinct("model_id").alias("runs"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
        )
    )
    return with_ratios(grouped)


def rank_quality(scored: DataFrame) -> DataFrame:
    """How well each run's margins rank spam above ham, and the threshold with the best F1.

    ``auc`` is the share of (spam, ham) pairs in the right order, ties counting half, or null without
    such a pair. Mails with a margin of at least ``threshold`` are called spam; of equally good
    thresholds the highest counts. Rows without a margin or a label of 0 or 1 are left out."""
    usable = scored.where(F.col("margin").isNotNull() & ~F.isnan("margin") & F.col("label").isin(0.0, 1.0))
    counts = usable.dropDuplicates(["model_id", "mail_id"]).groupBy("model_id", "margin").agg(
        F.count_if(F.col("label") == 1.0).alias("spam"), F.count_if(F.col("label") == 0.0).alias("ham")
    )
    at = running_sums(counts, "model_id", F.col("margin").desc(), ["spam", "ham"])
    tp, called = F.col("spam_so_far"), F.col("spam_so_far") + F.col("ham_so_far")
    best = F.struct(
        (2.0 * tp / (called + F.col("spam_total"))).alias("f1"), F.col("margin").alias("threshold"),
        (tp / called).alias("precision"), F.coalesce(F.try_divide(tp, F.col("spam_total")), F.lit(0.0)).alias("recall"),
    )
    # Twice the pairs in the wrong order: ham above each spam mail, and half of that beside it.
    wrong = F.col("spam").cast("decimal(20,0)") * (2 * F.col("ham_so_far") - F.col("ham"))
    runs = at.groupBy("model_id").agg(
        F.sum("spam").alias("n_spam"), F.sum("ham").alias("n_ham"), F.sum(wrong).cast("double").alias("wrong"),
        F.max(best).alias("best"),
    )
    pairs = 2.0 * F.col("n_spam") * F.col("n_ham")
    return runs.select(
        "model_id", "n_spam", "n_ham", (1 - F.try_divide("wrong", pairs)).alias("auc"),
        *[F.col(f"best.{c}") for c in ("threshold", "precision", "recall", "f1")],
    )


def compare_by_mail(new: DataFrame, stored: DataFrame, models: DataFrame) -> DataFrame:
    """Where a new model and each stored run were right, over the mails that both scored.

    Both are judged by the labels of ``new``.  Runs missing from ``models`` keep a null learner."""
    ours, theirs = F.col("prediction") == F.col("label"), F.col("stored") == F.col("label")
    both = stored.select("model_id", "mail_id", F.col("prediction").alias("stored")).join(
        new.select("mail_id", "label", "prediction"), "mail_id"
    )
    counts = both.groupBy("model_id").agg(
        F.count("*").alias("n"), F.count_if(ours & theirs).alias("both_right"),
        F.count_if(ours & ~theirs).alias("only_new_right"), F.count_if(~ours & theirs).alias("only_stored_right"),
        F.count_if(~ours & ~theirs).alias("both_wrong"),
    )
    meta = models.select("model_id", "learner", "dim").dropDuplicates(["model_id"])
    right = lambda own: (F.col("both_right") + F.col(own)) / F.col("n")
    return counts.join(meta, "model_id", "left").select(
        "model_id", "learner", "dim", "n", "both_right", "only_new_right", "only_stored_right", "both_wrong",
        right("only_new_right").alias("new_accuracy"), right("only_stored_right").alias("stored_accuracy"),
    )
