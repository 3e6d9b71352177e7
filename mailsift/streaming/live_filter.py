"""A spam filter that runs on the live feed: each day is judged with what earlier days taught.

The filter is naive Bayes on word counts. Every micro-batch adds the word counts of its training
records, by day. The filter of a day is all that was counted before it; it is saved, and that of a
later day starts from it, so a micro-batch doesn't go back to the records of earlier days.

A record may also arrive after later days were judged. Then these days are judged again, and their
new figures take the place of the old ones; so the result doesn't depend on how lines arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.metrics import confusion_aggs, ratio_columns
from mailsift.models import ModelStore, SavedModel
from mailsift.operators.embedding import with_tokens
from mailsift.operators.labels import utc_date
from mailsift.operators.naive_bayes import NaiveBayes
from mailsift.operators.terms import bounded_broadcast
from mailsift.streaming.feed import FeedStream

CELLS = ("tn", "fp", "fn", "tp")
RESULT = ("day date, n_known long, n_terms long, tn long, fp long, fn long, tp long, "
          "accuracy double, precision double, recall double, f1 double")


def known_before(counts: DataFrame, key: str, sums: list[str], days: list[dt.date]) -> DataFrame:
    """``sums`` of each ``key`` over all earlier days, for each of ``days`` that has any.

    ``counts`` has ``key``, ``day`` and ``sums``. A key has at most one row for each day once its counts
    are added up, so no key makes a task large."""
    daily = counts.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(key).orderBy("day")
    so_far = daily.select(
        key, "day", F.lead("day").over(order).alias("next"), *[F.sum(c).over(order).alias(c) for c in sums]
    )
    wanted = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    mine = F.filter(wanted, lambda d: (d > F.col("day")) & (F.col("next").isNull() | (d <= F.col("next"))))
    return so_far.select(F.explode(mine).alias("day"), key, *sums)


def judge(records: DataFrame, terms: DataFrame, classes: DataFrame) -> DataFrame:
    """``log_odds`` of spam and ``prediction`` of each record under the filter of its day.

    ``records`` has ``line_id``, ``pos``, ``day``, ``label`` and ``stop_tokens``. Days whose filter lacks
    a label aren't judged; their records are left out. Words that the filter doesn't know count nothing."""
    sizes = classes.groupBy("day").agg(
        *[F.sum(F.when(F.col("label") == y, F.col("mails"))).cast("double").alias(f"{c}_mails") for c, y in (("ham", 0.0), ("spam", 1.0))]
    ).where("ham_mails > 0 and spam_mails > 0")
    # One row for each day.
    totals = terms.groupBy("day").agg(*[(F.sum(c) + F.count("*")).cast("double").alias(f"all_{c}") for c in ("ham", "spam")])
    chance = lambda c: (F.col(c) + 1.0) / F.col(f"all_{c}")
    weights = terms.join(F.broadcast(totals), "day").select(
        "day", "term", (F.log(chance("spam")) - F.log(chance("ham"))).cast("decimal(28,18)").alias("weight")
    )
    key = ["line_id", "pos", "day", "label"]
    judged = records.join(F.broadcast(sizes), "day")
    words = judged.select(*key, "ham_mails", "spam_mails", F.explode_outer("stop_tokens").alias("term"))
    summed = words.join(bounded_broadcast(weights), ["day", "term"], "left").groupBy(*key, "ham_mails", "spam_mails").agg(
        F.sum("weight").cast("double").alias("said")
    )
    odds = F.coalesce("said", F.lit(0.0)) + F.log(F.col("spam_mails") / F.col("ham_mails"))
    return summed.select(*key, odds.alias("log_odds")).withColumn(
        "prediction", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0)
    )


class LiveFilter:
    """The filter as a service below ``root``; ``name`` is that of its saved models.

    ``source`` and ``options`` are those of :class:`~mailsift.streaming.feed.FeedStream`: with ``every``
    and ``until`` it keeps running. Started again with the same root, it goes on from its saved models."""

    def __init__(self, spark: SparkSession, source: str | DataFrame, root: str, name: str = "live_filter", **options):
        self.spark, self.name = spark, name
        self.feed = FeedStream(spark, source, root, **options)
        self.store = ModelStore(spark, f"{self.feed.root}/models")

    def run(self) -> DataFrame:
        """Judge and learn until the feed ends or is stopped; returns :meth:`results`."""
        self.feed.run(self._handle, self.name)
        return self.results()

    def filter_of(self, day: dt.date) -> NaiveBayes:
        """The saved filter that ``day`` was judged with."""
        saved = self._saved(F.col("day") == day)
        if saved is None:
            raise LookupError(f"no filter was saved for {day}")
        return NaiveBayes(*(saved[1].table(t).where(F.col("day") == day).drop("day") for t in ("terms", "classes")))

    def predictions(self) -> DataFrame | None:
        """The last judgement of every record, or None if no day was judged."""
        stored = self.feed.read("predictions")
        if stored is None:
            return None
        newest = F.max_by(F.struct("day", "label", "log_odds", "prediction"), "epoch").alias("last")
        return stored.groupBy("line_id", "pos").agg(newest).select("line_id", "pos", "last.*")

    def results(self) -> DataFrame:
        """One row per judged day: what its filter had learnt from, and how often it was right."""
        stored = self.feed.read("judged_days")
        if stored is None:
            return self.spark.createDataFrame([], RESULT)
        # Figures of a whole day replace all before them; others add to these.
        whole = F.max(F.when(F.col("whole"), F.col("epoch"))).over(Window.partitionBy("day"))
        valid = stored.withColumn("since", F.coalesce(whole, F.lit(0))).where("epoch >= since")
        return valid.groupBy("day").agg(
            *[F.max_by(c, "epoch").alias(c) for c in ("n_known", "n_terms")], *[F.sum(c).alias(c) for c in CELLS]
        ).select("day", "n_known", "n_terms", *CELLS, *ratio_columns())

    def _saved(self, which: Column) -> tuple[dt.date, SavedModel] | None:
        """The latest day among ``which`` that has a filter, and the newest model that holds it."""
        saved = self.feed.read("daily_filters")
        row = saved.where(which).orderBy(F.desc("day"), F.desc("epoch")).first() if saved is not None else None
        return (row.day, SavedModel(self.spark, row.folder)) if row else None

    def _learn(self, records: DataFrame, epoch: int) -> None:
        """Count the words and records of each label, by day."""
        train = records.where(F.col("stream") == "train")
        of = lambda label: F.count_if(F.col("label") == label)
        words = train.select("day", "label", F.explode("stop_tokens").alias("term"))
        self.feed.write_epoch(words.groupBy("day", "term").agg(of(0.0).alias("ham"), of(1.0).alias("spam")), "learnt_terms", epoch)
        self.feed.write_epoch(train.groupBy("day", "label").agg(F.count("*").alias("mails")), "learnt_mails", epoch)

    def _save_filters(self, days: list[dt.date], epoch: int) -> SavedModel:
        """Save the filter of each of ``days``, from the last filter before them and the counts since."""
        base = self._saved((F.col("day") <= days[0]) & (F.col("epoch") < epoch))

        def known(saved: str, learnt: str, key: str, sums: list[str]) -> DataFrame:
            counts = self.feed.read(learnt).select(key, "day", *sums)
            if base is not None:
                day, before = base
                old = before.table(saved).where(F.col("day") == day).withColumn("day", F.date_sub("day", 1))
                counts = counts.where(F.col("day") >= day).unionByName(old.select(key, "day", *sums))
            return known_before(counts, key, sums, days)

        model = self.store.save(
            self.name, terms=known("terms", "learnt_terms", "term", ["ham", "spam"]),
            classes=known("classes", "learnt_mails", "label", ["mails"]),
        )
        rows = [(day, model.folder) for day in days]
        self.feed.write_epoch(self.spark.createDataFrame(rows, "day date, folder string"), "daily_filters", epoch)
        return model

    def _handle(self, batch: DataFrame, epoch: int) -> None:
        dated = lambda records: with_tokens(records.withColumn("day", utc_date(F.col("received_at"))), "body")
        new = dated(self.feed.land(batch, epoch))
        self._learn(new, epoch)
        first = new.agg(F.min(F.when(F.col("stream") == "train", F.col("day")))).first()[0]
        # What was learnt now changes the filters of all later days.
        changed = F.lit(False) if first is None else F.col("day") > first
        records = new.where(~changed).withColumn("whole", F.lit(False))
        if first is not None:
            later = self.feed.read("records").where(F.col("received_at") >= F.lit(first).cast("timestamp"))
            records = records.unionByName(dated(later.drop("epoch")).where(changed).withColumn("whole", F.lit(True)))
        days = sorted(r.day for r in records.select("day").distinct().collect())
        if not days:
            return
        model = self._save_filters(days, epoch)
        terms, classes = model.table("terms"), model.table("classes")
        self.feed.write_epoch(judge(records, terms, classes), "predictions", epoch)
        counts = self.feed.read_epoch("predictions", epoch).groupBy("day").agg(*confusion_aggs())
        sizes = classes.groupBy("day").agg(F.sum("mails").alias("n_known")).join(
            terms.groupBy("day").agg(F.count("*").alias("n_terms")), "day", "left"
        ).na.fill(0, ["n_terms"])
        whole = F.lit(False) if first is None else F.col("day") > F.lit(first)
        self.feed.write_epoch(counts.join(sizes, "day").withColumn("whole", whole), "judged_days", epoch)
