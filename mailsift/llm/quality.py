"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

A document's statistics become a vector. For every language and source, the minimum covariance
determinant method finds the centre and covariance of the most central three quarters of the
documents. It starts from several points at once, moves each to the documents nearest to it until
the determinants fall no more, and takes the smallest. A document too far from that centre by
Mahalanobis distance is rejected, so rejected kinds of text can't pull the estimates towards
themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.columns import text_or_empty, without
from mailsift.store import materialize

GAP = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: The vector, with a spread for each part below which differences don't matter.
VECTOR = {
    "log_word_length": 0.05,
    "root_symbol_share": 0.04,
    "dup_line_share": 0.1,
    "repeat_word_share": 0.1,
}
#: Share of documents that the estimates rest on.
CENTRAL = 0.75
#: Makes the covariance of the central share of a normal distribution that of the whole, for
#: four dimensions.
CONSISTENCY = 1.486
#: Squared distance that one in 10,000 documents exceeds under a normal distribution.
MAX_DISTANCE = 23.5
#: Sources with fewer documents of a language are estimated together.
MIN_GROUP = 100
#: The estimates start from these quantiles of every part of the vector.
STARTS = (0.5, 0.2, 0.8)
#: A fall of the determinant's logarithm that still counts.
LEAST_FALL = 1e-3

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by word and line counts of the whole text.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those that equal an earlier
    one, and ``n_repeat_words`` the words inside three words in a row that occur twice or more.
    """
    rest = without(docs, "text", "n_lines", *STATISTICS)
    given = [F.col(f"`{c}`") for c in rest.columns]
    text = text_or_empty()
    split = docs.select(
        *given,
        F.filter(F.split(text, GAP + "+"), lambda x: x != "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"),
        (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", "")))
        .cast("long").alias("n_symbols"),
    )
    words = [lambda i, k=k: F.get("__words", i + k) for k in (-1, 0, 1)]
    hashed = F.transform(
        F.sequence(F.lit(1), F.size("__words") - 2),
        lambda i: F.struct(F.xxhash64(*[w(i) for w in words]).alias("run"), i.cast("long").alias("place")),
    )
    runs, places = F.col("__runs"), F.col("__places")
    same = lambda x, i: F.coalesce(x["run"] == F.get(runs, i)["run"], F.lit(False))
    found_again = F.filter(runs, lambda x, i: same(x, i - 1) | same(x, i + 1))
    return (
        split.withColumn("__runs", F.when(F.size("__words") > 2, F.sort_array(hashed)))
        .withColumn("__places", F.sort_array(F.transform(found_again, lambda x: x["place"])))
        .select(
            *given,
            F.size("__words").cast("long").alias("n_words"),
            F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            F.size("__lines").cast("long").alias("n_lines"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(
                F.transform(places, lambda p, i: F.least(
                    F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long"))
                )),
                F.lit(0).cast("long"), lambda a, b: a + b,
            ), F.lit(0).cast("long")).alias("n_repeat_words"),
        )
    )


def _squared_distance() -> Column:
    """From the joined estimate's centre, scaled by its whitening matrix."""
    names = list(VECTOR)
    apart = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(names)]
    rows = [reduce(add, [F.col(f"w{i}{j}") * apart[j] for j in range(i + 1)]) for i in range(len(names))]
    return reduce(add, [row * row for row in rows])


def _whitened(moments: DataFrame) -> DataFrame:
    """Centre and inverse Cholesky factor of the covariance, from sums over a group."""
    size, n = len(VECTOR), F.col("n")
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / n for i in range(size)})
    floors = list(VECTOR.values())
    low = {}
    for i in range(size):
        for j in range(i + 1):
            cov = CONSISTENCY * (F.col(f"s{i}{j}") / n - F.col(f"m{i}") * F.col(f"m{j}"))
            rest = [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)]
            left = reduce(lambda a, b: a - b, rest, cov + (floors[i] ** 2 if i == j else 0.0))
            # Rounding may leave a little less than the floor.
            low[i, j] = F.sqrt(F.greatest(left, F.lit(floors[i] ** 2 / 4))) if i == j else left / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", low[i, j])
    for j in range(size):
        out = out.withColumn(f"w{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in range(j + 1, size):
            rest = reduce(add, [F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)])
            out = out.withColumn(f"w{i}{j}", -rest / F.col(f"l{i}{i}"))
    return out.select("__lang", "pool", "start", *_estimate_columns())


def _log_determinant() -> Column:
    return -2 * reduce(add, [F.log(f"w{i}{i}") for i in range(len(VECTOR))])


def _estimate_columns() -> list[str]:
    size = range(len(VECTOR))
    return [f"m{i}" for i in size] + [f"w{i}{j}" for i in size for j in range(i + 1)]


def _central_step(vectors: DataFrame, pools: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from each group's documents nearest to the old ones.

    Sums are taken per narrow band of distances, and whole bands from the centre outwards are
    added until the central share is reached; so no group is ever sorted or held in one place.
    """
    names = list(VECTOR)
    sums = {"n": F.lit(1)} | {f"s{i}": F.col(a) for i, a in enumerate(names)} | {
        f"s{i}{j}": F.col(a) * F.col(names[j]) for i, a in enumerate(names) for j in range(i + 1)
    }
    band = F.floor(8 * F.log2(_squared_distance() + 1e-4))
    bands = (
        vectors.join(pools.join(estimates, ["__lang", "pool"]), ["__lang", "__source"])
        .withColumn("band", band)
        .groupBy("__lang", "pool", "start", "band").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    )
    group = Window.partitionBy("__lang", "pool", "start")
    inner = group.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    central = bands.withColumns({
        "inside": F.coalesce(F.sum("n").over(inner), F.lit(0)), "all": F.sum("n").over(group),
    }).where(F.col("inside") < CENTRAL * F.col("all"))
    return _whitened(central.groupBy("__lang", "pool", "start").agg(*[F.sum(s).alias(s) for s in sums]))


def minimum_determinants(vectors: DataFrame, pools: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant for each language and pool of sources.

    Steps end when no determinant falls any more. The estimates are small: a row per start, pool
    and language, stored after each step as each depends on the one before."""
    spark = vectors.sparkSession
    points = vectors.join(pools, ["__lang", "__source"]).groupBy("__lang", "pool").agg(
        *[F.percentile_approx(name, list(STARTS)).alias(f"q{i}") for i, name in enumerate(VECTOR)]
    )
    starts = F.explode(F.sequence(F.lit(0), F.lit(len(STARTS) - 1))).alias("start")
    estimates = points.select("*", starts).select(
        "__lang", "pool", "start", *[F.get(f"q{i}", F.col("start")).alias(f"m{i}") for i in range(len(VECTOR))],
        # At first with the least spreads.
        *[F.lit(1 / floor if i == j else 0.0).alias(f"w{i}{j}")
          for i, floor in enumerate(VECTOR.values()) for j in range(i + 1)],
    )
    # The first step has no determinant to compare with.
    estimates, lowest = materialize(spark, _central_step(vectors, pools, estimates), "quality-estimates"), None
    while True:
        total = estimates.agg(F.sum(_log_determinant())).first()[0]
        if total is None or lowest is not None and total > lowest - LEAST_FALL:
            break
        lowest = total
        estimates = materialize(spark, _central_step(vectors, pools, estimates), "quality-estimates")
    ranked = F.struct(_log_determinant().alias("determinant"), "start", *_estimate_columns())
    return estimates.groupBy("__lang", "pool").agg(F.min(ranked).alias("best")).select(
        "__lang", "pool", *[f"best.{c}" for c in _estimate_columns()]
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``docs`` has ``text``, ``lang`` and ``source``. All columns but ``text`` stay (those named
    like a result are replaced), and rows are judged one by one, so repeated rows stay too. Added:
    the statistics of :func:`text_statistics`; ``base_failed``, for texts of fewer than 50 words or
    with more than half of their words in repeated runs; ``distance``, squared, null if
    ``base_failed``; and ``kept``. Null texts have no words and fail. Null and empty languages or
    sources are one group. A group whose documents are all alike rejects none of them.
    """
    spark = docs.sparkSession
    names = ("base_failed", "distance", "kept", "__lang", "__source", *VECTOR)
    measured = text_statistics(
        without(docs, *names).withColumns({
            "__lang": F.coalesce("lang", F.lit("")), "__source": F.coalesce("source", F.lit("")),
        })
    )
    stored = materialize(spark, measured.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "log_word_length": F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + 1e-9),
        "root_symbol_share": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }), "text-statistics")

    vectors = stored.where(~F.col("base_failed")).select("__lang", "__source", *VECTOR)
    sizes = vectors.groupBy("__lang", "__source").count()
    pools = sizes.select(
        "__lang", "__source",
        # Small sources share a pool that no source is named like.
        F.when(F.col("count") >= MIN_GROUP, F.concat(F.lit("="), "__source")).otherwise("").alias("pool"),
    )
    estimates = minimum_determinants(vectors, pools)

    # One small row per language and source, stored because the plan behind it is long.
    known = materialize(spark, pools.join(estimates, ["__lang", "pool"]), "quality-estimates")
    distance = F.when(~F.col("base_failed"), _squared_distance())
    return (
        stored.join(known, ["__lang", "__source"], "left")
        .withColumn("distance", distance)
        .withColumn("kept", F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)))
        .select(*[F.col(f"`{c}`") for c in measured.columns if c not in ("__lang", "__source")],
                "base_failed", "distance", "kept")
    )
