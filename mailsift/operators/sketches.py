"""Approximate token statistics: heavy hitters and distinct counts, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.store import materialize

#: Tokens tracked by the frequency sketch; an estimate is off by about 3 / 100,000 of all tokens.
DEFAULT_COUNTERS = 100_000
HLL_LG_CONFIG_K = 16


def heavy_hitters(df: DataFrame, column: str = "stop_tokens", top: int = 1000,
                  counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Estimated ``top`` most frequent tokens of an ARRAY<STRING> column: (term, est_n).

    Each partition keeps a sketch of at most ``counters`` tokens, and only sketches are merged.
    """
    if counters < top:
        raise ValueError("need at least as many counters as listed tokens")
    tokens = df.select(F.explode(column).alias("term")).where(F.col("term").isNotNull())
    found = tokens.agg(F.expr(f"approx_top_k(term, {int(top)}, {int(counters)})").alias("found"))
    return found.select(F.inline("found")).select(
        F.col("item").alias("term"), F.col("count").cast("bigint").alias("est_n")
    )


def distinct_tokens(df: DataFrame, column: str = "stop_tokens", by: str = "label") -> DataFrame:
    """Estimated distinct tokens per ``by`` value plus an overall row (``by`` null).

    One HLL sketch per group; the overall estimate is the union of the group sketches, so
    the tokens are scanned once and never shuffled.  The sketch skips empty strings, so a
    character goes before every token."""
    per_group = df.select(by, F.explode(column).alias("_t")).select(
        by, F.concat(F.lit("t"), "_t").alias("_t")
    ).groupBy(by).agg(
        F.hll_sketch_agg("_t", HLL_LG_CONFIG_K).alias("_s")
    )
    # One small row per group: stored once, then read for both outputs.
    per_group = materialize(df.sparkSession, per_group, "distinct_token_sketches")
    groups = per_group.select(by, F.hll_sketch_estimate("_s").cast("double").alias("est_distinct"))
    overall = per_group.agg(F.hll_union_agg("_s").alias("_s")).select(
        F.lit(None).cast(df.schema[by].dataType).alias(by),
        F.hll_sketch_estimate("_s").cast("double").alias("est_distinct"),
    )
    return groups.unionByName(overall)
