"""Approximate counting in one pass with bounded memory.

* Heavy hitters: Spark's built-in frequent-items sketch, which tracks `capacity` items.
* Distinct counts: Spark's built-in HLL sketches (exact for small counts).
* Matching articles per keyword: an HLL sketch of article ids per vocabulary run, unioned over
  the runs that contain the keyword, instead of listing every (keyword, article) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.matching import CorpusIndex

HLL_LG_K = 14


def heavy_hitters(df: DataFrame, key_col: str, k: int, capacity: int = 4096) -> DataFrame:
    """key, est: the k most frequent non-null keys with estimated counts."""
    keys = df.select(F.col(key_col).alias("key")).filter(F.col("key").isNotNull())
    top = keys.agg(F.expr(f"approx_top_k(key, {k}, {capacity})").alias("top"))
    return top.select(F.inline("top").alias("key", "est")).orderBy(F.desc("est"), "key")


def distinct_estimate(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """key, est: estimated distinct non-null values per key."""
    return df.filter(F.col(value_col).isNotNull()).groupBy(key_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value_col, HLL_LG_K)).cast("double").alias("est")
    )


def match_count_estimate(index: CorpusIndex, patterns: DataFrame) -> DataFrame:
    """pattern, est_total for patterns made of letters and digits only: the estimated
    number of articles holding a run that contains the pattern."""
    shapes, lengths, _ = index._prepare(patterns)
    exact = shapes.filter(F.col("kind") == "exact")
    anchor_runs = index.runs_containing(exact.select("anchor").distinct(), lengths)
    pattern_runs = exact.join(anchor_runs, "anchor").select("pattern", "run")
    run_sketches = (
        index.doc_runs.join(pattern_runs.select("run").distinct(), "run", "left_semi")
        .groupBy("run")
        .agg(F.hll_sketch_agg("row_id", HLL_LG_K).alias("sketch"))
    )
    est = pattern_runs.join(run_sketches, "run").groupBy("pattern").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_total")
    )
    return shapes.select("pattern").join(est, "pattern", "left").select(
        "pattern", F.coalesce("est_total", F.lit(0.0)).alias("est_total")
    )
