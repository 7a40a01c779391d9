"""Demand over the request log: result-reuse tags, approximate top keywords and reach, and
approximate match totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.repeats import tag_repeats
from tidings.operators.sketches import distinct_estimate, heavy_hitters, match_count_estimate
from tidings.sources import requests as rq
from tidings.sources.tables import article_index
from tidings.sources.tables import request_log

REUSE_SECONDS = 30


def reuse_tags(valid: DataFrame, ttl_seconds: int = REUSE_SECONDS) -> DataFrame:
    """request_id, ts, keyword, fresh: null and empty keywords share one key."""
    keyed = valid.select("request_id", "ts", "keyword").withColumn(
        "_key", F.coalesce(F.col("keyword"), F.lit(""))
    )
    return tag_repeats(keyed, "_key", "ts", ttl_seconds).select("request_id", "ts", "keyword", "fresh")


def repeat_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted question tagged fresh, or a repeat of its keyword answered fresh less
    than 30 seconds earlier."""
    return reuse_tags(rq.valid_questions(request_log(spark, root)))


def repeat_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword (null for the shared keyless key): requests, fresh and repeats."""
    tags = reuse_tags(rq.valid_questions(request_log(spark, root)))
    return tags.groupBy(F.nullif(F.coalesce("keyword", F.lit("")), F.lit("")).alias("keyword")).agg(
        F.count("*").cast("bigint").alias("requests"),
        F.count(F.when(F.col("fresh"), 1)).cast("bigint").alias("fresh"),
        F.count(F.when(~F.col("fresh"), 1)).cast("bigint").alias("repeats"),
    )


def _asked(valid: DataFrame) -> DataFrame:
    return valid.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))


def approx_top_keywords(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most asked rule keywords with estimated request counts, in one pass."""
    valid = _asked(rq.valid_questions(request_log(spark, root)))
    top = heavy_hitters(valid, "keyword", k)
    return top.select(F.col("key").alias("keyword"), F.col("est").cast("double").alias("est_requests"))


def approx_keyword_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per rule keyword. Logged repeats do not change distinct
    counts, so the log is not de-duplicated first."""
    qs = rq.with_rule_keywords(rq.questions_with_repeats(request_log(spark, root)))
    valid = _asked(qs.filter(F.col("error").isNull()))
    est = distinct_estimate(valid, "keyword", "client_id")
    return est.select("keyword", F.col("est").alias("est_clients"))


def approx_keyword_totals(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of matching articles for every distinct asked keyword."""
    valid = _asked(rq.valid_questions(request_log(spark, root)))
    patterns = valid.select(F.col("keyword").alias("pattern")).distinct()
    est = match_count_estimate(article_index(spark, root), patterns)
    return est.select(F.col("pattern").alias("keyword"), "est_total")
