"""Keywords asked more than usual, hour by hour, as questions stream in.

Each micro-batch adds its requests to a small table of counts per hour and keyword, and ranks anew
the hours that they change: their own and the day after. A request counts once and in the hour it
was made, however late it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.session import fresh_dir
from tidings.sources import requests as rq
from tidings.streaming.common import once_per_request, run, table_stream

#: Hours before, whose mean is a keyword's usual rate.
USUAL = 24
COUNTS = "hour BIGINT, keyword STRING, requests BIGINT, batch_id BIGINT"
RANKED = (
    "hour BIGINT, top ARRAY<STRUCT<rank: BIGINT, keyword: STRING, requests: BIGINT, before: BIGINT>>, batch_id BIGINT"
)


def hourly_counts(requests: DataFrame, _batch_id: int = 0) -> DataFrame:
    """hour (since 1970, in UTC), keyword, requests for all accepted questions with a keyword."""
    asked = rq.valid_questions(requests).filter("keyword <> ''")
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    return asked.groupBy(hour, "keyword").agg(F.count("*").alias("requests"))


def rising(counts: DataFrame, k: int = 10) -> DataFrame:
    """hour, rank, keyword, requests, before: per hour the k keywords that exceed their mean of the
    hours before by most, ties to the first keyword. Counts may come in several parts."""
    day = Window.partitionBy("keyword").orderBy("hour").rangeBetween(-USUAL, -1)
    whole = counts.groupBy("hour", "keyword").agg(F.sum("requests").alias("requests"))
    compared = whole.withColumn("before", F.coalesce(F.sum("requests").over(day), F.lit(0)))
    above = F.col("requests") * USUAL - F.col("before")
    place = F.row_number().over(Window.partitionBy("hour").orderBy(above.desc(), "keyword")).cast("bigint")
    ranked = compared.filter(above > 0).withColumn("rank", place).filter(F.col("rank") <= k)
    return ranked.select("hour", "rank", "keyword", "requests", "before")


def rising_writer(spark: SparkSession, out: str, k: int = 10):
    """foreachBatch function keeping the tables under `out` up to date."""
    counts, ranked = f"{out}/counts", f"{out}/ranked"
    add = once_per_request(counts, hourly_counts)

    def write(batch: DataFrame, batch_id: int) -> None:
        add(batch, batch_id)
        own = spark.read.schema(COUNTS).parquet(f"{counts}/batch_id={batch_id}")
        changed = own.select(F.explode(F.sequence("hour", F.col("hour") + USUAL)).alias("hour")).distinct()
        low, high = own.agg(F.min("hour"), F.max("hour")).first()
        # A batch that is retried comes after all others, so every stored count is one to use.
        near = spark.read.schema(COUNTS).parquet(counts)
        near = near.filter(F.col("hour").between(*(F.lit(h) for h in (low and low - USUAL, high and high + USUAL))))
        entry = F.struct("rank", "keyword", "requests", "before")
        top = rising(near, k).groupBy("hour").agg(F.array_sort(F.collect_list(entry)).alias("top"))
        # An hour may lose all its rising keywords, so it is written without any, too.
        changed.join(top, "hour", "left").write.mode("overwrite").parquet(f"{ranked}/batch_id={batch_id}")

    return write


def start_rising(requests: DataFrame, out: str, checkpoint: str, **kw):
    return run(requests, rising_writer(requests.sparkSession, out), checkpoint, **kw)


def latest_rising(spark: SparkSession, out: str) -> DataFrame:
    """hour (its start), rank, keyword, requests, before as of the last micro-batch."""
    ranked = spark.read.schema(RANKED).parquet(f"{out}/ranked")
    newest = ranked.groupBy("hour").agg(F.max(F.struct("batch_id", "top")).alias("last"))
    start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour")
    return newest.select(start, F.inline("last.top"))


def rising_keywords(spark: SparkSession, root: str) -> DataFrame:
    """For every hour the ten keywords asked most above their usual rate, from the request stream."""
    work = fresh_dir(spark, "rising_keywords")
    start_rising(table_stream(spark, root, "requests"), f"{work}/out", f"{work}/checkpoint")
    return latest_rising(spark, f"{work}/out")
