"""Per-minute request traffic by route, counted as requests stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.replies import string_or_number, with_json_object
from tidings.functions.text import unicode_trim
from tidings.session import fresh_dir
from tidings.sources import requests as rq
from tidings.streaming.common import LATENESS, run, table_stream

COUNT_SCHEMA = "window_start TIMESTAMP, route STRING, requests BIGINT, rejected BIGINT, batch_id INT"


def minute_counts(requests: DataFrame) -> DataFrame:
    """Streaming counts of distinct requests and rejected questions per minute and route."""
    once = requests.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    parsed = with_json_object(once, "payload", "_body")
    question = unicode_trim(string_or_number(F.col("_body"), "query"))
    rejected = (F.col("route") == rq.QUERY_ROUTE) & ~F.coalesce(question != "", F.lit(False))
    return parsed.groupBy(F.window("ts", "1 minute").alias("w"), "route").agg(
        F.count("*").cast("bigint").alias("requests"),
        F.count(F.when(rejected, 1)).cast("bigint").alias("rejected"),
    )


def start_minute_counts(requests: DataFrame, out: str, checkpoint: str, **kw):
    """Each micro-batch writes the windows it changed, with their running totals."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), "route", "requests", "rejected").write.mode(
            "overwrite"
        ).parquet(f"{out}/batch_id={batch_id}")

    return run(minute_counts(requests), write, checkpoint, output_mode="update", **kw)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest total of every (window, route) among the written updates."""
    updates = spark.read.schema(COUNT_SCHEMA).parquet(out)
    return updates.groupBy("window_start", "route").agg(
        F.max_by(F.struct("requests", "rejected"), "batch_id").alias("v")
    ).select("window_start", "route", "v.requests", "v.rejected")


def request_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute traffic by route with rejected questions, from the request stream."""
    work = fresh_dir(spark, "request_minute_counts")
    start_minute_counts(table_stream(spark, root, "requests"), f"{work}/out", f"{work}/checkpoint")
    return latest_counts(spark, f"{work}/out")
