"""Telling people about new articles that answer what they asked earlier.

Each delivery is loaded and indexed on its own, and the asked keywords are matched to its words. How
many had asked by then is a running count per keyword: questions are first added up between one
delivery and the next, so a keyword that everybody asks for makes no large group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.keep import keep, released
from tidings.operators.matching import CorpusIndex
from tidings.operators.ordering import max_before
from tidings.session import fresh_dir, stored
from tidings.sources import requests as rq
from tidings.sources.tables import request_log
from tidings.streaming.common import read_batches, run, table_stream
from tidings.streaming.ingest import drop_loader

ALERTS = "row_id BIGINT, keyword STRING, requests BIGINT, clients BIGINT"


def asked_keywords(log: DataFrame) -> DataFrame:
    """keyword, ts, requests, clients: questions asked at each time, and clients asking for the
    first time."""
    valid = keep(rq.valid_questions(log).filter("keyword <> ''").select("keyword", "ts", "client_id"))
    first = valid.filter("client_id is not null").groupBy("keyword", "client_id").agg(F.min("ts").alias("ts"))
    none = F.lit(0).cast("bigint")
    both = valid.select("keyword", "ts", F.lit(1).cast("bigint").alias("requests"), none.alias("clients")).unionByName(
        first.select("keyword", "ts", none.alias("requests"), F.lit(1).cast("bigint").alias("clients"))
    )
    return both.groupBy("keyword", "ts").agg(F.sum("requests").alias("requests"), F.sum("clients").alias("clients"))


def asked_by(asked: DataFrame, arrivals: DataFrame) -> DataFrame:
    """keyword, arrived, requests, clients: what had been asked when each (keyword, arrived) of
    `arrivals` came, at the same instant included."""
    # In falling order of time, the last delivery before a question is the next one after it.
    moments = arrivals.select("arrived").distinct().select(
        (-2 * F.unix_micros("arrived")).alias("moment"), (-F.unix_micros("arrived")).alias("next")
    )
    line = keep(asked.withColumn("moment", 1 - 2 * F.unix_micros("ts")).unionByName(moments, allowMissingColumns=True))
    following = max_before(line, "moment", "next", "after").filter("keyword is not null and after is not null")
    counts = following.select("keyword", F.timestamp_micros(-F.col("after")).alias("arrived"), "requests", "clients")
    none = F.lit(0).cast("bigint")
    wanted = arrivals.select("keyword", "arrived").distinct()
    both = counts.unionByName(wanted.select("*", none.alias("requests"), none.alias("clients")))
    summed = both.groupBy("keyword", "arrived").agg(F.sum("requests").alias("requests"), F.sum("clients").alias("clients"))
    upto = Window.partitionBy("keyword").orderBy("arrived")
    running = summed.select("keyword", "arrived", *[F.sum(c).over(upto).alias(c) for c in ("requests", "clients")])
    return running.join(wanted, ["keyword", "arrived"], "left_semi")


def alerts(articles: DataFrame, asked: DataFrame) -> DataFrame:
    """row_id, keyword, requests, clients for every article (row_id, text, arrived) and keyword that
    someone had asked for by then."""
    patterns = asked.select(F.col("keyword").alias("pattern")).distinct()
    matches = CorpusIndex(articles).matches(patterns).withColumnRenamed("pattern", "keyword")
    hits = stored(matches.join(articles.select("row_id", "arrived"), "row_id"), "alert_hits")
    counted = asked_by(asked, hits).filter("requests > 0")
    return hits.join(counted, ["keyword", "arrived"]).select("row_id", "keyword", "requests", "clients")


def start_alerts(deliveries: DataFrame, log: DataFrame, out: str, checkpoint: str, **kw):
    """Load arriving CSV deliveries under `out`, with the alerts they raise."""
    spark = deliveries.sparkSession
    load, asked = drop_loader(spark, out), stored(asked_keywords(log), "asked_keywords")

    def write(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        new = spark.read.schema("row_id BIGINT, text STRING, arrived TIMESTAMP").parquet(f"{out}/articles/batch_id={batch_id}")
        with released():
            alerts(new, asked).write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    return run(deliveries, write, checkpoint, **kw)


def keyword_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Which earlier questions each delivered article answers."""
    work = fresh_dir(spark, "keyword_alerts")
    deliveries = table_stream(spark, root, "csv_drops")
    start_alerts(deliveries, request_log(spark, root), f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out/alerts", ALERTS)
