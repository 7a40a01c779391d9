"""Answers as they would have been given at the time, from the articles delivered by then.

Articles are numbered in the order of delivery, so those that existed at any time are the ones up to
some number: a question's bound. Each keyword is matched once, whatever the number of times it was
asked at, and every match carries the list of the latest ones up to it; a question then takes the
list of the last match below its bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.keep import keep
from tidings.operators.matching import CorpusIndex
from tidings.operators.ordering import max_before
from tidings.operators.ranking import top_per_key
from tidings.plans.answers import RESULTS_PER_QUESTION, pattern_of
from tidings.plans.ingest import loadable_drops, number_rows, typed_records
from tidings.session import stored
from tidings.sources import requests as rq
from tidings.sources.tables import csv_drops, request_log


def delivered_articles(drops: DataFrame) -> DataFrame:
    """row_id, text, arrived of every article, numbered in order of delivery."""
    records = stored(typed_records(loadable_drops(drops)), "records")
    rows = number_rows(records, ["arrived", "drop_id"]).select("row_id", "text", "arrived")
    return stored(rows, "delivered_articles")


def existing_articles(asked: DataFrame, articles: DataFrame) -> DataFrame:
    """`asked` with `articles`, the number of articles delivered at `ts` or before."""
    # On the same instant, the delivery comes first.
    arrivals = articles.groupBy("arrived").agg(F.max("row_id").alias("upto"))
    arrivals = arrivals.select((2 * F.unix_micros("arrived")).alias("moment"), "upto")
    times = asked.select("ts").distinct().select("ts", (2 * F.unix_micros("ts") + 1).alias("moment"))
    line = keep(times.unionByName(arrivals, allowMissingColumns=True))
    known = max_before(line, "moment", "upto", "articles").filter("ts is not null")
    return asked.join(known.select("ts", F.coalesce("articles", F.lit(0)).alias("articles")), "ts")


def matches_below(bounds: DataFrame, articles: DataFrame, k: int) -> DataFrame:
    """pattern, articles, result_ids: the k newest matches up to each bound of each pattern."""
    matches = CorpusIndex(articles).matches(bounds.select("pattern").distinct())
    # All articles of a delivery appear at once, so only its newest k matches can be in a list.
    dated = matches.join(articles.select("row_id", "arrived"), "row_id")
    matches = top_per_key(dated, ["pattern", "arrived"], k)
    latest = Window.partitionBy("pattern").orderBy("row_id").rowsBetween(1 - k, 0)
    lists = matches.select(
        "pattern", F.col("row_id").alias("articles"), F.lit(False).alias("asked"), F.reverse(F.collect_list("row_id").over(latest)).alias("ids")
    )
    asked = bounds.select("pattern", "articles").distinct().withColumn("asked", F.lit(True))
    before = Window.partitionBy("pattern").orderBy("articles", "asked")
    line = lists.unionByName(asked, allowMissingColumns=True)
    return line.withColumn("result_ids", F.last("ids", ignorenulls=True).over(before)).filter("asked").drop("ids", "asked")


def answer_as_of(log: DataFrame, articles: DataFrame, k: int = RESULTS_PER_QUESTION) -> DataFrame:
    """request_id, keyword, error, articles, result_ids for every distinct /query request."""
    asked = keep(rq.with_rule_keywords(rq.questions(log)))
    valid = asked.filter("error is null").select("request_id", "ts", pattern_of().alias("pattern"))
    valid = stored(existing_articles(valid, articles), "questions")
    found = matches_below(valid.filter("pattern <> ''"), articles, k)
    # Without a keyword, the newest articles are the numbers up to the bound.
    newest = F.when(F.col("articles") > 0, F.sequence("articles", F.greatest(F.col("articles") - k + 1, F.lit(1)), F.lit(-1)))
    ids = F.when(F.col("pattern") == "", newest).otherwise(F.col("result_ids"))
    answers = valid.join(found, ["pattern", "articles"], "left").select(
        "request_id", "articles", F.coalesce(ids, F.array().cast("array<bigint>")).alias("result_ids")
    )
    return asked.select("request_id", "keyword", "error").join(answers, "request_id", "left")


def answers_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every logged question answered from the articles delivered by the time it was asked."""
    return answer_as_of(request_log(spark, root), delivered_articles(csv_drops(spark, root)))
