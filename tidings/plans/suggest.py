"""What to search for instead, when a keyword finds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.matching import CorpusIndex
from tidings.operators.spelling import nearest_words
from tidings.plans.answers import unanswered
from tidings.session import stored
from tidings.sources import requests as rq
from tidings.sources.tables import article_index, request_log


def suggestions(asked: DataFrame, index: CorpusIndex, distance: int = 2) -> DataFrame:
    """keyword, suggestion, distance, articles: the corpus word (a run of the letters a-z) spelled
    most like each keyword; among equally near ones the one in most articles, then the first.

    Words and their articles come from the index, so no text is read."""
    letters = F.explode(F.regexp_extract_all("run", F.lit("[a-z]+"), 0)).alias("word")
    words = index.vocabulary.select("run", letters)
    near = stored(nearest_words(asked, words, distance), "near_words")
    holding = words.join(near.select("word").distinct(), "word").join(index.doc_runs, "run")
    articles = holding.select("word", "row_id").distinct().groupBy("word").agg(F.count("*").alias("articles"))
    best = Window.partitionBy("keyword").orderBy(F.desc("articles"), "suggestion")
    found = near.join(articles, "word").withColumnRenamed("word", "suggestion")
    found = found.withColumn("_place", F.row_number().over(best)).filter("_place = 1")
    return found.select("keyword", "suggestion", "distance", "articles")


def suggest_keywords(spark: SparkSession, root: str, distance: int = 2) -> DataFrame:
    """A word to search for instead of every asked keyword that finds no article."""
    index = article_index(spark, root)
    return suggestions(unanswered(rq.valid_questions(request_log(spark, root)), index), index, distance)
