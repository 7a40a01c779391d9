"""Answering whole request logs: each distinct keyword is searched once through the corpus
index (the batch form of the service's result cache) and shared by every question asking it.

Questions whose rule keyword is null or empty share the empty pattern, which stands for the
newest articles overall, so every question is answered by one equi-join on its pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import label_of, preview_of, title_of
from tidings.operators.matching import CorpusIndex
from tidings.operators.ranking import ranked_ids
from tidings.sources import requests as rq
from tidings.sources.tables import article_index
from tidings.sources.tables import request_log
from tidings.operators.keep import keep

RESULTS_PER_QUESTION = 10
NO_NEWS = "No news found"


def pattern_of(keyword_col: str = "keyword"):
    return F.coalesce(F.col(keyword_col), F.lit(""))


def index_of(articles: DataFrame | CorpusIndex) -> CorpusIndex:
    """Accept an article table or an index already built over one (reused across calls,
    such as micro-batches of a stream)."""
    return articles if isinstance(articles, CorpusIndex) else CorpusIndex(articles)


def keyword_hits(
    articles: DataFrame | CorpusIndex, keyed: DataFrame, k: int = RESULTS_PER_QUESTION
) -> DataFrame:
    """pattern, rank, row_id: the k newest matches of every distinct pattern of `keyed`."""
    patterns = keyed.select(pattern_of().alias("pattern")).distinct()
    return index_of(articles).top_k(patterns, k)


def answer(
    all_questions: DataFrame,
    articles: DataFrame | CorpusIndex,
    k: int = RESULTS_PER_QUESTION,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """request_id, query, keyword, error, result_ids for questions with a `keyword` column, and
    the columns named in `also`.

    Rejected questions keep their error and null outputs; accepted ones get the ids of their
    keyword's k newest matches, an empty list when nothing matches."""
    all_questions = keep(all_questions)
    valid = all_questions.filter(F.col("error").isNull())
    ids = ranked_ids(keyword_hits(articles, valid, k), ["pattern"])
    return (
        all_questions.withColumn("pattern", pattern_of())
        .join(ids, "pattern", "left")
        .select(
            "request_id",
            F.col("question").alias("query"),
            "keyword",
            "error",
            F.when(
                F.col("error").isNull(),
                F.coalesce("result_ids", F.array().cast("array<bigint>")),
            ).alias("result_ids"),
            *also,
        )
    )


def rule_answers(log: DataFrame, articles: DataFrame | CorpusIndex) -> DataFrame:
    return answer(rq.with_rule_keywords(rq.questions(log)), articles)


def nl_search(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged /query request with the rule keyword and the ten newest matches."""
    return rule_answers(request_log(spark, root), article_index(spark, root))


def batch_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest matches of every distinct non-empty rule keyword asked."""
    valid = rq.valid_questions(request_log(spark, root))
    keyed = valid.filter(F.col("keyword") != "")
    hits = keyword_hits(article_index(spark, root), keyed)
    return hits.select(F.col("pattern").alias("keyword"), "rank", "row_id")


def latest_for_no_keyword(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest articles for every accepted question without a rule keyword."""
    valid = rq.valid_questions(request_log(spark, root))
    keyless = valid.filter(F.coalesce(F.col("keyword"), F.lit("")) == "")
    hits = keyword_hits(article_index(spark, root), keyless)
    return (
        keyless.select("request_id", F.lit("").alias("pattern"))
        .join(hits, "pattern")
        .select("request_id", "rank", "row_id")
    )


def unanswered(valid: DataFrame, articles: DataFrame | CorpusIndex) -> DataFrame:
    """Accepted questions whose non-empty keyword matches no article."""
    keyed = valid.filter(F.col("keyword") != "")
    found = keyword_hits(articles, keyed, 1).select(F.col("pattern").alias("keyword"))
    return keyed.join(found, "keyword", "left_anti").select(
        "request_id", "keyword", F.lit(NO_NEWS).alias("message")
    )


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accepted questions whose keyword found nothing, with the empty-result message."""
    return unanswered(rq.valid_questions(request_log(spark, root)), article_index(spark, root))


def question_results(valid: DataFrame, articles: DataFrame | CorpusIndex) -> DataFrame:
    """request_id, rank, row_id for every accepted question's results."""
    hits = keyword_hits(articles, valid)
    return (
        valid.select("request_id", pattern_of().alias("pattern"))
        .join(hits, "pattern")
        .select("request_id", "rank", "row_id")
    )


def result_previews(spark: SparkSession, root: str) -> DataFrame:
    """The display line of every result of every question: category tag and preview."""
    index = article_index(spark, root)
    results = question_results(rq.valid_questions(request_log(spark, root)), index)
    shown = results.join(index.articles.select("row_id", "category", "text"), "row_id")
    preview = preview_of("text")
    return shown.select(
        "request_id",
        "rank",
        "row_id",
        preview.alias("preview"),
        label_of("category", preview).alias("label"),
    )


def keyword_match_totals(spark: SparkSession, root: str) -> DataFrame:
    """All matches of every distinct non-empty rule keyword, with the newest matching id."""
    valid = rq.valid_questions(request_log(spark, root)).filter(F.col("keyword") != "")
    patterns = valid.select(F.col("keyword").alias("pattern")).distinct()
    totals = article_index(spark, root).totals(patterns)
    return totals.select(F.col("pattern").alias("keyword"), "total", "newest_row_id")


def request_totals(spark: SparkSession, root: str) -> DataFrame:
    """For every accepted question: its keyword's total matches and how many are shown."""
    valid = rq.valid_questions(request_log(spark, root))
    patterns = valid.select(pattern_of().alias("pattern")).distinct()
    totals = article_index(spark, root).totals(patterns)
    return (
        valid.withColumn("pattern", pattern_of())
        .join(totals, "pattern")
        .select(
            "request_id",
            "keyword",
            "total",
            F.least("total", F.lit(RESULTS_PER_QUESTION)).cast("bigint").alias("shown"),
        )
    )


def nest(valid: DataFrame, articles: DataFrame | CorpusIndex) -> DataFrame:
    """request_id, results: each question's results as one ordered list of structs."""
    index = index_of(articles)
    hits = keyword_hits(index, valid).join(index.articles.select("row_id", "category"), "row_id")
    lists = hits.groupBy("pattern").agg(
        F.array_sort(F.collect_list(F.struct("rank", "row_id", "category"))).alias("results")
    )
    empty = F.array().cast("array<struct<rank:bigint,row_id:bigint,category:string>>")
    return (
        valid.withColumn("pattern", pattern_of())
        .join(lists, "pattern", "left")
        .select("request_id", F.coalesce("results", empty).alias("results"))
    )


def nest_results(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted question's results gathered into one ordered list, empty when none."""
    return nest(rq.valid_questions(request_log(spark, root)), article_index(spark, root))


def responses(all_questions: DataFrame, articles: DataFrame | CorpusIndex) -> DataFrame:
    """request_id, response: the service's JSON answer for every /query request.

    Valid: {"query", "parsed": {"keyword"}, "results": [...]} with null fields kept;
    rejected: {"error": "query field required"}."""
    all_questions = keep(all_questions)
    valid = all_questions.filter(F.col("error").isNull())
    index = index_of(articles)
    shown = index.articles.select(
        "row_id", "category", "text", title_of("text").alias("title"), "views"
    )
    hits = keyword_hits(index, valid).join(shown, "row_id")
    lists = hits.groupBy("pattern").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "rank",
                    F.struct("row_id", "category", "text", "title", "views").alias("doc"),
                )
            )
        ).alias("ranked")
    )
    docs = F.transform(F.coalesce("ranked", F.array()), lambda s: s["doc"])
    body = F.struct(
        F.col("question").alias("query"),
        F.struct("keyword").alias("parsed"),
        docs.alias("results"),
    )
    keep_nulls = {"ignoreNullFields": "false"}
    return (
        all_questions.withColumn("pattern", pattern_of())
        .join(lists, "pattern", "left")
        .select(
            "request_id",
            F.when(F.col("error").isNull(), F.to_json(body, keep_nulls))
            .otherwise(F.to_json(F.struct("error"), keep_nulls))
            .alias("response"),
        )
    )
