"""The request log as typed rows: /query questions and /news, /search parameters.

Copies of a logged request share its request_id and are counted once. Filters on route are
applied before the de-duplication so they reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.questions import question_tokens
from tidings.functions.replies import string_or_number, with_json_object
from tidings.functions.text import unicode_trim
from tidings.functions.urls import query_params

QUERY_ROUTE = "/query"
NEWS_ROUTE = "/news"
SEARCH_ROUTE = "/search"
# The service's answer to a blank or missing question.
QUERY_REQUIRED = "query field required"


def distinct_requests(log: DataFrame, route: str | None = None) -> DataFrame:
    """One row per request_id, optionally of one route."""
    if route is not None:
        log = log.filter(F.col("route") == route)
    return log.dropDuplicates(["request_id"])


def parse_requests(log: DataFrame) -> DataFrame:
    """request_id, ts, client_id, route, body_ok, query, params for every distinct request.

    /query: body_ok tells whether the payload is exactly one JSON object; query is its query
    value (a string, or a number's decimal text), untrimmed. /news and /search: params maps
    each decoded parameter name to its first value."""
    is_query = F.col("route") == QUERY_ROUTE
    parsed = with_json_object(distinct_requests(log), "payload", "_body")
    return parsed.select(
        "request_id",
        "ts",
        "client_id",
        "route",
        F.when(is_query, F.col("_body").isNotNull()).alias("body_ok"),
        F.when(is_query, string_or_number(F.col("_body"), "query")).alias("query"),
        F.when(~is_query, query_params("payload")).alias("params"),
    )


def questions(log: DataFrame) -> DataFrame:
    """Every distinct /query request with its trimmed question or the service's error.

    Columns: request_id, ts, client_id, question (null when rejected), error."""
    return _questions(distinct_requests(log, QUERY_ROUTE))


def questions_with_repeats(log: DataFrame) -> DataFrame:
    """As `questions`, keeping logged repeats, for counts that repeats cannot change."""
    return _questions(log.filter(F.col("route") == QUERY_ROUTE))


def _questions(query_calls: DataFrame) -> DataFrame:
    parsed = with_json_object(query_calls, "payload", "_body")
    trimmed = parsed.withColumn(
        "_q", unicode_trim(string_or_number(F.col("_body"), "query"))
    )
    valid = F.coalesce(F.col("_q") != "", F.lit(False))
    return trimmed.select(
        "request_id",
        "ts",
        "client_id",
        F.when(valid, F.col("_q")).alias("question"),
        F.when(~valid, F.lit(QUERY_REQUIRED)).alias("error"),
    )


def with_rule_keywords(qs: DataFrame) -> DataFrame:
    """Adds tokens and the rule keyword to the output of `questions` (null when rejected)."""
    with_tokens = qs.withColumn("tokens", question_tokens("question"))
    last = F.try_element_at(F.col("tokens"), F.lit(-1))
    return with_tokens.withColumn("keyword", F.rtrim(last, F.lit("s")))


def valid_questions(log: DataFrame) -> DataFrame:
    """Accepted questions only, with tokens and rule keyword."""
    return with_rule_keywords(questions(log).filter(F.col("error").isNull()))
