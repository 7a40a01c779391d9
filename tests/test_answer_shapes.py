"""The forms in which answers leave the library, against results written by hand."""

import json
import tempfile
from pathlib import Path

from tidings.plans import answers
from tidings.sources import requests as rq

ARTICLES = [
    (1, "tech", "Storm hits. More soon.", "old", 7),
    (2, None, "A storm, again", None, None),
    (3, "sport", None, None, 1),
    (4, "", "STORMS “end”\nat last.", None, None),
]
# Made-up calls: two that find the same articles, one without a match, one without a keyword, and
# two that are rejected.
CALLS = [
    (10, "/query", '{"query": " any storms "}'),
    (11, "/query", '{"query": "the storm"}'),
    (12, "/query", '{"query": "unheard things"}'),
    (13, "/query", '{"query": "UK"}'),
    (14, "/query", '{"query": ""}'),
    (15, "/query", None),
    (16, "/news", "page=1"),
]


def tables(spark):
    articles = spark.createDataFrame(ARTICLES, "row_id long, category string, text string, title string, views long")
    log = spark.createDataFrame([(i, r, p) for i, r, p in CALLS + CALLS[:1]], "request_id long, route string, payload string")
    return articles, log.selectExpr("request_id", "timestamp'2026-03-02 08:00:00' ts", "1L client_id", "route", "payload")


def test_nested_results(spark):
    articles, log = tables(spark)
    got = {r.request_id: [tuple(x) for x in r.results] for r in answers.nest(rq.valid_questions(log), articles).collect()}
    storms = [(1, 4, ""), (2, 2, None), (3, 1, "tech")]
    assert got == {10: storms, 11: storms, 12: [], 13: [(1, 4, ""), (2, 3, "sport"), (3, 2, None), (4, 1, "tech")]}
