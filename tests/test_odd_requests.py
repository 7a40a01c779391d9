"""Requests that arrive late, again or malformed: each gets its own answer and harms no other.
All requests here are made up."""

import datetime as dt
import tempfile

import pytest

from tidings.functions.text import keyword_match
from tidings.operators.matching import CorpusIndex
from tidings.operators.ordering import max_before
from tidings.sources import requests as rq
from tidings.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, "tech", f"mobile phone {i}", None, None) for i in range(12)]
    return CorpusIndex(spark.createDataFrame(rows, SCHEMAS["articles"]))


def log(spark, route, payloads, minutes=None, first=1):
    times = minutes or [0] * len(payloads)
    rows = [(first + i, START + dt.timedelta(minutes=m), 1, route, p) for i, (p, m) in enumerate(zip(payloads, times, strict=True))]
    return spark.createDataFrame(rows, SCHEMAS["requests"])


def test_text_behind_an_object_makes_a_body_invalid(spark):
    bodies = ['{"query":"apple"}] junk', '{"query":"apple"}, 1', '{"query":"apple"}', '[{"query":"apple"}]']
    got = {r.request_id: r.body_ok for r in rq.parse_requests(log(spark, "/query", bodies)).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_repeated_names_and_exponents_in_bodies(spark):
    bodies = ['{"query":"apple","id":1,"id":2}', '{"query":"a","query":"b"}', '{"query":1e3}', '{"query":1.5E-2}', '{"query":12.5}', '{"query":0e0}']
    got = {r.request_id: r.query for r in rq.parse_requests(log(spark, "/query", bodies)).collect()}
    assert got == {1: "apple", 2: "b", 3: "1000", 4: "0.015", 5: "12.5", 6: "0"}


def test_running_maximum_of_an_empty_log(spark):
    empty = log(spark, "/query", ["x"]).limit(0)
    assert max_before(empty, "request_id", "ts", "before").count() == 0


def test_keyword_with_pattern_characters_is_literal(spark):
    texts = spark.createDataFrame([("a.c\\E(B)",), ("abc",), ("É",), (None,)], "text string")
    keywords = (".C\\e(b", "a.c", "a_C", "A%C", "é", "\\")
    assert [texts.filter(keyword_match("text", k)).count() for k in keywords] == [1, 1, 2, 2, 0, 1]
