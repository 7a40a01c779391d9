"""Hand-made edge cases for titles, matching, paging, the keyword rule, replies and bodies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cases import (
    ARTICLES,
    BODIES,
    REPEATS,
    RULE_KEYWORDS,
    SEARCHES,
)
from tidings.functions.questions import rule_keyword
from tidings.functions.text import title_of
from tidings.operators.matching import CorpusIndex
from tidings.plans.corpus import search
from tidings.plans.traffic import reuse_tags
from tidings.sources import requests as rq

ARTICLE_SCHEMA = "row_id BIGINT, category STRING, text STRING, title STRING, views BIGINT"
REQUEST_SCHEMA = "request_id BIGINT, ts TIMESTAMP, client_id BIGINT, route STRING, payload STRING"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


@pytest.fixture(scope="module")
def articles(spark):
    rows = [(r[0], r[1], r[2], "stale title", None) for r in ARTICLES]
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


def request_rows(spark, payloads, route="/query"):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), 7, route, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_titles(articles):
    got = {r.row_id: r.t for r in articles.select("row_id", title_of("text").alias("t")).collect()}
    assert got == {r[0]: r[3] for r in ARTICLES}


@pytest.mark.parametrize("keyword,limit,offset,expected", SEARCHES)
def test_single_search(articles, keyword, limit, offset, expected):
    got = search(articles, keyword=keyword, limit=limit, offset=offset).orderBy("rank").collect()
    assert [r.row_id for r in got] == expected
    assert [r.rank for r in got] == list(range(offset + 1, offset + 1 + len(expected)))


def test_batch_matching_equals_single_searches(spark, articles):
    keywords = sorted({s[0] for s in SEARCHES if s[0]})
    patterns = spark.createDataFrame([(k,) for k in keywords], "pattern STRING")
    index = CorpusIndex(articles)
    top = index.top_k(patterns, 10).collect()
    matched = index.matches(patterns).collect()
    for k in keywords:
        want = [r.row_id for r in search(articles, keyword=k, limit=100).orderBy("rank").collect()]
        got_top = [r.row_id for r in sorted((r for r in top if r.pattern == k), key=lambda r: r.rank)]
        assert got_top == want[:10], k
        assert sorted(r.row_id for r in matched if r.pattern == k) == sorted(want), k
    totals = {r.pattern: r.total for r in index.totals(patterns).collect()}
    assert totals["zzzz" if "zzzz" in totals else "c.t"] == 0


@pytest.mark.parametrize("question,keyword", RULE_KEYWORDS)
def test_rule_keyword(spark, question, keyword):
    df = spark.createDataFrame([(question,)], "q STRING")
    assert df.select(rule_keyword("q").alias("k")).first().k == keyword


def test_request_bodies(spark):
    got = {r.request_id: r for r in rq.questions(request_rows(spark, [b for b, _ in BODIES])).collect()}
    for i, (_, question) in enumerate(BODIES, start=1):
        assert got[i].question == question, BODIES[i - 1]
        assert got[i].error == (None if question else "query field required")


def test_repeat_tags(spark):
    rows = [(i + 1, T0 + dt.timedelta(seconds=s), "apple") for i, (_, s, _) in enumerate(REPEATS)]
    df = spark.createDataFrame(rows, "request_id BIGINT, ts TIMESTAMP, keyword STRING")
    got = {r.request_id: r.fresh for r in reuse_tags(df).collect()}
    assert [got[i + 1] for i in range(len(REPEATS))] == [f for _, _, f in REPEATS]


def test_letterless_keywords_in_several_broadcast_chunks(spark, articles, monkeypatch):
    from tidings.operators import matching

    monkeypatch.setattr(matching, "BROADCAST_PATTERN_LIMIT", 2)
    keywords = ["%", "%%", "_", " ", "\\", "--", '"']
    patterns = spark.createDataFrame([(k,) for k in keywords], "pattern STRING")
    got = matching.CorpusIndex(articles).matches(patterns).collect()
    for k in keywords:
        want = sorted(r.row_id for r in search(articles, keyword=k, limit=100).collect())
        assert sorted(r.row_id for r in got if r.pattern == k) == want, k


@pytest.mark.parametrize("chunk_seconds", [31, 45, 120, 900])
def test_repeat_tags_across_chunks_equal_sequential_rule(spark, chunk_seconds):
    import random

    import brute
    from tidings.operators.repeats import tag_repeats

    rng = random.Random(chunk_seconds)
    rows, rid = [], 0
    for key in range(12):
        t = rng.randint(0, 10_000_000)
        density = rng.choice([200_000, 2_000_000, 15_000_000, 40_000_000])
        for _ in range(rng.randint(1, 400)):
            t += rng.randint(0, density)
            rid += 1
            rows.append((rid, t, f"k{key}"))
    rows.append((rid + 1, rows[-1][1], rows[-1][2]))  # a tie in time within one key
    df = spark.createDataFrame(
        [(r, T0 + dt.timedelta(microseconds=t), k) for r, t, k in rows],
        "request_id BIGINT, ts TIMESTAMP, key STRING",
    )
    tagged = tag_repeats(df, "key", "ts", 30, chunk_seconds, hot_threshold=50)
    got = {r.request_id: r.fresh for r in tagged.collect()}
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == brute.repeat_tags([(r, base + t, k) for r, t, k in rows])


def test_saved_index_answers_like_a_fresh_one(spark, articles):
    import tempfile

    from tidings.operators.matching import CorpusIndex

    path = tempfile.mkdtemp(prefix="tidings-test-") + "/index"
    CorpusIndex(articles).save(path)
    loaded = CorpusIndex.load(articles, path)
    patterns = spark.createDataFrame([("apple",), ("phone",), ("c_t",), ("",)], "pattern STRING")
    fresh = CorpusIndex(articles)
    assert sorted(loaded.top_k(patterns, 10).collect()) == sorted(fresh.top_k(patterns, 10).collect())
    assert sorted(loaded.matches(patterns).collect()) == sorted(fresh.matches(patterns).collect())
