"""Answers from the articles that existed when a question was asked."""

import datetime as dt
import json

import brute
from tidings.plans import history
from tidings.sources.tables import csv_drops, request_log

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def compare(spark, log, drops):
    articles = sorted((r.row_id, r.text, r.arrived) for r in history.delivered_articles(drops).collect())
    assert [a[0] for a in articles] == list(range(1, len(articles) + 1))
    assert [a[2] for a in articles] == sorted(a[2] for a in articles)
    calls = {r.request_id: r for r in log.collect() if r.route == "/query"}
    rows = history.answer_as_of(log, history.delivered_articles(drops)).collect()
    assert sorted(r.request_id for r in rows) == sorted(calls)
    matching = {}
    for r in rows:
        question = brute.question(calls[r.request_id].payload)
        if question is None:
            assert (r.keyword, r.error, r.articles, r.result_ids) == (None, "query field required", None, None)
            continue
        keyword = brute.rule_keyword(question)
        if keyword not in matching:
            matching[keyword] = [a for a in articles if not keyword or brute.like_contains(a[1], keyword)]
        existing = sum(a[2] <= calls[r.request_id].ts for a in articles)
        ids = [a[0] for a in matching[keyword] if a[0] <= existing]
        assert (r.keyword, r.error, r.articles, r.result_ids) == (keyword, None, existing, ids[:-11:-1])


def test_logged_questions_are_answered_from_earlier_deliveries(spark, sf0001, odd):
    compare(spark, request_log(spark, sf0001), csv_drops(spark, sf0001))
    compare(spark, request_log(spark, odd), csv_drops(spark, odd))


def test_later_deliveries_change_no_answer(spark):
    hour = dt.timedelta(hours=1)
    bodies = ["category,text\n" + "".join(f"tech,Storm number {d} {i}\n" for i in range(12 * (d % 2) + 1)) for d in range(5)]
    drops = [(d, f"in/{9 - d}.csv", T0 + d * hour, body) for d, body in enumerate(bodies)]
    asked = [(i, T0 + i * hour / 2 - hour, 1, "/query", json.dumps({"query": q})) for i, q in enumerate(["any storm", "is it", "storms"] * 5)]
    asked += [asked[0], (99, T0, None, "/query", None), (100, T0 + hour, 1, "/news", "page=1")]
    log = spark.createDataFrame(asked, "request_id long, ts timestamp, client_id long, route string, payload string")
    schema = "drop_id long, path string, arrived timestamp, body string"
    compare(spark, log, spark.createDataFrame(drops, schema))
    compare(spark, log, spark.createDataFrame([], schema))
    early = [(r.request_id, r.result_ids) for r in history.answer_as_of(log, history.delivered_articles(spark.createDataFrame(drops[:2], schema))).collect()]
    late = {r.request_id: r for r in history.answer_as_of(log, history.delivered_articles(spark.createDataFrame(drops, schema))).collect()}
    times = {r[0]: r[1] for r in asked}
    assert all(late[i].result_ids == ids for i, ids in early if times[i] < T0 + 2 * hour)
