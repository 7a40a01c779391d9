"""Jobs without a DuckDB statement, checked against plain-Python versions at sf0.01."""

import datetime as dt

import duckdb
import pytest

import brute
from tidings.plans import traffic


@pytest.fixture(scope="module")
def tables(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def rows(name):
        cur = con.execute(f"SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
        cols = [d[0] for d in cur.description]
        return [dict(zip(cols, r)) for r in cur.fetchall()]

    return {"articles": rows("articles"), "requests": rows("requests")}


def distinct_calls(requests, route):
    seen = {}
    for r in requests:
        if r["route"] == route:
            seen.setdefault(r["request_id"], r)
    return seen


def test_repeat_tags(spark, sf001, tables):
    rows = []
    for rid, call in distinct_calls(tables["requests"], "/query").items():
        q = brute.question(call["payload"])
        if q is None:
            continue
        key = brute.rule_keyword(q) or ""
        ts = call["ts"].astimezone(dt.timezone.utc)
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        rows.append((rid, micros, key))
    want = brute.repeat_tags(rows)
    got = {r.request_id: r.fresh for r in traffic.repeat_tags(spark, sf001).collect()}
    assert got == want


def test_approximate_counts_within_bounds(spark, sf001, tables):
    asked = {}
    for rid, call in distinct_calls(tables["requests"], "/query").items():
        q = brute.question(call["payload"])
        kw = brute.rule_keyword(q) if q else None
        if kw:
            asked.setdefault(kw, []).append(call)
    n = sum(len(v) for v in asked.values())
    top = {r.keyword: r.est_requests for r in traffic.approx_top_keywords(spark, sf001).collect()}
    counts = sorted((len(v) for v in asked.values()), reverse=True)
    kth = counts[19]
    for kw, est in top.items():
        assert abs(est - len(asked[kw])) <= 0.005 * n
        assert len(asked[kw]) >= kth - 0.01 * n
    for kw, calls in asked.items():
        if len(calls) > kth + 0.01 * n:
            assert kw in top
    reach = {r.keyword: r.est_clients for r in traffic.approx_keyword_reach(spark, sf001).collect()}
    for kw, calls in asked.items():
        clients = {c["client_id"] for c in calls if c["client_id"] is not None}
        if clients:
            true = len(clients)
            assert abs(reach[kw] - true) <= (0 if true < 50 else 0.1 * true)
    totals = {r.keyword: r.est_total for r in traffic.approx_keyword_totals(spark, sf001).collect()}
    arts = tables["articles"]
    for kw in list(asked)[:200]:
        true = sum(1 for a in arts if brute.like_contains(a["text"], kw))
        assert abs(totals[kw] - true) <= 0.05 * true + 0.001 * len(arts)
