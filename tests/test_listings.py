"""Listing pages and the stored article index. All requests and articles here are made up."""

import datetime as dt
import json
import tempfile

import pytest

from tidings.operators import matching
from tidings.sources.tables import SCHEMAS, article_index

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
ARTICLES = [(1, "tech", "apple phone"), (2, None, "Apple pie"), (3, "food", None), (4, "", "pear"), (5, "tech", "pear")]
CALLS = [
    ("/news", "category=tech&keyword=apple"),
    ("/news", ""),
    ("/news", "limit=2&page=2"),
    ("/search", "q=APPLE"),
    ("/news", "page=0"),
    ("/news", "category=none"),
    ("/query", '{"query": "apple"}'),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="tidings-test-")
    articles = [(*a, None, None) for a in ARTICLES]
    spark.createDataFrame(articles, SCHEMAS["articles"]).write.parquet(f"{folder}/articles.parquet")
    calls = [(i, T0, 1, *call) for i, call in enumerate(CALLS, start=1)]
    spark.createDataFrame(calls, SCHEMAS["requests"]).write.parquet(f"{folder}/requests.parquet")
    return folder


def test_index_is_built_once_and_again_after_a_load(spark, root, monkeypatch):
    built = []
    save = matching.CorpusIndex.save
    monkeypatch.setattr(matching.CorpusIndex, "save", lambda self, path: (built.append(path), save(self, path)))
    table = tempfile.mkdtemp(prefix="tidings-test-")
    spark.read.parquet(f"{root}/articles.parquet").write.parquet(f"{table}/articles.parquet")
    assert article_index(spark, table).folder == article_index(spark, table).folder == built[0]
    more = spark.createDataFrame([(9, "tech", "quince", None, None)], SCHEMAS["articles"])
    more.write.mode("append").parquet(f"{table}/articles.parquet")
    assert article_index(spark, table).vocabulary.filter("run = 'quince'").count() == 1
    assert len(built) == 2


def test_matches_are_one_list_per_block(spark):
    ids = [5, 9, (1 << matching.BLOCK_BITS) + 1, (3 << matching.BLOCK_BITS) + 2]
    rows = [(i, "tech", "plum plums", None, None) for i in ids] + [(7, "tech", "pear", None, None)]
    index = matching.CorpusIndex(spark.createDataFrame(rows, SCHEMAS["articles"]))
    patterns = spark.createDataFrame([("plum",), ("pl_m",), ("fig",)], "pattern STRING")
    lists = index.matches_by_block(patterns).collect()
    want = [(0, [9, 5]), (1, [ids[2]]), (3, [ids[3]])]
    for pattern in ("plum", "pl_m"):
        assert sorted((r.block, r.ids) for r in lists if r.pattern == pattern) == want
    assert len(lists) == 6
    assert {r.pattern: (r.total, r.newest_row_id) for r in index.totals(patterns).collect()} == {
        "plum": (4, ids[3]), "pl_m": (4, ids[3]), "fig": (0, None)
    }
