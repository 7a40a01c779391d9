"""Keywords of several words, and keywords bounded by spaces. All texts are made up."""

import pytest

import brute
from tidings.operators.matching import CorpusIndex

TEXTS = [
    "Mobile phones and mobile  phones",
    "automobile phonestack",
    "mobile\nphones",
    "mobile phone",
    None,
    "the cat sat on the mat",
    "cafés noirs; 100% cotton",
    "𝒜𝒷𝒸𝒹 𝒜𝒷𝒸𝒹 ends",
    "one_two three c:\\logs\\apps",
    "aaa bbb ccc ddd, bbb ccc",
]
KEYWORDS = [
    "mobile phones", "MOBILE PHONE", "mobile  phones", "mobile\nphones", "cat sat", "cat sat on the", "e cat s",
    "cafés noirs", "100% cotton", "mob% phones", "mobile_phones", "𝒷𝒸𝒹 𝒜𝒷𝒸", "one_two three", "logs\\apps",
    "bbb ccc", "ccc, ddd", "ccc ddd, bbb", " phones", " mat", "phones ",
]


@pytest.fixture(scope="module")
def index(spark):
    return CorpusIndex(spark.createDataFrame(list(enumerate(TEXTS, start=1)), "row_id BIGINT, text STRING"))


def as_patterns(spark, keywords):
    return spark.createDataFrame([(k,) for k in keywords], "pattern STRING")


def test_phrases_match_as_single_keywords_do(spark, index):
    want = {(k, i) for k in KEYWORDS for i, t in enumerate(TEXTS, start=1) if brute.like_contains(t, k)}
    assert {k for k, _ in want} >= {"mobile phones", "𝒷𝒸𝒹 𝒜𝒷𝒸", "mob% phones", "ccc ddd, bbb"}
    patterns = as_patterns(spark, KEYWORDS)
    assert sorted(map(tuple, index.matches(patterns).collect())) == sorted(want)
    assert sorted((r.pattern, r.row_id) for r in index.top_k(patterns, 10).collect()) == sorted(want)


def test_phrases_are_not_paired_with_all_articles_that_hold_a_word_of_them(spark, index):
    phrases = as_patterns(spark, ["mobile phones", "cat sat"])
    for found in (index.matches(phrases), index.top_k(phrases, 3)):
        assert "article_runs" not in found._jdf.queryExecution().toString()


def test_newest_matches_are_searched_in_the_newest_articles_first(spark, monkeypatch):
    rows = [(i, "a pear tree" if i % 2 else "pears") for i in range(1, 1001)] + [(2000, "old plum tree")]
    index = CorpusIndex(spark.createDataFrame(rows, "row_id BIGINT, text STRING"))
    checked = []
    verify = CorpusIndex._verify
    monkeypatch.setattr(CorpusIndex, "_verify", lambda self, c, n: (checked.append(c), verify(self, c, n))[1])
    got = index.top_k(as_patterns(spark, [" pear ", " plum "]), 3).collect()
    assert sorted((r.pattern, r.rank, r.row_id) for r in got) == [
        (" pear ", 1, 999), (" pear ", 2, 997), (" pear ", 3, 995), (" plum ", 1, 2000)
    ]
    assert sum(c.count() for c in checked) < 100


def test_wildcards_match_as_like_does(spark, index):
    keywords = ["phones%", "%MOBILE%", "%%", "%_", "m%e%phones", "phones%mobile", "c_t", "logs\\%", "\\E%c:", "one%\\a", "𝒜_𝒸"]
    want = {(k, i) for k in keywords for i, t in enumerate(TEXTS, start=1) if brute.like_contains(t, k)}
    assert sorted(map(tuple, index.matches(as_patterns(spark, keywords)).collect())) == sorted(want)


def test_wildcards_at_the_ends_of_a_word_need_no_search_of_the_texts(spark, index):
    kinds = {r.kind for r in index._shapes(as_patterns(spark, ["phones%", "%mobile%"])).collect()}
    assert kinds == {"exact"}


def test_an_article_with_a_phrase_in_several_places_is_listed_once(spark):
    rows = [(1, "automobile phones, mobile phonestack"), (2, "mobile phone")]
    index = CorpusIndex(spark.createDataFrame(rows, "row_id BIGINT, text STRING"))
    got = index.top_k(as_patterns(spark, ["mobile phone"]), 3).collect()
    assert sorted((r.rank, r.row_id) for r in got) == [(1, 2), (2, 1)]


def test_a_keyword_of_many_pieces_is_not_tried_at_every_place(spark):
    # A search that goes back for each piece would not end on such a text.
    rows = [(1, "b" + "a" * 5000), (2, "a" * 5000 + "b")]
    index = CorpusIndex(spark.createDataFrame(rows, "row_id BIGINT, text STRING"))
    assert [tuple(r) for r in index.matches(as_patterns(spark, ["aa%aa%aa%aa%aa%b"])).collect()] == [("aa%aa%aa%aa%aa%b", 2)]


def test_lists_of_articles_stay_where_they_are_for_few_keywords(spark, index):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        plan = index.matches(as_patterns(spark, ["mobile", "phone"]))._jdf.queryExecution().toString()
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning(run" not in plan
