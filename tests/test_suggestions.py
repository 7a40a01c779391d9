"""Spelling suggestions for keywords without results."""

import random

import pytest

from tidings.operators.matching import CorpusIndex
from tidings.operators.spelling import nearest_words
from tidings.plans.suggest import suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_nearest_words_equal_comparing_all_pairs(spark, distance):
    rng = random.Random(distance)
    base = ["".join(rng.choices("abc", k=n)) for n in (1, 2, 3, 5, 8, 9, 10, 11, 12, 14, 40) for _ in range(6)]

    def changed(word):
        letters = list(word)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        return "".join(letters)

    words = [None, ""] + base + base[:5]
    asked = [None] + [changed(w) for w in base for _ in range(3)]
    got = nearest_words(
        spark.createDataFrame([(w,) for w in asked], "keyword string"), spark.createDataFrame([(w,) for w in words], "word string"), distance
    )
    want = set()
    for k in filter(lambda k: k is not None, asked):
        near = {w: edits(k, w) for w in words if w is not None}
        least = min(near.values())
        want |= {(k, w, n) for w, n in near.items() if n == least <= distance}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_the_word_in_most_articles_is_suggested(spark):
    texts = ["Harbour strike", "harbor, harbour1 2", "HARBOR!", "harbor harbor", None, "éharbouré", "striker"]
    articles = spark.createDataFrame(list(enumerate(texts)), "row_id long, text string")
    asked = spark.createDataFrame([("harbouur",), ("harbr",), ("strikr",), ("unknown",)], "keyword string")
    rows = suggestions(asked, CorpusIndex(articles)).collect()
    assert {tuple(r) for r in rows} == {("harbouur", "harbour", 1, 3), ("harbr", "harbor", 1, 3), ("strikr", "strike", 1, 1)}
