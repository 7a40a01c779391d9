"""Jobs that follow CSV deliveries as they arrive: alerts and the growing index."""

import tempfile

import pytest

import brute
from compare import rows_of_spark
from tidings.operators.matching import CorpusIndex
from tidings.plans.corpus import index_words
from tidings.sources import tables
from tidings.streaming import alerts, index


def test_a_delivery_that_was_not_indexed_in_full_is_not_searched(spark, sf0001):
    stored = CorpusIndex(tables.articles(spark, sf0001))
    out = tempfile.mkdtemp(prefix="tidings-test-")
    grow = index.index_grower(spark, stored, out)
    drops = tables.csv_drops(spark, sf0001).orderBy("arrived", "drop_id").collect()
    first, second = (spark.createDataFrame(d, tables.SCHEMAS["csv_drops"]) for d in (drops[:1], drops[1:]))
    grow(first, 0)
    words = rows_of_spark(index_words(index.grown_index(stored, out)))
    save = CorpusIndex.save
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CorpusIndex, "save", lambda self, path: save(self, path) or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            grow(second, 1)
    assert rows_of_spark(index_words(index.grown_index(stored, out))) == words
    grow(second, 1)
    grown = index.grown_index(stored, out)
    assert rows_of_spark(index_words(grown)) == rows_of_spark(index_words(CorpusIndex(grown.articles)))
