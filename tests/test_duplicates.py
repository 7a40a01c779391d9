"""Duplicate texts stay exact when different texts share a hash."""

from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from tidings.plans import corpus
from tidings.plans.sql import reference_sql


def test_duplicates_exact_when_every_hash_collides(spark, sf001, monkeypatch):
    monkeypatch.setattr(corpus.F, "xxhash64", lambda *cols: F.lit(7).cast("bigint"))
    got = rows_of_spark(corpus.duplicate_texts(spark, sf001))
    want = rows_of_duck(duck(sf001), reference_sql("duplicate_texts"))
    assert got == want, diff(got, want)
