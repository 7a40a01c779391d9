"""What a reload changed, against a pairing in plain Python, and answers that follow it."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidings.operators.ordering import number_per_key
from tidings.plans.reload import follow_articles, row_changes

ARTICLES = "row_id BIGINT, category STRING, text STRING, views BIGINT"


def paired(old, new):
    places = defaultdict(lambda: ([], []))
    for side, rows in enumerate((old, new)):
        for row_id, category, text, _ in sorted(rows):
            places[category, text][side].append(row_id)
    for a, b in places.values():
        for k in range(max(len(a), len(b))):
            x, y = a[k] if k < len(a) else None, b[k] if k < len(b) else None
            yield x, y, "removed" if y is None else "added" if x is None else "same" if x == y else "moved"


def load(seed, n):
    """Few different texts, so that most are repeated; nulls and empty values differ."""
    rng = random.Random(seed)
    texts = [None, "", "null", "a", "a ", 'say "a"\n', "b"]
    return [(i + 1, rng.choice([None, "", "tech"]), rng.choice(texts), rng.choice([None, i])) for i in range(n)]


def test_changes_equal_plain_pairing(spark):
    for old, new in ((load(1, 200), load(2, 170)), (load(3, 40), []), ([], load(4, 40)), ([], [])):
        got = row_changes(spark.createDataFrame(old, ARTICLES), spark.createDataFrame(new, ARTICLES))
        key = lambda row: (str(row[0]), str(row[1]))
        assert sorted(map(tuple, got.collect()), key=key) == sorted(paired(old, new), key=key)


def test_a_load_equals_itself(spark):
    rows = spark.createDataFrame(load(5, 100), ARTICLES)
    assert row_changes(rows, rows).filter("change = 'same'").count() == 100


def test_a_frequent_key_is_numbered_over_several_ranges(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") * 7 % 40_000).alias("at"), F.when(F.col("id") % 3 > 0, "hot").otherwise("cold").alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_per_key(rows, "key", "at", "n").toPandas().sort_values("at")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (numbered["n"] == numbered.groupby("key").cumcount() + 1).all()


def test_stored_answers_follow_their_articles(spark):
    answers = spark.createDataFrame([(1, [3, 2, 1]), (2, [2]), (3, []), (4, None)], "request_id BIGINT, result_ids ARRAY<BIGINT>")
    changes = spark.createDataFrame(
        [(1, 5, "moved"), (2, None, "removed"), (3, 3, "same"), (None, 4, "added")],
        "old_row_id BIGINT, new_row_id BIGINT, change STRING",
    )
    got = {r.request_id: r.result_ids for r in follow_articles(answers, changes).collect()}
    assert got == {1: [3, 5], 2: [], 3: [], 4: None}
