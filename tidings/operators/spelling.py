"""Words within a small edit distance, found by an equi-join instead of comparing all pairs.

Two words at most d edits apart have a variant in common when up to d letters are deleted from the
start of each, so only words that share a variant are compared. Variants are made of the first
letters alone: their number is bounded however long a word is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters that variants are made of.
START = 10


def _one_less(word: Column) -> Column:
    """The word without each of its letters in turn."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(START))))


def _variants(word: Column, distance: int) -> Column:
    found = F.array(F.substring(word, 1, START))
    for _ in range(distance):
        shorter = F.transform(F.filter(found, lambda v: v != ""), _one_less)
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def nearest_words(asked: DataFrame, words: DataFrame, distance: int) -> DataFrame:
    """keyword, word, distance: for every distinct `keyword` of `asked`, all `word`s at its smallest
    distance, if that is `distance` or less. Distance counts inserted, deleted and replaced letters.
    Null words match nothing."""
    left = asked.select("keyword").distinct()
    left = left.select("keyword", F.explode(_variants(F.col("keyword"), distance)).alias("variant"))
    right = words.select("word").distinct()
    right = right.select("word", F.explode(_variants(F.col("word"), distance)).alias("variant"))
    similar = F.abs(F.length("keyword") - F.length("word")) <= distance
    pairs = left.join(right, "variant").filter(similar).select("keyword", "word").distinct()
    apart = pairs.withColumn("distance", F.levenshtein("keyword", "word", distance).cast("bigint"))
    place = F.rank().over(Window.partitionBy("keyword").orderBy("distance"))
    return apart.filter("distance >= 0").withColumn("_place", place).filter("_place = 1").drop("_place")
