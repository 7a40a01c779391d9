"""What a reload of the article table changed.

A reload numbers the articles anew, so row ids stored with answers may point at other articles
afterwards. Articles of both loads are matched by their category and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.ordering import number_per_key


def _numbered(articles: DataFrame) -> DataFrame:
    """row_id, digest of category and text, and which of the equal articles this is."""
    # JSON leaves null fields out, so a null differs from every text. Only digests are shuffled.
    digest = F.sha2(F.to_json(F.struct("category", "text")), 256)
    return number_per_key(articles.select("row_id", digest.alias("digest")), "digest", "row_id", "copy")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """old_row_id, new_row_id and change ('same', 'moved', 'removed' or 'added') for every article
    of two loads, given as article tables.

    Articles are the same when category and text are exactly equal, null equal to null. Of equal
    ones, the k-th by row_id of one load belongs to the k-th of the other."""
    before = _numbered(old).withColumnRenamed("row_id", "old_row_id")
    after = _numbered(new).withColumnRenamed("row_id", "new_row_id")
    change = (
        F.when(F.col("new_row_id").isNull(), "removed")
        .when(F.col("old_row_id").isNull(), "added")
        .when(F.col("old_row_id") == F.col("new_row_id"), "same")
        .otherwise("moved")
    )
    return before.join(after, ["digest", "copy"], "full").select("old_row_id", "new_row_id", change.alias("change"))


def follow_articles(answers: DataFrame, changes: DataFrame, key: str = "request_id") -> DataFrame:
    """`answers` with the row ids in result_ids replaced by those of the new load, in the same
    order. Removed articles are left out; a null list stays null. `key` tells the answers apart."""
    places = answers.select(key, F.posexplode("result_ids").alias("place", "old_row_id"))
    kept = places.join(changes.filter("new_row_id is not null"), "old_row_id")
    lists = kept.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "new_row_id"))).alias("_kept"))
    none = F.array().cast("array<bigint>")
    moved = F.coalesce(F.transform("_kept", lambda x: x["new_row_id"]), none)
    result = F.when(F.col("result_ids").isNotNull(), moved)
    return answers.join(lists, key, "left").withColumn("result_ids", result).drop("_kept")
