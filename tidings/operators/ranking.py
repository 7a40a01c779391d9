"""Newest-first ranking by a unique ordering column.

Per-key top-k is a `row_number` window with a literal bound, which Spark plans as a partial
WindowGroupLimit before the shuffle and a final one after it, so a hot key sends at most k
rows per map partition. A global top-k is `orderBy().limit()`, planned as
TakeOrderedAndProject (a distributed top-k with no full sort)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest(df: DataFrame, n: int, offset: int = 0, order_col: str = "row_id") -> DataFrame:
    """Rows ranked offset+1 .. offset+n by `order_col` descending, with their global rank."""
    if n < 0 or offset < 0:
        raise ValueError("n and offset must not be negative")
    top = df.orderBy(F.col(order_col).desc()).limit(offset + n)
    # The window below sees at most offset+n rows: the result of the top-k above.
    rank = F.row_number().over(Window.orderBy(F.col(order_col).desc()))
    return top.withColumn("rank", rank.cast("bigint")).filter(F.col("rank") > offset)


def top_per_key(
    df: DataFrame, keys: Sequence[str], k: int, order_col: str = "row_id"
) -> DataFrame:
    """The k rows with the largest `order_col` per key, with rank 1 for the largest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(
        F.col("rank") <= k
    )


def ranked_ids(ranked: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Gather ranked rows into one id array per key, in rank order."""
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", order_col))), lambda s: s[order_col]
        ).alias("result_ids")
    )
