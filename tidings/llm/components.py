"""Connected components of a large link table by alternating star contractions.

Each round joins every node to the smallest of its neighbours, first from below and then from
above; trees become stars after a number of rounds that grows with the logarithm of the longest
chain. Links stay in tables, and only a checksum of each round reaches the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links each node's larger (or else smaller) neighbours to the smallest node near it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.filter("a > b")
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = both.filter("b > a") if large else both
    out = moved.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.unionByName(lowest.select("a", F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row per linked node: id and component, its smallest id."""
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
        links = stored(_star(_star(links, large=True), large=False), "links")
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(ends.select(F.col("component").alias("id"), "component")).distinct()
