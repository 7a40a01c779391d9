"""Running aggregates in a global order without a single-partition window.

A window with no PARTITION BY puts every row in one task. Instead, rows are cut into
quantile blocks of the order column (a one-pass approximate percentile), each block is
scanned by its own window, and a small per-block summary carries the prefix across blocks."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import stored


def quantile_blocks(df: DataFrame, order_col: str, blocks: int) -> DataFrame:
    """Adds `block`, a number that never decreases with `order_col`, from approximate
    quantiles, so blocks hold similar row counts."""
    probs = [i / blocks for i in range(1, blocks)]
    bounds = df.agg(F.percentile_approx(order_col, probs, 1000).alias("b")).first()["b"] or []
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    if len(splits) < 3:  # no row or one value: a single block
        return df.withColumn("block", F.lit(0))
    with_double = df.withColumn("_order_value", F.col(order_col).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_order_value", outputCol="_block", handleInvalid="keep"
    ).transform(with_double)
    return bucketed.withColumn("block", F.col("_block").cast("int")).drop("_order_value", "_block")


def max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, blocks: int = 64
) -> DataFrame:
    """Adds `out_col`: the greatest `value_col` among rows with a smaller `order_col` (null
    for the first row). `order_col` must be unique."""
    blocked = quantile_blocks(df, order_col, blocks)
    per_block = blocked.groupBy("block").agg(F.max(value_col).alias("_block_max"))
    # One row per block: this window is over at most `blocks` rows.
    prefix = per_block.select(
        "block",
        F.max("_block_max")
        .over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_block"),
    )
    inside = Window.partitionBy("block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = blocked.withColumn("_before_row", F.max(value_col).over(inside))
    return (
        local.join(F.broadcast(prefix), "block")
        .withColumn(out_col, F.greatest("_before_row", "_before_block"))
        .drop("block", "_before_row", "_before_block")
    )


def number_per_key(df: DataFrame, key: str, order_col: str, out_col: str) -> DataFrame:
    """Adds `out_col`: 1, 2, ... among the rows with the same `key`, by `order_col`, which must be
    unique per key.

    Rows are sorted into ranges of both columns, so that a key with very many rows is numbered in
    several ranges side by side. They are stored, so that a row stays in its range."""
    ranged = df.repartitionByRange(key, order_col).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "numbered")
    inside = F.row_number().over(Window.partitionBy(key, "_range").orderBy(order_col))
    counts = ranged.groupBy(key, "_range").agg(F.count("*").alias("_n"))
    # One row per key and range; most keys lie in a single one and need no offset.
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.sum("_n").over(earlier)).filter("_before > 0")
    return (
        ranged.withColumn("_inside", inside)
        .join(offsets.select(key, "_range", "_before"), [key, "_range"], "left")
        .withColumn(out_col, (F.col("_inside") + F.coalesce("_before", F.lit(0))).cast("bigint"))
        .drop("_range", "_inside", "_before")
    )
