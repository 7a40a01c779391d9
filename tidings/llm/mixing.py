"""Mixing sources to target weights by Poisson replication.

A source that should weigh more than it does is repeated, one that should weigh less is
thinned: each document appears a Poisson-distributed number of times whose mean is the
source's repetition rate. The count comes from inverting the distribution at a uniform number
hashed from the document id, so a rerun, a retry or another partitioning gives the same mix.

The plan is built-in expressions only. Source totals are pre-aggregated before the shuffle,
and the final shuffle deals rows out by a hash, so a source holding most rows burdens no task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Added columns; an input column of the same name is replaced.
COPY = "copy"


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the hash of `parts`."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def shuffled(seed: int = 17, doc_id: str = "doc_id") -> Column:
    """The place of a mixed row in the random order fixed by `seed`."""
    return F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col(COPY))


def _cumulative(rate: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... for a mean of `rate`, until the rest is
    below what a double can tell from 1. Summed over logarithms, so no rate underflows."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct(
        (-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all")
    )

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(acc["all"], total).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["all"])


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.7,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """One row per source: its share of all characters, its target share and its rate.

    `weights` gives target shares (any scale; a source it leaves out gets 0 and vanishes).
    Without it the target is the source's size to the power `temperature`, which lifts small
    sources. Documents without a source form one source of their own; a source without any
    text keeps a rate of 1."""
    sizes = docs.groupBy(F.col(source).alias("name")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("chars")
    )
    if weights is None:
        target = F.pow("chars", F.lit(temperature))
    else:
        named = {k: float(v) for k, v in weights.items() if k is not None}
        pairs = [x for k, v in named.items() for x in (F.lit(k), F.lit(v))]
        known = F.create_map(*pairs)[F.col("name")] if pairs else F.lit(None).cast("double")
        target = F.coalesce(
            F.when(F.col("name").isNull(), F.lit(float(weights.get(None, 0.0)))).otherwise(known),
            F.lit(0.0),
        )
    sizes = sizes.withColumn("target", target)
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("target").alias("all_target"))
    rate = F.col("target") / F.col("all_target") * F.col("all_chars") / F.col("chars")
    return sizes.join(total, F.lit(True)).select(
        "name",
        (F.col("chars") / F.col("all_chars")).alias("share"),
        (F.col("target") / F.col("all_target")).alias("target_share"),
        F.when(F.col("chars") > 0, rate).otherwise(1.0).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.7,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """`docs`, each row repeated by its Poisson count, in a random order fixed by `seed`.

    All columns are kept and `copy` (1, 2, ...) tells repetitions apart. Rows with equal ids
    are repeated equally often. An empty table gives an empty table."""
    docs = docs.drop(COPY)
    rates = repetition_rates(docs, weights, temperature, source, text).select(
        F.col("name").alias("_source"),
        F.when(F.col("rate") > 0, _cumulative(F.col("rate"))).otherwise(F.array(F.lit(1.0))).alias("_upto"),
    )
    draw = _uniform(F.lit(seed), F.col(doc_id))
    counted = docs.join(rates, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_n", F.size(F.filter("_upto", lambda p: p <= draw))
    )
    copies = (
        counted.filter("_n > 0")
        .withColumn(COPY, F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .select(*docs.columns, COPY)
    )
    return (
        copies.withColumn("_place", shuffled(seed, doc_id))
        .repartition("_place")
        .sortWithinPartitions("_place", doc_id, COPY)
        .drop("_place")
    )
