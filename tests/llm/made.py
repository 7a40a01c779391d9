"""Small made-up documents with what real tables hold: nulls, empty and blank texts, exact and
near copies, shared passages, repeated rows and columns named like the ones a job adds."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, kept string, n_words string, copy string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n))


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    long = sentence(rng, 3000)
    base = sentence(rng, 120)
    near = base.split(" ")
    near[50] = "changed"
    out = [None, "", " \n\t ", "one", "One", "one two three four", base, base, " ".join(near), base.upper()]
    out += [f"{sentence(rng, 20)}\n{passage}\t{sentence(rng, 9)}" for _ in range(5)]
    out += [long, f"{sentence(rng, 5)} {long[:900]}", "é ü x. " * 30, "same same " * 40]
    return out + [sentence(rng, rng.randint(1, 90)) for _ in range(20)]


def documents(spark: SparkSession, values: list[str | None] | None = None) -> DataFrame:
    values = texts() if values is None else values
    rows = [(3 * i + 1, t, (None, "big", "big", "small")[i % 4], "x", "y", "z") for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
