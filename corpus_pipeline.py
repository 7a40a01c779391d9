"""From raw documents to token files for training: the stages in order, each on all that the one
before it kept. Every stage's result is written to the shared folder before the next one starts,
so a failed run loses one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm import jobs
from tidings.llm.storage import stored

STAGES = [
    ("drop toxic documents", jobs.without_toxic),
    ("keep one of near copies", jobs.without_near_copies),
    ("drop documents holding test items", jobs.without_test_items),
    ("mix sources", jobs.with_mixed_sources),
    ("write token files", jobs.as_shuffled_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; the result describes the token files."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
