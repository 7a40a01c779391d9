"""Moving the stored corpus to another site as one CSV file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.plans.ingest import load_folder
from tidings.session import fresh_dir
from tidings.sources.tables import articles
from tidings.sources.versioned import read_current

COLUMNS = ["category", "text", "title", "views"]


def _field(name: str) -> Column:
    """A quoted field with quotes doubled; null is an empty one."""
    value = F.replace(F.col(name).cast("string"), F.lit('"'), F.lit('""'))
    return F.coalesce(F.concat(F.lit('"'), value, F.lit('"')), F.lit(""))


def write_one_csv(corpus: DataFrame, folder: str) -> None:
    """Writes the articles in row_id order as the only file of a new folder, after a header line.

    Records are made and range-partitioned in parallel. One file has one writer, so the last step
    is a single task; it takes one sorted range after the other and never holds the corpus."""
    records = corpus.select(F.lit(1).alias("part"), "row_id", F.concat_ws(",", *map(_field, COLUMNS)).alias("value"))
    header = corpus.sparkSession.range(1).select(
        F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("row_id"), F.lit(",".join(COLUMNS)).alias("value")
    )
    ordered = header.unionByName(records).orderBy("part", "row_id").select("value")
    ordered.coalesce(1).write.option("lineSep", "\n").text(folder)


def migrate_corpus(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes all stored articles to one CSV file and loads that file into a new article table
    (written once), which is returned.

    Articles keep their order and are numbered 1..N. Categories and texts come back exactly, but
    for values that the loader reads as null; titles are derived anew."""
    target = dest or fresh_dir(spark, "migrated_articles")
    folder = fresh_dir(spark, "corpus_csv")
    write_one_csv(articles(spark, root), folder)
    load_folder(spark, folder, target)
    return read_current(spark, target)
