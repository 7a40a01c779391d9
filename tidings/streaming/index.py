"""A word index that grows with the deliveries.

Each micro-batch of delivered files is appended to the article table, and only its own articles are
indexed, as a new part. A list of the parts is written last, so searches never see half a delivery;
a batch that is retried writes a new part and lists that one. When there are many small parts, they
are merged from their stored words; the texts aren't read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.matching import CorpusIndex
from tidings.plans.corpus import index_words
from tidings.plans.ingest import path_exists
from tidings.session import fresh_dir
from tidings.sources.tables import article_index
from tidings.streaming.common import run, table_stream
from tidings.streaming.ingest import ARTICLE_SCHEMA, drop_loader

#: Parts added by deliveries before they are merged into one.
MOST_PARTS = 8
PARTS = "batch_id BIGINT, parts ARRAY<STRING>"


def _parts(spark: SparkSession, out: str, before: int | None = None) -> tuple[int, list[str]]:
    """The last batch that was indexed in full (before the given one) and the parts it listed."""
    if not path_exists(spark, f"{out}/indexed"):
        return -1, []
    lists = spark.read.schema(PARTS).parquet(f"{out}/indexed")
    last = lists.filter(F.lit(before is None) | (F.col("batch_id") < (before or 0))).orderBy(F.desc("batch_id")).first()
    return (last.batch_id, last.parts) if last else (-1, [])


def index_grower(spark: SparkSession, stored: CorpusIndex, out: str):
    """foreachBatch function that adds a batch of deliveries to the articles and index of `stored`."""
    newest = stored.articles.agg(F.max("row_id")).first()[0]
    load = drop_loader(spark, out, newest or 0)

    def grow(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        added = spark.read.schema(ARTICLE_SCHEMA).parquet(f"{out}/articles/batch_id={batch_id}")
        part = f"{out}/parts/{uuid.uuid4().hex}"
        CorpusIndex(added).save(part)
        parts = [*_parts(spark, out, batch_id)[1], part]
        if len(parts) > MOST_PARTS:
            merged = f"{out}/parts/{uuid.uuid4().hex}"
            CorpusIndex.merge(added, parts, merged)
            parts = [merged]
        listed = spark.createDataFrame([(parts,)], "parts ARRAY<STRING>")
        listed.write.mode("overwrite").parquet(f"{out}/indexed/batch_id={batch_id}")

    return grow


def start_growing(deliveries: DataFrame, stored: CorpusIndex, out: str, checkpoint: str, **kw):
    """Add arriving CSV deliveries to the corpus and its index."""
    return run(deliveries, index_grower(deliveries.sparkSession, stored, out), checkpoint, **kw)


def grown_index(stored: CorpusIndex, out: str) -> CorpusIndex:
    """The index over the stored articles and all deliveries indexed so far, ready to search."""
    spark = stored.articles.sparkSession
    last, parts = _parts(spark, out)
    if not parts:
        return stored
    added = spark.read.schema(f"{ARTICLE_SCHEMA}, batch_id BIGINT").parquet(f"{out}/articles")
    columns = stored.articles.columns
    articles = stored.articles.unionByName(added.filter(F.col("batch_id") <= last).select(columns))
    return CorpusIndex.load(articles, stored.folder, *parts)


def grow_index(spark: SparkSession, root: str) -> DataFrame:
    """The words of the index after all deliveries were added to the stored articles."""
    work = fresh_dir(spark, "grow_index")
    stored = article_index(spark, root)
    start_growing(table_stream(spark, root, "csv_drops"), stored, f"{work}/out", f"{work}/checkpoint")
    return index_words(grown_index(stored, f"{work}/out"))
