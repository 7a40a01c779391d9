"""CSV deliveries loaded continuously into an append-only article table.

Each micro-batch takes the first delivery of every path not seen in earlier batches (in order
of arrival, then drop_id), rejects files without `category` and `text` header fields into a
quarantine table, and appends the records numbered after the rows already stored. The stored
tables are the job's memory: a batch reads what earlier batches wrote and replaces only its
own output, so a retried or restarted batch gives the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import title_of
from tidings.plans.ingest import loadable_drops, number_rows, path_exists, typed_records
from tidings.session import fresh_dir, stored
from tidings.streaming.common import read_batches, run, table_stream

ARTICLE_SCHEMA = "row_id BIGINT, category STRING, text STRING, title STRING, views BIGINT"


def _earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).filter(F.col("batch_id") != batch_id)


def drop_loader(spark: SparkSession, out: str, stored_rows: int = 0):
    """foreachBatch function appending a batch of deliveries to the tables under `out`. Articles are
    numbered after `stored_rows`."""
    articles, paths, rejected = f"{out}/articles", f"{out}/paths", f"{out}/rejected"
    progress = f"{out}/progress"

    def load(batch: DataFrame, batch_id: int) -> None:
        seen = _earlier(spark, paths, batch_id)
        if seen is not None:
            batch = batch.join(seen.select("path"), "path", "left_anti")
        checked = loadable_drops(batch).persist()
        # One row per earlier batch holds its last row id, so the next number is found
        # without reading the article table.
        done = _earlier(spark, progress, batch_id)
        start = stored_rows
        if done is not None:
            start = done.agg(F.max("last_row_id")).first()[0] or start
        recs = number_rows(stored(typed_records(checked), "records"), ["arrived", "drop_id"], start)
        rows = recs.select("row_id", "category", "text", title_of("text").alias("title"), "views", "arrived")
        rows.write.mode("overwrite").parquet(f"{articles}/batch_id={batch_id}")
        last = spark.read.parquet(f"{articles}/batch_id={batch_id}").agg(F.max("row_id")).first()[0]
        spark.createDataFrame([(last if last is not None else start,)], "last_row_id BIGINT").write.mode(
            "overwrite"
        ).parquet(f"{progress}/batch_id={batch_id}")
        checked.select("path", "drop_id", "valid").write.mode("overwrite").parquet(
            f"{paths}/batch_id={batch_id}"
        )
        checked.filter(~F.col("valid")).select("path", "drop_id", "reason").write.mode(
            "overwrite"
        ).parquet(f"{rejected}/batch_id={batch_id}")
        checked.unpersist()

    return load


def start_drop_ingest(spark: SparkSession, drops: DataFrame, out: str, checkpoint: str, **kw):
    return run(drops, drop_loader(spark, out), checkpoint, **kw)


def ingest_drop_stream(spark: SparkSession, root: str) -> DataFrame:
    """Load CSV deliveries as they arrive into an append-only article table; returns it."""
    work = fresh_dir(spark, "ingest_drop_stream")
    start_drop_ingest(spark, table_stream(spark, root, "csv_drops"), f"{work}/out", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out/articles", ARTICLE_SCHEMA)
