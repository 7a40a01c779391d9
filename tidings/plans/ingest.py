"""Loading delivered CSV files into the article table.

Each delivery is a row of `csv_drops` holding one whole file. A path delivered more than once
loads once, from its first delivery (earliest arrived, then smallest drop_id), chosen before any
text is parsed. Files whose header lacks a field named exactly `category` or `text` are rejected
whole; fields are found by their header's name, and those past the header are left out. A folder of
files is stricter: a file with an unclosed quote or a record longer than its header is rejected too.
Records are parsed once, stored, and numbered 1..N by file path (binary order) and position in
the file: files are put in order in blocks, and only the blocks' totals are added up in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions import csv
from tidings.functions.text import title_of
from tidings.session import fresh_dir, stored
from tidings.sources.csv_files import MISSING_COLUMNS, folder_records
from tidings.sources.tables import csv_drops
from tidings.sources.versioned import current_version, publish, read_current

REQUIRED = ("category", "text")
OUTPUT_COLUMNS = ["row_id", "category", "text", "title", "views"]


def first_deliveries(drops: DataFrame) -> DataFrame:
    """drop_id of each path's first delivery; file contents are not read."""
    first = F.min(F.struct("arrived", "drop_id"))
    return drops.groupBy("path").agg(first.alias("first")).select("first.drop_id")


def parsed_drops(drops: DataFrame) -> DataFrame:
    """drop_id, path, arrived, header, data (data records as field arrays), valid, reason for
    every delivery. Only the header decides whether a file is valid, and it is read on its own, so
    that checking files doesn't parse them. An unclosed quote takes the rest of its file."""
    header = csv.fields(csv.first_record("body"))
    checked = drops.withColumn("header", F.coalesce(header, F.array().cast("array<string>")))
    named = F.array_contains("header", REQUIRED[0]) & F.array_contains("header", REQUIRED[1])
    data = csv.records("body")
    return checked.select(
        "drop_id",
        "path",
        "arrived",
        "header",
        F.transform(F.slice(data, 2, 1 << 30), csv.fields).alias("data"),
        named.alias("valid"),
        F.when(~named, F.lit(MISSING_COLUMNS)).alias("reason"),
    )


def loadable_drops(drops: DataFrame) -> DataFrame:
    """`parsed_drops` of first deliveries only."""
    return parsed_drops(drops.join(first_deliveries(drops), "drop_id", "left_semi"))


def typed_records(checked: DataFrame) -> DataFrame:
    """drop_id, path, arrived, record_no, category, text, views for every record of valid
    drops."""

    def column(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        return csv.null_tokens_to_null(value)

    exploded = checked.filter("valid").select(
        "drop_id", "path", "arrived", "header", F.posexplode("data").alias("pos", "fields")
    )
    return exploded.select(
        "drop_id",
        "path",
        "arrived",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        column("category").alias("category"),
        column("text").alias("text"),
        column("views").try_cast("bigint").alias("views"),
    )


def number_rows(recs: DataFrame, file_order: list[str], start: int = 0) -> DataFrame:
    """Adds row_id start+1 .. start+N ordered by `file_order` columns, then record_no."""
    per_file = recs.groupBy(*file_order).agg(F.count("*").alias("n"))
    # Stored, so that a file stays in its block wherever the blocks are read.
    files = stored(
        per_file.repartitionByRange(*file_order).withColumn("block", F.spark_partition_id()), "file_counts"
    )
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = F.sum("n").over(earlier.partitionBy("block").orderBy(*file_order))
    blocks = files.groupBy("block").agg(F.sum("n").alias("block_n"))
    before = F.sum("block_n").over(earlier.orderBy("block"))
    offsets = (
        files.withColumn("in_block", in_block)
        .join(blocks.select("block", before.alias("before")), "block")
        .select(*file_order, (F.coalesce("in_block", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("offset"))
    )
    return recs.join(offsets, file_order).withColumn(
        "row_id", (F.lit(start) + F.col("offset") + F.col("record_no")).cast("bigint")
    )


def corpus_rows(drops: DataFrame) -> DataFrame:
    """The article table built from all first deliveries: row_id, category, text, title,
    views."""
    return _article_rows(stored(typed_records(loadable_drops(drops)), "records"))


def _article_rows(recs: DataFrame) -> DataFrame:
    return number_rows(recs, ["path"]).select(
        "row_id", "category", "text", title_of("text").alias("title"), "views"
    )


def folder_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The article table built from the CSV files in `folder`, and the rejected files (path,
    reason). Files may be of any size."""
    records, rejected = folder_records(spark, folder)

    def column(name: str) -> Column:
        return csv.null_tokens_to_null(F.get("fields", F.array_position("header", name).cast("int") - 1))

    loaded = records.join(rejected.select("path"), "path", "left_anti").select(
        "path", "record_no", *[column(c).alias(c) for c in REQUIRED], column("views").try_cast("bigint").alias("views")
    )
    return _article_rows(stored(loaded, "records")), rejected


def rejected_files(drops: DataFrame) -> DataFrame:
    """path, drop_id, reason for first deliveries that are rejected."""
    return loadable_drops(drops).filter(~F.col("valid")).select("path", "drop_id", "reason")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_corpus(
    spark: SparkSession, drops: DataFrame, dest: str, rejected_dest: str | None = None
) -> tuple[int, list[str]] | None:
    """Write the article table at `dest` (read it with `read_current`) unless a complete one is
    there, and return its row count and column names; None means that nothing was read or
    changed. A load that stopped half-way left no complete table, so the next one does it all.
    Rejected files are listed at `rejected_dest`, before the articles appear."""
    return _write_once(spark, lambda: (corpus_rows(drops), rejected_files(drops)), dest, rejected_dest)


def load_folder(
    spark: SparkSession, folder: str, dest: str, rejected_dest: str | None = None
) -> tuple[int, list[str]] | None:
    """As `load_corpus`, from the CSV files in a folder."""
    return _write_once(spark, lambda: folder_tables(spark, folder), dest, rejected_dest)


def _write_once(spark, build, dest, rejected_dest):
    if current_version(spark, dest):
        return None
    rows, rejected = build()
    if rejected_dest:
        publish(spark, rejected, rejected_dest)
    articles = spark.read.parquet(publish(spark, rows, dest))
    return articles.count(), articles.columns


def report(drops: DataFrame) -> DataFrame:
    """One row: files_loaded, files_rejected, rows, columns of a full load."""
    return loadable_drops(drops).agg(
        F.count(F.when(F.col("valid"), 1)).cast("bigint").alias("files_loaded"),
        F.count(F.when(~F.col("valid"), 1)).cast("bigint").alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.size("data"))), F.lit(0)).cast("bigint").alias("rows"),
    ).withColumn("columns", F.array(*[F.lit(c) for c in OUTPUT_COLUMNS]))


# -- jobs -----------------------------------------------------------------------------------


def csv_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every valid delivery, repeated deliveries included."""
    return typed_records(parsed_drops(csv_drops(spark, root))).select("drop_id", "record_no", "category", "text", "views")


def validate_drops(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery checked before loading: header, validity, repeat flag, record count."""
    drops = csv_drops(spark, root)
    first = first_deliveries(drops).withColumn("first", F.lit(True))
    return parsed_drops(drops).join(first, "drop_id", "left").select(
        "drop_id",
        "path",
        "header",
        "valid",
        "reason",
        F.col("first").isNull().alias("repeat"),
        F.when(F.col("valid"), F.size("data")).cast("bigint").alias("records"),
    )


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Files loaded and rejected, rows loaded and output columns of one full load."""
    return report(csv_drops(spark, root))


def ingest_corpus(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load all delivered files into a new article table (written once) and return it."""
    target = dest or fresh_dir(spark, "articles")
    load_corpus(spark, csv_drops(spark, root), target, target + "_rejected")
    return read_current(spark, target)


def ingest_replace(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Reload the article table from the delivered files, replacing the stored version
    atomically, and return the new version."""
    target = dest or fresh_dir(spark, "articles_versions")
    publish(spark, corpus_rows(csv_drops(spark, root)), target)
    return read_current(spark, target)


def ingest_folder(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Load the CSV files in `folder` into a new article table (written once) and return it."""
    target = dest or fresh_dir(spark, "articles")
    load_folder(spark, folder, target, target + "_rejected")
    return read_current(spark, target)
