"""Declared schemas and readers of the service's tables, each stored as `<root>/<name>.parquet`.

Reading with a declared schema skips schema inference and keeps types stable when files
are added; Catalyst still prunes columns and pushes filters into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "articles": "row_id BIGINT, category STRING, text STRING, title STRING, views BIGINT",
    "csv_drops": "drop_id BIGINT, path STRING, arrived TIMESTAMP, body STRING",
    "requests": "request_id BIGINT, ts TIMESTAMP, client_id BIGINT, route STRING, payload STRING",
    "model_replies": (
        "reply_id BIGINT, request_id BIGINT, task STRING, model STRING, "
        "replied_at TIMESTAMP, reply STRING"
    ),
    "category_aliases": "alias STRING, category STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def article_index(spark: SparkSession, root: str):
    """The corpus index of the stored article table, shared by jobs in this session."""
    from tidings.operators.matching import table_index

    return table_index(spark, table_path(root, "articles"), articles(spark, root))


def request_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw request log, logged repeats included."""
    return read_table(spark, root, "requests")


def model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Model replies with logged repeats removed (copies share reply_id)."""
    return read_table(spark, root, "model_replies").dropDuplicates(["reply_id"])


def csv_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_drops")


def category_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_aliases")
