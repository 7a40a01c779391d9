"""A table replaced as a whole: each version is written to its own folder and a small
pointer file, replaced by a rename, names the current one. Readers follow the pointer, so
they see either the old or the new version, never a mix."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def current_version(spark: SparkSession, table: str) -> str | None:
    fs, pointer = _fs(spark, f"{table}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def publish(spark: SparkSession, df: DataFrame, table: str, form: str = "parquet", **options: str) -> str:
    """Write `df` as a new version of `table`, with the writer's `options`, and make it current.
    Returns its folder."""
    version = f"{table}/version-{uuid.uuid4().hex}"
    df.write.format(form).options(**options).mode("errorifexists").save(version)
    make_current(spark, table, version)
    return version


def make_current(spark: SparkSession, table: str, version: str) -> None:
    """Point `table` at a folder that has been written in full."""
    fs, tmp = _fs(spark, f"{table}/{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    _, pointer = _fs(spark, f"{table}/{POINTER}")
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        pointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, pointer, _rename_opts(jvm, overwrite))


def _rename_opts(jvm, option):
    arr = jvm.java.lang.reflect.Array.newInstance(option.getClass(), 1)
    arr[0] = option
    return arr


def read_current(spark: SparkSession, table: str) -> DataFrame:
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no version of {table} has been published")
    return spark.read.parquet(version)
