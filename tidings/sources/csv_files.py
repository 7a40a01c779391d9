"""Records of the CSV files in a folder, however large a file is.

Spark reads a large file in several splits, and a split may begin inside a quoted field that holds
line ends. So each split is first read for both cases: whether a quote is open at its end, and how
many records begin in it. Chaining these few numbers per file tells which case is true for every
split and how its records are numbered. The splits are then cut into records side by side; only a
record that runs over the end of a split is put together from its pieces."""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.session import stored

MISSING_COLUMNS = "missing category or text column"
UNCLOSED_QUOTE = "unclosed quote"
LONG_RECORD = "record longer than the header"

BATCH_ROWS = 5_000
#: A lone surrogate can't occur in UTF-8 text, so it can stand for something else while parsing.
INNER_RETURN = "\udc0d"

# A line's fields from one that starts with a quote or doesn't; a quote elsewhere is a character.
_FIELDS = r'(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+)'
#: Lines after which no quote is open: if none was open before, and if one was.
CLOSED = re.compile(f"{_FIELDS}(?:,{_FIELDS})*+")
CLOSING = re.compile(f'(?:[^"]|"")*+"[^,]*+(?:,{_FIELDS})*+')

SCANNED = "path STRING, block BIGINT, open0 INT, open1 INT, begun0 BIGINT, begun1 BIGINT"
PIECES = "path STRING, number BIGINT, block BIGINT, piece STRING, fields ARRAY<STRING>"


def _open_after(line: str, inside: bool) -> bool:
    """Whether a quote is open after a line, given whether one was before."""
    if '"' not in line:
        return inside
    return not (CLOSING if inside else CLOSED).fullmatch(line)


def _blank(line: str) -> bool:
    return line in ("", "\r")


def _splits(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """The lines of each split in turn; those of one split follow each other."""
    rows = (row for b in batches for row in zip(*(b[k] for k in keys), b["value"], strict=True))
    for key, own in groupby(rows, lambda row: row[:-1]):
        yield key, (row[-1] for row in own)


def _frames(rows: Iterable[tuple], schema: str) -> Iterator[pd.DataFrame]:
    rows, names = iter(rows), [c.split(" ")[0] for c in schema.split(", ")]
    while batch := list(islice(rows, BATCH_ROWS)):
        yield pd.DataFrame(batch, columns=names)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each split, read with no quote open at its start and with one: the state at its end and
    the number of records that begin in it."""

    def ends() -> Iterator[tuple]:
        for key, lines in _splits(batches, ["path", "block"]):
            inside, begun = [False, True], [0, 0]
            for line in lines:
                for case in (0, 1):
                    begun[case] += not inside[case] and not _blank(line)
                    inside[case] = _open_after(line, inside[case])
            yield *key, *map(int, inside), *begun

    return _frames(ends(), SCANNED)


def _parse(records: Iterable[str]) -> Iterator[list[str]]:
    """The fields of whole records. A carriage return inside one is an ordinary character, which
    the parser wouldn't allow."""
    csv.field_size_limit(2**31 - 1)
    for fields in csv.reader(r.removesuffix("\r").replace("\r", INNER_RETURN) for r in records):
        yield [f.replace(INNER_RETURN, "\r") for f in fields]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records that lie within a split as fields, and the pieces of the others as text."""

    def rows() -> Iterator[tuple]:
        for (path, block, inside, number), lines in _splits(batches, ["path", "block", "inside", "before"]):
            held, started, inside = [], False, bool(inside)
            for line in lines:
                if not inside:
                    if _blank(line):
                        continue
                    number, started = number + 1, True
                held.append(line)
                inside = _open_after(line, inside)
                if not inside:
                    yield (path, number, block, "\n".join(held), started)
                    held = []
            if held:
                yield path, number, block, "\n".join(held), False

    def fields() -> Iterator[tuple]:
        for whole, own in groupby(rows(), lambda row: row[-1]):
            if whole:
                while some := list(islice(own, BATCH_ROWS)):
                    for row, parsed in zip(some, _parse(r[3] for r in some), strict=True):
                        yield *row[:3], None, parsed
            else:
                yield from ((*row[:4], None) for row in own)

    return _frames(fields(), PIECES)


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        # One at a time: a quote that is never closed must not take the next record.
        fields = [next(_parse([text])) for text in b["text"]]
        yield pd.DataFrame({"path": b["path"], "number": b["number"], "fields": fields})


def _below(spark: SparkSession, folder: str, file: Column) -> Column:
    """A file's path below `folder`; Spark gives whole paths with escapes for odd characters."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = fs.makeQualified(hpath).toUri().getPath().rstrip("/")
    whole = F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(whole, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", ""), len(base) + 2, 1 << 30)


def _chained(splits: DataFrame) -> DataFrame:
    """path, block, whether a quote is open at the split's start (inside), the number of records
    begun before it, and whether one is open at its end."""
    # A split either ends in the same state in both cases, or it keeps or turns the one it had.
    whole = Window.partitionBy("path").orderBy("block")
    earlier = whole.rowsBetween(Window.unboundedPreceding, -1)
    turns = splits.withColumn("turned", F.sum((F.col("open0") > F.col("open1")).cast("int")).over(whole))
    fixed = F.when(F.col("open0") == F.col("open1"), F.col("open0") + F.col("turned"))
    inside = F.coalesce(F.last(fixed, ignorenulls=True).over(earlier), F.lit(0)) + F.coalesce(
        F.last("turned").over(earlier), F.lit(0)
    )
    known = turns.withColumn("inside", F.pmod(inside, F.lit(2)).cast("int"))
    begun = F.when(F.col("inside") == 1, F.col("begun1")).otherwise(F.col("begun0"))
    return known.withColumn("before", F.coalesce(F.sum(begun).over(earlier), F.lit(0))).select(
        "path", "block", "inside", "before", F.when(F.col("inside") == 1, F.col("open1")).otherwise(F.col("open0")).alias("open")
    )


def folder_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The data records (path, record_no, fields, header) of every file that has a header, and the
    files to reject (path, reason): without a `category` or `text` column, with a record longer
    than the header, or with an unclosed quote. Spark doesn't list files of zero bytes."""
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    lines = reader.text(folder).select(
        _below(spark, folder, F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    splits = stored(_chained(lines.select("path", "block", "value").mapInPandas(_scan, SCANNED)), "csv_splits")
    # Each split's lines stay together and in order, whichever way the join is done.
    placed = lines.join(splits, ["path", "block"]).repartition("path", "block")
    ordered = placed.sortWithinPartitions("path", "block", "line").drop("line", "open")
    cut = stored(ordered.mapInPandas(_cut, PIECES), "csv_records")
    pieces = cut.filter("piece is not null").groupBy("path", "number")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "piece"))), lambda p: p["piece"]), "\n")
    joined = pieces.agg(text.alias("text")).mapInPandas(_joined, "path STRING, number BIGINT, fields ARRAY<STRING>")
    records = cut.filter("fields is not null").select("path", "number", "fields").unionByName(joined)

    headers = records.filter("number = 1").select("path", F.col("fields").alias("header"))
    data = records.filter("number > 1").join(headers, "path").withColumn("record_no", F.col("number") - 1)
    named = F.array_contains("header", "category") & F.array_contains("header", "text")
    ends = splits.groupBy("path").agg(F.max_by("open", "block").alias("open"))
    long = data.groupBy("path").agg(F.max(F.size("fields") - F.size("header")).alias("extra"))
    reason = (
        F.when(~F.coalesce(named, F.lit(False)), MISSING_COLUMNS)
        .when(F.col("open") == 1, UNCLOSED_QUOTE)
        .when(F.col("extra") > 0, LONG_RECORD)
    )
    files = ends.join(headers, "path", "left").join(long, "path", "left").select("path", reason.alias("reason"))
    return data.select("path", "record_no", "fields", "header"), files.filter("reason is not null")
