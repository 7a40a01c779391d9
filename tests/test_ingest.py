"""CSV ingest: parsing against Python's csv module, write-once, atomic replace, rejects."""

import csv
import datetime as dt
import io
import random
import tempfile
import time
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from cases import ARTICLES
from tidings.functions.csv import NULL_TOKENS
from tidings.plans import ingest
from tidings.sources.versioned import publish, read_current

DROP_SCHEMA = "drop_id BIGINT, path STRING, arrived TIMESTAMP, body STRING"
T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def python_records(body: str):
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
    if not rows:
        return None, []
    return rows[0], rows[1:]


def as_value(v):
    return None if v in NULL_TOKENS else v


def test_records_match_python_csv(spark, sf001):
    con = duckdb.connect()
    drops = con.execute(f"SELECT drop_id, body FROM read_parquet('{sf001}/csv_drops.parquet')").fetchall()
    got = {(r.drop_id, r.record_no): r for r in ingest.csv_records(spark, sf001).collect()}
    want = {}
    for drop_id, body in drops:
        header, records = python_records(body)
        if not header or "category" not in header or "text" not in header:
            continue
        for i, rec in enumerate(records, start=1):
            field = dict(zip(header, rec))
            views = as_value(field.get("views"))
            want[(drop_id, i)] = (
                as_value(field["category"]),
                as_value(field["text"]),
                int(views) if views is not None else None,
            )
    assert set(got) == set(want)
    for key, (cat, text, views) in want.items():
        r = got[key]
        assert (r.category, r.text, r.views) == (cat, text, views), key


def write_csv(rows, header, crlf=False):
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue()


@pytest.fixture()
def drops(spark):
    # Made-up deliveries: the hand-made articles split over two files, a repeat delivery of
    # the first file, an invalid header and a file with an extra integer column.
    first = write_csv([[a[1], a[2]] for a in ARTICLES[:6]], ["category", "text"], crlf=True)
    second = write_csv([[a[2], a[1], "old title"] for a in ARTICLES[6:]], ["text", "category", "title"])
    extra = write_csv([["tech", "Views. Counted", 17], ["tech", "NA", None]], ["category", "text", "views"])
    bad = write_csv([["tech", "x"]], ["Category", "text"])
    rows = [
        (1, "in/b.csv", T0, second),
        (2, "in/a.csv", T0 + dt.timedelta(hours=1), first),
        (3, "in/a.csv", T0 + dt.timedelta(hours=2), first),
        (4, "in/c.csv", T0, bad),
        (5, "in/d.csv", T0, extra + "\n\n"),
    ]
    return spark.createDataFrame(rows, DROP_SCHEMA)


def test_corpus_rows(spark, drops):
    got = [tuple(r) for r in ingest.corpus_rows(drops).orderBy("row_id").collect()]
    expected_texts = [a[2] for a in ARTICLES] + ["Views. Counted", None]
    assert [r[0] for r in got] == list(range(1, 15))
    assert [r[2] for r in got] == expected_texts
    assert [r[3] for r in got[:12]] == [a[3] for a in ARTICLES]
    assert got[12][4] == 17 and got[12][3] == "Views"
    assert got[13][4] is None
    report = ingest.report(drops).first()
    assert (report.files_loaded, report.files_rejected, report.rows) == (3, 1, 14)
    rejected = ingest.rejected_files(drops).collect()
    assert [(r.path, r.reason) for r in rejected] == [("in/c.csv", "missing category or text column")]


def test_write_once_and_replace(spark, drops):
    dest = tempfile.mkdtemp(prefix="tidings-test-") + "/articles"
    # What a load that stopped half-way leaves behind is not a table.
    drops.write.parquet(f"{dest}/version-unfinished")
    columns = ["row_id", "category", "text", "title", "views"]
    assert ingest.load_corpus(spark, drops, dest, dest + "_rejected") == (14, columns)
    assert ingest.load_corpus(spark, drops.limit(0), dest) is None
    assert read_current(spark, dest).count() == 14
    assert [r.path for r in read_current(spark, dest + "_rejected").collect()] == ["in/c.csv"]
    table = tempfile.mkdtemp(prefix="tidings-test-") + "/versions"
    publish(spark, ingest.corpus_rows(drops), table)
    publish(spark, ingest.corpus_rows(drops.filter(F.col("path") == "in/d.csv")), table)
    assert read_current(spark, table).count() == 2


def deliveries(spark, bodies):
    rows = [(i, f"in/{i:02}.csv", T0, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, DROP_SCHEMA)


# Made-up files with quotes in odd places.
QUOTED = [
    'tech,the 5" phone\n',
    'tech,5" and 6"\nsport,"a ""b"" c"\n',
    'tech,"quoted" and more\r\nsport,""\r\n',
    'tech,"say ""hi"", then\nleave"" it"\n',
    'te"ch,\n,"x"',
    '"te,ch","""",\n',
    'tech\n',
]


def test_quotes_are_read_as_python_reads_them(spark):
    header = "category,text,views\n"
    drops = deliveries(spark, [header + body for body in QUOTED])
    got = {(r.drop_id, r.record_no): (r.category, r.text) for r in ingest.typed_records(ingest.parsed_drops(drops)).collect()}
    want = {}
    for i, body in enumerate(QUOTED):
        for n, record in enumerate(python_records(header + body)[1], start=1):
            want[i, n] = tuple(as_value(v) for v in (record + [None])[:2])
    assert got == want


def test_only_the_header_rejects_a_delivery(spark):
    drops = deliveries(
        spark, ['category,text\na,"b\nc,d\n', "category,text\na,b,c\n", "\r\n\ncategory,text\na,b\n", "", "text\nx\n"]
    )
    got = {r.drop_id: r.reason for r in ingest.rejected_files(drops).collect()}
    assert got == {3: ingest.MISSING_COLUMNS, 4: ingest.MISSING_COLUMNS}
    rows = ingest.corpus_rows(drops).orderBy("row_id").collect()
    assert [(r.category, r.text) for r in rows] == [("a", "b\nc,d"), ("a", "b"), ("a", "b")]


def test_loading_time_grows_with_the_file(spark):
    def seconds(n):
        body = "category,text\n" + "".join(f'tech,"report {i}, part ""{i % 9}"""\n' for i in range(n))
        drops = deliveries(spark, [body])
        start = time.perf_counter()
        assert ingest.typed_records(ingest.loadable_drops(drops)).agg(F.sum(F.length("text"))).first()[0] > 10 * n
        return time.perf_counter() - start

    seconds(100)
    assert seconds(100_000) < 6 * seconds(25_000) + 2


def test_validation_reports_every_delivery(spark, drops):
    root = tempfile.mkdtemp(prefix="tidings-test-")
    drops.write.parquet(f"{root}/csv_drops.parquet")
    got = {r.drop_id: (r.header, r.valid, r.reason, r.repeat, r.records) for r in ingest.validate_drops(spark, root).collect()}
    assert got == {
        1: (["text", "category", "title"], True, None, False, 6),
        2: (["category", "text"], True, None, False, 6),
        3: (["category", "text"], True, None, True, 6),
        4: (["Category", "text"], False, ingest.MISSING_COLUMNS, False, None),
        5: (["category", "text", "views"], True, None, False, 2),
    }


def test_rows_are_numbered_over_many_files(spark):
    drops = deliveries(spark, ["category,text\n" + f"c,{i}\n" * (i % 4) for i in range(60)])
    got = [(r.row_id, r.text) for r in ingest.corpus_rows(drops).orderBy("row_id").collect()]
    texts = [str(i) for i in range(60) for _ in range(i % 4)]
    assert got == list(enumerate(texts, start=1))


def python_load(files):
    """What Python's parser makes of files given in order: article rows, and reasons by path."""
    rows, bad = [], {}
    for path, body in sorted(files.items(), key=lambda f: f[0].encode()):
        end = "\udcff"
        # A carriage return inside a line is an ordinary character, and a mark shows an open quote.
        lines = [line[:-1].replace("\r", "\udc0d") + line[-1:] + "\n" for line in body.removesuffix("\n").split("\n")]
        records = [[f.replace("\udc0d", "\r") for f in r] for r in csv.reader([*lines, end]) if r]
        unclosed = records[-1] != [end]
        header, data = (records[0], records[1:-1]) if len(records) > 1 else ([], [])
        if not {"category", "text"} <= set(header):
            bad[path] = "missing category or text column"
        elif unclosed:
            bad[path] = "unclosed quote"
        elif max(map(len, data), default=0) > len(header):
            bad[path] = "record longer than the header"
        else:
            rows += [[as_value(dict(zip(header, r, strict=False)).get(c)) for c in ("category", "text")] for r in data]
    return [(i, *r) for i, r in enumerate(rows, start=1)], bad


def folder_load(spark, files, split_bytes):
    folder = Path(tempfile.mkdtemp(prefix="tidings-test-"))
    for path, body in files.items():
        (folder / path).parent.mkdir(exist_ok=True)
        (folder / path).write_bytes(body.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        articles, rejected = ingest.folder_tables(spark, str(folder))
        rows = [(r.row_id, r.category, r.text) for r in articles.orderBy("row_id").collect()]
        return rows, {r.path: r.reason for r in rejected.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("split_bytes", [24, 1 << 27])
def test_folder_of_files_loads_as_python_reads_it(spark, split_bytes):
    header = "category,text,views\n"
    bodies = [header + body for body in QUOTED]
    bodies += ["\n", "text\nx\n", 'text,category\nx,"y\n', "text,category\na\rb,c,d", "text,category\na\rb,NA\n", "text,category"]
    files = {f"in/{'+ é%20'[i % 6]}{i:02}.csv": body for i, body in enumerate(bodies)}
    want = python_load(files)
    assert len(want[1]) == 4
    assert folder_load(spark, files, split_bytes) == want


def test_one_large_file_is_cut_right_wherever_it_is_split(spark):
    rng = random.Random(6)
    parts = ['"a"', '""', '"', ",", "\n", "\r\n", "x", "long words ", '"",\n"', "\n\n"]

    def text():
        return "".join(rng.choices(parts, k=rng.randint(0, 12)))

    rows = [[text(), text()] for _ in range(400)] + [["tech", text() * 60]]
    body = write_csv(rows, ["category", "text"])
    bare = "category,text\n" + "".join(f'a{rng.choice(parts[:3])},"b{chr(10) * rng.randint(0, 9)}"\n' for _ in range(200))
    files = {"in/a.csv": body, "in/b.csv": bare.replace('a",', "a,").replace('a"a",', "a,")}
    assert folder_load(spark, files, 200) == python_load(files)
