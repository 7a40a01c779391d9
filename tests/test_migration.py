"""The corpus as one CSV file and back."""

import csv
from pathlib import Path

from tidings.plans.ingest import load_folder
from tidings.plans.migrate import migrate_corpus, write_one_csv
from tidings.sources.tables import SCHEMAS
from tidings.sources.versioned import read_current

TEXTS = ['a "quoted", text\r\nnext', "ends in\r", "\r", "\\", '"', ' "x" ', "\n\n", ",", "x" * 300_000 + "\n" + 'y"' * 100_000, "é濠", "NA", "", None, "a. b"]
KEPT = [None if t in ("NA", "") else t for t in TEXTS]


def stored_articles(spark, root):
    rows = [(10 * i, t, t, "old", None if i % 2 else i) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows[::-1], SCHEMAS["articles"]).repartition(4).write.parquet(f"{root}/articles.parquet")


def test_every_text_survives_and_a_second_move_changes_nothing(spark, tmp_path):
    stored_articles(spark, tmp_path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        once = migrate_corpus(spark, str(tmp_path)).orderBy("row_id").collect()
        spark.createDataFrame(once, SCHEMAS["articles"]).write.parquet(str(tmp_path / "again/articles.parquet"))
        twice = migrate_corpus(spark, str(tmp_path / "again")).orderBy("row_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.row_id, r.category, r.text, r.views) for r in once] == [
        (i + 1, t, t, None if i % 2 else i) for i, t in enumerate(KEPT)
    ]
    assert once[-1].title == "a" and once == twice


def test_one_file_that_other_readers_understand(spark, tmp_path):
    stored_articles(spark, tmp_path)
    write_one_csv(spark.read.parquet(str(tmp_path / "articles.parquet")), str(tmp_path / "csv"))
    (file,) = [p for p in Path(tmp_path / "csv").iterdir() if p.name[0] not in "._"]
    csv.field_size_limit(1 << 30)
    with file.open(newline="", encoding="utf-8") as f:
        header, *rows = csv.reader(f)
    assert header == ["category", "text", "title", "views"]
    assert [r[1] for r in rows] == [t or "" for t in TEXTS]


def test_an_empty_corpus_gives_an_empty_table(spark, tmp_path):
    write_one_csv(spark.createDataFrame([], SCHEMAS["articles"]), str(tmp_path / "csv"))
    load_folder(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert read_current(spark, str(tmp_path / "out")).count() == 0
