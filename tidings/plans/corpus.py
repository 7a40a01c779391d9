"""Jobs over the stored article table: titles, latest articles, category and keyword search,
paging and totals, duplicates, front pages and the category report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import title_of
from tidings.operators.matching import LISTED, CorpusIndex, keyword_filter
from tidings.operators.ranking import newest, top_per_key
from tidings.sources.tables import article_index
from tidings.sources.tables import articles as read_articles


def category_filter(articles: DataFrame, category: str | None) -> DataFrame:
    """Articles whose category equals `category` exactly; null or empty keeps every article.
    The equality reaches the Parquet scan as a pushed filter."""
    if category is None or category == "":
        return articles
    return articles.filter(F.col("category") == F.lit(category))


def with_titles(articles: DataFrame) -> DataFrame:
    """Replace any stored title by the derived one."""
    return articles.withColumn("title", title_of("text"))


def search(
    articles: DataFrame,
    keyword: str | None = None,
    category: str | None = None,
    limit: int = 10,
    offset: int = 0,
) -> DataFrame:
    """rank, row_id of the newest-first matches, ranks offset+1 .. offset+limit."""
    if limit < 1 or offset < 0:
        raise ValueError("limit must be at least 1 and offset at least 0")
    hits = keyword_filter(category_filter(articles, category), keyword)
    return newest(hits.select("row_id"), limit, offset).select("rank", "row_id")


def totals(
    articles: DataFrame, keyword: str | None = None, category: str | None = None, limit: int = 20
) -> DataFrame:
    """One row: total matches and ceil(total / limit) pages."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    hits = keyword_filter(category_filter(articles, category), keyword)
    total = F.count("*").cast("bigint")
    return hits.agg(total.alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("total_pages")
    )


# -- jobs -----------------------------------------------------------------------------------


def derive_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every article's derived title: text before the first full stop, Unicode-trimmed."""
    return read_articles(spark, root).select("row_id", title_of("text").alias("title"))


def latest_articles(spark: SparkSession, root: str, n: int = 10, offset: int = 0) -> DataFrame:
    """The n most recently ingested articles after skipping `offset`, newest first."""
    return newest(read_articles(spark, root).select("row_id"), n, offset).select("rank", "row_id")


def category_articles(spark: SparkSession, root: str, c: str | None = "sport") -> DataFrame:
    """Articles of one category compared exactly as stored."""
    return category_filter(read_articles(spark, root), c).select("row_id", "category")


def keyword_search(spark: SparkSession, root: str, k: str | None = "tion") -> DataFrame:
    """Every article matching one keyword."""
    return keyword_filter(read_articles(spark, root), k).select("row_id")


def category_keyword_search(
    spark: SparkSession, root: str, c: str | None = "tech", k: str | None = "tion"
) -> DataFrame:
    """Articles of an optional category that also match an optional keyword."""
    return keyword_filter(category_filter(read_articles(spark, root), c), k).select("row_id")


def keyword_top10(spark: SparkSession, root: str, k: str | None = "tion") -> DataFrame:
    """The ten newest articles matching a keyword, as the question route returns them."""
    return search(read_articles(spark, root), keyword=k, limit=10)


def keyword_page(
    spark: SparkSession, root: str, k: str | None = "tion", limit: int = 10, offset: int = 20
) -> DataFrame:
    """A limit-and-offset slice of the newest-first matches of a keyword."""
    return search(read_articles(spark, root), keyword=k, limit=limit, offset=offset)


def page_totals(
    spark: SparkSession, root: str, c: str | None = "sport", k: str | None = "tion", limit: int = 20
) -> DataFrame:
    """Match count and page count of a category and keyword filter."""
    return totals(read_articles(spark, root), keyword=k, category=c, limit=limit)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts stored in two or more articles, compared exactly, with their row ids.

    Only 64-bit hashes of the texts are counted first. Each text whose hash is seen twice or
    more is compared with its hash group's representative (the lowest row id) through a join
    on the hash, where adaptive execution can split a hot group; equal texts are then grouped
    by hash alone, so even a text copied into a third of the corpus never sends its copies'
    texts to one task. Texts that only share a hash are grouped by the text itself."""
    arts = read_articles(spark, root).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    hashed = arts.select("row_id", "text", F.xxhash64("text").alias("h"))
    groups = hashed.groupBy("h").agg(
        F.count("*").alias("n"), F.min("row_id").alias("rep_id")
    ).filter(F.col("n") >= 2)
    candidates = hashed.join(groups.select("h", "rep_id"), "h")
    reps = candidates.filter(F.col("row_id") == F.col("rep_id")).select(
        "h", F.col("text").alias("rep_text")
    )
    checked = candidates.join(reps, "h").withColumn("same", F.col("text") == F.col("rep_text"))
    stats = [
        F.count("*").cast("bigint").alias("copies"),
        F.min("row_id").alias("first_row_id"),
        F.sort_array(F.collect_list("row_id")).alias("row_ids"),
    ]
    equal = checked.filter("same").groupBy("h").agg(*stats)
    colliding = checked.filter(~F.col("same")).groupBy("h", "text").agg(*stats)
    cols = ["first_row_id", "copies", "row_ids"]
    return (
        equal.filter(F.col("copies") >= 2).select(*cols)
        .unionByName(colliding.filter(F.col("copies") >= 2).select(*cols))
    )


def category_front_page(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k newest articles of every category value as stored (null and '' are groups)."""
    arts = read_articles(spark, root).select("category", "row_id")
    return top_per_key(arts, ["category"], k).select("category", "rank", "row_id")


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    """Articles per category value as stored, with how many have text and the newest id."""
    arts = read_articles(spark, root)
    has_text = F.col("text").isNotNull() & (F.col("text") != "")
    return arts.groupBy("category").agg(
        F.count("*").cast("bigint").alias("articles"),
        F.count(F.when(has_text, 1)).cast("bigint").alias("with_text"),
        F.max("row_id").alias("newest_row_id"),
    )


def corpus_index(spark: SparkSession, root: str) -> DataFrame:
    """The words of the stored index. Builds the index if this is the first search since the
    load."""
    return index_words(article_index(spark, root))


def index_words(index: CorpusIndex) -> DataFrame:
    """The words of an index, as runs of the letters a-z: how many articles hold each and the ten
    newest of them."""
    letters = F.explode(F.array_distinct(F.regexp_extract_all("run", F.lit("[a-z]+"), 0)))
    lists = index.postings.select(letters.alias("run"), "block", "ids")
    # An article can hold the same letters in several runs, as in 'cafe' and 'cafe24'.
    ids = F.array_distinct(F.flatten(F.collect_list("ids")))
    held = lists.groupBy("run", "block").agg(F.sort_array(ids, asc=False).alias("ids"))
    latest = F.flatten(F.collect_list(F.slice("ids", 1, LISTED)))
    return held.groupBy("run").agg(
        F.sum(F.size("ids")).alias("articles"),
        F.slice(F.sort_array(latest, asc=False), 1, LISTED).alias("newest"),
    )
