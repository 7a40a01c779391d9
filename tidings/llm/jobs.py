"""Corpus jobs over stored tables.

The first half runs one operator on a whole table and reports, per row, what it did in a form
that is small and easy to compare (counts and digests). The second half uses the same operators
as stages that take documents and return those that go on."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    clustering,
    contamination,
    extraction,
    licenses,
    line_copies,
    mixing,
    near_duplicates,
    passages,
    search,
    token_files,
    toxicity,
    whitening,
)
from tidings.session import fresh_dir

#: The order of the toxicity chain: how a text is written says something about what it says.
CATEGORIES = ("low_quality", "toxic")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _scored(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    labels = _table(spark, root, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.score(docs, toxicity.train(docs, labels, CATEGORIES), CATEGORIES)


def _toxic() -> Column:
    """A trained model rejects the document; without one, none is toxic."""
    return F.coalesce(F.col("p_toxic") >= 0.5, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's category probabilities, from models trained on the stored labels, and
    whether it is rejected as toxic."""
    scored = _scored(spark, _table(spark, root, "documents").select("doc_id", "text"), root)
    return scored.drop("text").withColumn("toxic", _toxic())


def _contaminated() -> Column:
    """A twentieth of the words or more lie in test passages."""
    n_hit = contamination.hit_words()
    return (n_hit > 0) & (20 * n_hit >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats test-set passages, and of which items."""
    found = contamination.find_passages(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        contamination.hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat 35-word passages of the corpus, and a digest of
    the words that stay."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = _table(spark, root, "pages")
    found = extraction.extract_text(pages, extraction.train_labeller(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token ids and reads the files back: where each document starts,
    its number of ids and their checksum."""
    return as_token_files(spark, _table(spark, root, "documents"), root)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without lines that repeat an earlier one, exactly or with one edit."""
    return line_copies.drop_repeated_lines(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with sources repeated or thinned towards more even weights, in random order."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document names, where it states one, and how sure that is."""
    found = licenses.find_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["start"])
    stated = F.transform("phrases", lambda p: p["label"])
    named = F.transform("licenses", lambda x: x["label"])
    sure = F.transform(F.concat("phrases", "licenses"), lambda x: x["sure"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(stated)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(stated, named)), ",").alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster after five rounds, its distance and how tight the clusters are."""
    found = clustering.with_inertia(*clustering.cluster(_table(spark, root, "embeddings")))
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the leading principal components, a row per component, and how well the
    whitening fits."""
    vectors = _table(spark, root, "embeddings")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return found.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _scored(spark, docs, root).filter(~_toxic()).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of every group; copies share four fifths or more."""
    return near_duplicates.near_duplicates(docs, percent=80).filter("kept").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    found = contamination.find_passages(docs, _table(spark, root, "benchmark"))
    return found.filter(~_contaminated()).select(*docs.columns)


def with_mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repetitions are told apart by `copy`, which also gives each its own place in the order."""
    return mixing.mix_sources(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, root: str, order: Column | None = None) -> DataFrame:
    """Token files in a new folder of the shared one, by document id or in another order, and per
    document what they hold. The tokenizer lies in the folder TOKENIZER_DIR."""
    path = fresh_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, order=order)
    return token_files.read_token_files(spark, path)


def as_shuffled_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of mixed documents in their random order, so that training can read them as
    they are."""
    return as_token_files(spark, docs, root, mixing.shuffled())
