"""Keyword matching under the service's rules, for one keyword or for many at once.

Rule: a keyword matches a text when it matches a contiguous part of it after folding only
A-Z to a-z on both sides; % matches any run and _ any one character (line feeds included);
every other character, backslash included, is literal; null text never matches. A null or
empty keyword selects every article, null text included.

One keyword is a filter just above the Parquet scan. Many keywords would be a nested loop of
keywords x corpus bytes, so they go through a vocabulary index instead:

* The folded text of every article is cut into maximal runs of Unicode letters and digits. The
  articles holding a run are stored as lists of ids (`postings`), one for each block of neighbouring
  ids, so matches are joined and counted list by list and not one by one.
* A keyword made only of letters and digits occurs in a text exactly when it is a substring
  of one of the text's runs. The runs containing it are found by an equi-join between the
  keyword and the substrings of each distinct run, of the keyword lengths asked only.
* Any other keyword has literal pieces (letter-digit runs between wildcards and other
  characters). Each piece occurs inside a run of every matching text, so the keyword's longest
  piece selects candidate articles through the same index, and a search of the folded text
  confirms them.
* Phrases such as 'mobile phones' have a seam: the last three letters of a piece, what stands
  between, and the first three of the next. Few texts hold a given seam, and each text's own seams
  find its phrases while it is scanned, so no candidate is moved. Two neighbouring runs tell whether
  the phrase stands there; the text itself is read again only for longer phrases.
* Keywords without any letter or digit (such as '%' or '--') are few; they are broadcast only
  when their count is below a bound and checked with LIKE against every text, else they are
  processed in broadcast chunks of that bound.

For top-k lists the stored index holds the newest articles per run: an article among a keyword's k newest is among the k newest of every run that holds
the keyword, so the answer stays exact while the join carries at most k articles per run."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import LOWER_ASCII, UPPER_ASCII, WORD_RUN, contains_pattern, fold_ascii, keyword_match
from tidings.operators.keep import keep
from tidings.operators.ranking import newest, top_per_key
from tidings.session import fresh_dir, shared_dir
from tidings.sources.versioned import current_version, make_current

# Kinds of pattern: empty (every article), letters and digits only, other anchored, letter-less.
KINDS = ("all", "exact", "verify", "scan")

# Newest articles listed per run in a stored index.
LISTED = 10

# A block holds the articles whose ids agree but for this many low bits. Larger ids are in later blocks.
BLOCK_BITS = 14

POSTINGS = "run STRING, block BIGINT, ids ARRAY<BIGINT>"

# Most candidate patterns checked against one article text in one row.
VERIFY_BUCKET = 1_000

# A letter or digit. Most are a-z: naming these first spares a look at the Unicode tables.
LETTER = r"[a-z0-9\p{L}\p{N}]"
BETWEEN = r"[^a-z0-9\p{L}\p{N}]"

# Where two pieces of a keyword meet: three letters or digits, what separates them (no wildcard), three
# letters or digits; and the same with both pieces in full.
PHRASE_SEAM = r"[\p{L}\p{N}]{3}[^\p{L}\p{N}%_]+[\p{L}\p{N}]{3}"
PHRASE_PAIR = r"[\p{L}\p{N}]{3,}[^\p{L}\p{N}%_]+[\p{L}\p{N}]{3,}"

# Two neighbouring runs of a text with what separates them, and the seam in such a pair. Pairs overlap.
TEXT_PAIRS = f"(?<!{LETTER})(?=({LETTER}++{BETWEEN}++{LETTER}++))"
TEXT_SEAM = f"{LETTER}{{3}}{BETWEEN}+{LETTER}{{3}}"

# Largest number of phrases that are broadcast at once, about.
PHRASE_LIMIT = 200_000

# Share of the articles that is searched first for a keyword's newest matches.
NEWEST_SHARE = 0.05

# Folds A-Z only, as `fold_ascii` does.
FOLDED = str.maketrans(UPPER_ASCII, LOWER_ASCII)

# Largest number of distinct letter-less keywords broadcast in one nested-loop join.
BROADCAST_PATTERN_LIMIT = 10_000


def keyword_filter(articles: DataFrame, keyword: str | None, text_col: str = "text") -> DataFrame:
    """Articles matching one keyword; a null or empty keyword keeps every article."""
    if keyword is None or keyword == "":
        return articles
    return articles.filter(keyword_match(text_col, keyword))


def _pattern_shape(folded: Column) -> tuple[Column, Column, Column]:
    """(anchor, exact, unanchored) of a folded keyword."""
    pieces = F.regexp_extract_all(folded, F.lit(WORD_RUN), 0)
    by_length = F.array_sort(
        F.transform(pieces, lambda p: F.struct((-F.length(p)).alias("neg_len"), p.alias("piece")))
    )
    anchor = F.try_element_at(by_length, F.lit(1))["piece"]
    exact = folded.rlike("^" + WORD_RUN + r"\z")
    unanchored = F.size(pieces) == 0
    return anchor, exact, unanchored


class CorpusIndex:
    """Vocabulary index over an article table with a unique ordering id and a text column."""

    def __init__(self, articles: DataFrame, id_col: str = "row_id", text_col: str = "text"):
        self.articles = articles
        self.id_col = id_col
        texts = articles.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
        parallelism = articles.sparkSession.sparkContext.defaultParallelism
        if 2 * texts.rdd.getNumPartitions() < parallelism:
            # A corpus held in few large row groups would tokenise in few tasks; spread it
            # first. Others skip this shuffle, which moves all texts each time they are read.
            texts = texts.repartition(parallelism)
        self.docs = texts.select("row_id", fold_ascii("text").alias("folded"))
        self.added: list[str] = []

    @cached_property
    def folder(self) -> str:
        """Where the index is stored; written on first use unless it was loaded."""
        path = fresh_dir(self.articles.sparkSession, "article_index")
        self.save(path)
        return path

    @property
    def folders(self) -> list[str]:
        """The parts of the index; `added` ones hold articles that came later."""
        return [self.folder, *self.added]

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.articles.sparkSession.read.schema(schema).parquet(*[f"{f}/{table}" for f in self.folders])

    @property
    def postings(self) -> DataFrame:
        """(run, block, ids): the articles holding each run. A run can have several lists in a block;
        no article is in two of them."""
        return self._read("article_runs", POSTINGS)

    @property
    def doc_runs(self) -> DataFrame:
        """(row_id, run): the distinct letter-digit runs of each article's folded text."""
        return self.postings.select(F.explode("ids").alias("row_id"), "run")

    @property
    def _newest(self) -> DataFrame:
        listed = self._read("newest", "run STRING, row_id BIGINT, rank BIGINT")
        # An article among the newest of all parts is among the newest of its own.
        return top_per_key(listed, ["run"], LISTED) if self.added else listed

    @property
    def vocabulary(self) -> DataFrame:
        """The distinct runs of the corpus."""
        return self._newest.filter("rank = 1").select("run")

    def newest_per_run(self, k: int) -> DataFrame:
        """(run, row_id) for the k newest articles holding each run."""
        listed = self._newest if k <= LISTED else top_per_key(self.doc_runs, ["run"], k)
        return listed.filter(F.col("rank") <= k).select("run", "row_id")

    def runs_containing(self, anchors: DataFrame, lengths: list[int]) -> DataFrame:
        """(anchor, run) for every distinct run that contains an anchor as a substring.

        Each distinct run is cut into its substrings of the anchor lengths present, so the
        work is the vocabulary size times the number of distinct anchor lengths."""
        if not lengths:
            return anchors.select("anchor", F.lit(None).cast("string").alias("run")).limit(0)
        vocab = self.vocabulary
        m = F.explode(F.array(*[F.lit(x) for x in lengths])).alias("m")
        subs = (
            vocab.select("run", m)
            .filter(F.length("run") >= F.col("m"))
            .select(
                "run",
                F.explode(
                    F.transform(
                        F.sequence(F.lit(1), F.length("run") - F.col("m") + 1),
                        lambda i: F.substring("run", i, F.col("m")),
                    )
                ).alias("anchor"),
            )
        )
        return subs.join(anchors, "anchor").select("anchor", "run").distinct()

    def save(self, path: str) -> None:
        """Write the index (the runs of each article and the newest articles per run) under
        `path`, a new folder. The texts are cut once; every later search reads the stored runs."""
        spark = self.articles.sparkSession
        runs = F.array_distinct(F.regexp_extract_all("folded", F.lit(WORD_RUN), 0)).alias("runs")
        # Neighbouring ids go to the same task, so that its lists are long.
        blocks = -(-self.articles.count() >> BLOCK_BITS)
        near = self.docs.repartitionByRange(max(blocks, spark.sparkContext.defaultParallelism), "row_id")
        near.select("row_id", runs).mapInArrow(_lists_per_run, POSTINGS).write.parquet(f"{path}/article_runs")
        lists = spark.read.schema(POSTINGS).parquet(f"{path}/article_runs")
        latest = F.slice(F.sort_array("ids", asc=False), 1, LISTED)
        top_per_key(lists.select("run", F.explode(latest).alias("row_id")), ["run"], LISTED).write.parquet(f"{path}/newest")

    @classmethod
    def load(cls, articles: DataFrame, path: str, *added: str) -> CorpusIndex:
        """An index over `articles` read from folders written by `save` for parts of them; no
        article is in two parts."""
        index = cls(articles)
        index.folder, index.added = path, list(added)
        return index

    @classmethod
    def merge(cls, articles: DataFrame, folders: list[str], path: str) -> None:
        """Write several parts of an index as one, without reading any text."""
        parts = cls.load(articles, *folders)
        parts.postings.write.parquet(f"{path}/article_runs")
        parts._newest.write.parquet(f"{path}/newest")

    # -- pattern preparation -------------------------------------------------------------

    def _prepare(self, patterns: DataFrame) -> tuple[DataFrame, list[int], dict[str, int]]:
        """Distinct pattern shapes (kept for reuse), the anchor lengths present and the
        number of patterns of each kind, gathered in one small job."""
        shapes = keep(self._shapes(patterns))
        info = shapes.agg(
            F.collect_set(
                F.when(F.col("kind").isin("exact", "verify"), F.length("anchor"))
            ).alias("lengths"),
            *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in KINDS],
            F.count("seam").alias("phrase"),
        ).first()
        counts = {k: int(info[k]) for k in (*KINDS, "phrase")}
        return shapes, sorted(x for x in info["lengths"] if x), counts

    def _shapes(self, patterns: DataFrame) -> DataFrame:
        """Distinct patterns with their folded form, anchor, kind and, for phrases, seam."""
        # A % at either end changes nothing, but a keyword of nothing else still needs a text.
        folded = F.coalesce(F.nullif(F.btrim(fold_ascii("pattern"), F.lit("%")), F.lit("")), fold_ascii("pattern"))
        anchor, exact, unanchored = _pattern_shape(folded)
        return (
            patterns.select(F.coalesce(F.col("pattern"), F.lit("")).alias("pattern"))
            .distinct()
            .select(
                "pattern",
                folded.alias("folded_pattern"),
                anchor.alias("anchor"),
                F.when(F.col("pattern") == "", "all")
                .when(exact, "exact")
                .when(unanchored, "scan")
                .otherwise("verify")
                .alias("kind"),
                F.nullif(F.regexp_extract(folded, PHRASE_SEAM, 0), F.lit("")).alias("seam"),
            )
        )

    def _by_block(self, pattern_runs: DataFrame, lists: DataFrame) -> DataFrame:
        """(pattern, block, ids) for the articles that hold any of a pattern's runs, newest first."""
        ids = F.array_distinct(F.flatten(F.collect_list("ids")))
        pattern_runs = keep(pattern_runs.select("pattern", "run"))
        # Once counted, its size is known: if it is small it is broadcast, and the lists aren't shuffled.
        pattern_runs.count()
        found = pattern_runs.join(lists, "run").groupBy("pattern", "block")
        return found.agg(F.sort_array(ids, asc=False).alias("ids"))

    def _candidates(self, patterns: DataFrame, anchor_runs: DataFrame, lists: DataFrame) -> DataFrame:
        """(pattern, row_id) for the articles that hold a run with a pattern's anchor."""
        held = self._by_block(patterns.join(anchor_runs, "anchor"), lists)
        return held.select("pattern", F.explode("ids").alias("row_id"))

    def _verify(self, candidates: DataFrame, count: int) -> DataFrame:
        """Keep (pattern, row_id) candidate pairs whose folded text matches.

        Candidates are grouped per article into hash buckets of at most
        VERIFY_BUCKET patterns, so each text travels once per bucket rather than once per
        candidate pattern."""
        buckets = max(1, -(-count // VERIFY_BUCKET))
        bucket = F.pmod(F.xxhash64("pattern"), F.lit(buckets)).alias("bucket")
        per_doc = candidates.groupBy("row_id", bucket).agg(F.collect_list("pattern").alias("patterns"))
        texts = per_doc.join(self.docs, "row_id").select("row_id", "folded", "patterns")
        return texts.mapInArrow(_found_in_texts, "pattern STRING, row_id BIGINT")

    def _phrases(self, phrases: DataFrame, count: int) -> DataFrame:
        """(pattern, row_id) for patterns with a seam, found in one scan of the texts for every
        PHRASE_LIMIT of them. A phrase that stands in several pairs of a text is found as often."""
        pairs = F.array_distinct(F.regexp_extract_all("folded", F.lit(TEXT_PAIRS), 1))
        # Only the pairs go on from here: a row for each of them with the whole text would be far larger.
        seams = F.transform(pairs, lambda p: F.struct(p.alias("pair"), F.regexp_extract(p, TEXT_SEAM, 0).alias("seam")))
        # Spark would cut the texts a second time for `explode`, to leave out those without a pair.
        texts = self.docs.select("row_id", F.explode_outer(seams).alias("at")).select("row_id", "at.pair", "at.seam")
        phrases = phrases.withColumn("core", F.regexp_extract("folded_pattern", PHRASE_PAIR, 0))
        phrases = phrases.withColumn("whole", F.col("core") == F.col("folded_pattern"))
        chunks = -(-count // PHRASE_LIMIT)
        parts = []
        for c in range(chunks):
            side = phrases.filter(F.pmod(F.xxhash64("pattern"), F.lit(chunks)) == c)
            found = texts.join(F.broadcast(side.select("seam", "core", "pattern", "whole")), "seam")
            parts.append(found.filter(F.contains("pair", "core")).select("pattern", "row_id", "whole"))
        found = _union(parts)
        longer = phrases.filter(~F.col("whole")).count()
        if not longer:
            return found.select("pattern", "row_id")
        found = keep(found)
        rest = found.filter(~F.col("whole")).select("pattern", "row_id").distinct()
        return found.filter("whole").select("pattern", "row_id").unionByName(self._verify(rest, longer))

    def _newest_verified(self, patterns: DataFrame, anchor_runs: DataFrame, count: int, k: int) -> list[DataFrame]:
        """Tables of (pattern, row_id) that together hold the k newest matches of each pattern.

        The newest articles are searched first; only patterns with fewer than k matches there are
        searched for in the others."""

        def found(patterns: DataFrame, lists: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
            lists = lists.withColumn("ids", F.filter("ids", wanted))
            # Spark reads only the texts of the same range of ids.
            return self._verify(self._candidates(patterns, anchor_runs, lists).filter(wanted(F.col("row_id"))), count)

        bound = self.articles.agg(F.percentile_approx(self.id_col, 1 - NEWEST_SHARE, 1000)).first()[0]
        if bound is None:
            return [self._empty()]
        block = bound >> BLOCK_BITS
        recent = keep(found(patterns, self.postings.filter(F.col("block") >= block), lambda i: i > bound))
        full = recent.groupBy("pattern").count().filter(F.col("count") >= k)
        others = patterns.join(full, "pattern", "left_anti")
        return [recent, found(others, self.postings.filter(F.col("block") <= block), lambda i: i <= bound)]

    def _scan(self, scan_patterns: DataFrame, count: int) -> DataFrame:
        """Letter-less patterns checked against every text, broadcast in bounded chunks."""
        chunks = (count + BROADCAST_PATTERN_LIMIT - 1) // BROADCAST_PATTERN_LIMIT
        # Numbered in one task (the table holds `count` short patterns), so every chunk holds
        # at most BROADCAST_PATTERN_LIMIT of them.
        position = F.row_number().over(Window.orderBy("pattern")) - 1
        numbered = scan_patterns.withColumn(
            "chunk", F.floor(position / F.lit(BROADCAST_PATTERN_LIMIT)).cast("int")
        )
        parts = []
        for c in range(chunks):
            side = numbered.filter(F.col("chunk") == c).select("pattern", "folded_pattern")
            parts.append(
                self.docs.join(
                    F.broadcast(side),
                    F.like(F.col("folded"), contains_pattern("folded_pattern")),
                ).select("pattern", "row_id")
            )
        return _union(parts)

    # -- public operators ----------------------------------------------------------------

    def _empty(self) -> DataFrame:
        return self.docs.select(F.lit("").alias("pattern"), "row_id").limit(0)

    def matches(self, patterns: DataFrame) -> DataFrame:
        """(pattern, row_id) for every article matching each distinct pattern.

        `patterns` has a string column `pattern`; null is treated as ''."""
        return self.matches_by_block(patterns).select("pattern", F.explode("ids").alias("row_id"))

    def matches_by_block(self, patterns: DataFrame) -> DataFrame:
        """(pattern, block, ids): the same matches as lists, one for each pattern and block of articles,
        newest first. All ids of a block are larger than those of the blocks before it."""
        shapes, lengths, counts = self._prepare(patterns)
        lists, pairs = [], []
        if counts["phrase"]:
            pairs.append(self._phrases(shapes.filter("seam IS NOT NULL"), counts["phrase"]))
        others = counts["verify"] - counts["phrase"]
        if counts["exact"] or others:
            anchored = shapes.filter(F.col("kind").isin("exact", "verify") & F.col("seam").isNull())
            anchor_runs = self.runs_containing(anchored.select("anchor").distinct(), lengths)
            if counts["exact"]:
                exact = anchored.filter(F.col("kind") == "exact").join(anchor_runs, "anchor")
                lists.append(self._by_block(exact, self.postings))
            if others:
                verify = anchored.filter(F.col("kind") == "verify")
                pairs.append(self._verify(self._candidates(verify, anchor_runs, self.postings), others))
        if counts["scan"]:
            pairs.append(self._scan(shapes.filter(F.col("kind") == "scan"), counts["scan"]))
        if counts["all"]:
            pairs.append(self._all_pairs(shapes))
        if pairs or not lists:
            lists.append(in_blocks(_union(pairs or [self._empty()]), "pattern"))
        return _union(lists)

    def _all_pairs(self, shapes: DataFrame) -> DataFrame:
        """Every article for the empty pattern, through an equi-join on the empty key."""
        empty = shapes.filter(F.col("kind") == "all").select("pattern")
        ids = self.articles.select(F.col(self.id_col).alias("row_id"))
        return ids.select(F.lit("").alias("pattern"), "row_id").join(F.broadcast(empty), "pattern")

    def top_k(self, patterns: DataFrame, k: int = 10) -> DataFrame:
        """(pattern, rank, row_id): the k newest matching articles per distinct pattern."""
        shapes, lengths, counts = self._prepare(patterns)
        parts = []
        if counts["phrase"]:
            parts.append(self._phrases(shapes.filter("seam IS NOT NULL"), counts["phrase"]).distinct())
        others = counts["verify"] - counts["phrase"]
        if counts["exact"] or others:
            anchored = shapes.filter(F.col("kind").isin("exact", "verify") & F.col("seam").isNull())
            anchor_runs = self.runs_containing(anchored.select("anchor").distinct(), lengths)
            if counts["exact"]:
                exact_runs = shapes.filter(F.col("kind") == "exact").join(anchor_runs, "anchor")
                parts.append(
                    exact_runs.join(self.newest_per_run(k), "run")
                    .select("pattern", "row_id")
                    .distinct()
                )
            if others:
                verify = anchored.filter(F.col("kind") == "verify")
                parts.extend(self._newest_verified(verify, anchor_runs, others, k))
        if counts["scan"]:
            parts.append(self._scan(shapes.filter(F.col("kind") == "scan"), counts["scan"]))
        ranked = []
        if parts:
            ranked.append(top_per_key(_union(parts), ["pattern"], k).select("pattern", "rank", "row_id"))
        if counts["all"]:
            ids = self.articles.select(F.col(self.id_col).alias("row_id"))
            latest = newest(ids, k).select(F.lit("").alias("pattern"), "rank", "row_id")
            ranked.append(latest)
        if not ranked:
            return self._empty().select("pattern", F.lit(0).cast("bigint").alias("rank"), "row_id")
        return _union(ranked)

    def totals(self, patterns: DataFrame) -> DataFrame:
        """(pattern, total, newest_row_id) for every distinct pattern, zero totals included."""
        shapes = self._shapes(patterns).select("pattern")
        counts = self.matches_by_block(patterns).groupBy("pattern").agg(
            F.sum(F.size("ids")).alias("total"), F.max(F.col("ids")[0]).alias("newest_row_id")
        )
        return shapes.join(counts, "pattern", "left").select(
            "pattern",
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
            "newest_row_id",
        )


def in_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, block, ids) of rows with a row_id: one list for each key and block, newest first."""
    block = F.shiftright("row_id", BLOCK_BITS).alias("block")
    ids = F.sort_array(F.collect_set("row_id"), asc=False)
    return rows.groupBy(*keys, block).agg(ids.alias("ids"))


def _lists_per_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns articles with their runs (row_id, runs) into runs with their articles."""
    for batch in batches:
        runs = batch.column("runs")
        ids = batch.column("row_id").take(pc.list_parent_indices(runs))
        held = pa.table({"run": pc.list_flatten(runs), "block": pc.shift_right(ids, BLOCK_BITS), "ids": ids})
        lists = held.group_by(["run", "block"], use_threads=False).aggregate([("ids", "list")])
        yield from lists.select(["run", "block", "ids_list"]).rename_columns(["run", "block", "ids"]).to_batches()


@lru_cache(maxsize=100_000)
def _segments(keyword: str) -> list[str | re.Pattern]:
    """What stands between the % of a keyword, folded; one with _ as a regular expression."""
    parts = [p for p in keyword.translate(FOLDED).split("%") if p]
    return [re.compile(".".join(map(re.escape, p.split("_"))), re.DOTALL) if "_" in p else p for p in parts]


def _stands_in(folded: str, keyword: str) -> bool:
    """Whether a folded text holds a keyword. Taking the first place of each segment after the one before
    it leaves most room for the others, so nothing is tried twice."""
    at = 0
    for segment in _segments(keyword):
        if isinstance(segment, str):
            start = folded.find(segment, at)
            if start < 0:
                return False
            at = start + len(segment)
        else:
            match = segment.search(folded, at)
            if not match:
                return False
            at = match.end()
    return True


def _found_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns texts with keywords they may hold (row_id, folded, patterns) into (pattern, row_id)."""
    for batch in batches:
        keywords = batch.column("patterns")
        rows = zip(batch.column("folded"), keywords, strict=True)
        held = [_stands_in(text, k) for text, ks in ((t.as_py(), k.as_py()) for t, k in rows) for k in ks]
        ids = batch.column("row_id").take(pc.list_parent_indices(keywords))
        yield pa.record_batch({"pattern": pc.list_flatten(keywords), "row_id": ids}).filter(pa.array(held, pa.bool_()))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_version(spark, path: str) -> tuple:
    """(file, size, modification time) of every file under `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def table_index(spark: SparkSession, path: str, articles: DataFrame) -> CorpusIndex:
    """The stored index of an article table. It is built by the first job that needs it after a
    load and read by all later jobs, streams and sessions with the same shared folder; one that
    was not written in full is never read."""
    version = repr((path, _table_version(spark, path)))
    table = f"{shared_dir(spark)}/tidings/article_postings/{hashlib.sha256(version.encode()).hexdigest()}"
    if not current_version(spark, table):
        built = f"{table}/{uuid.uuid4().hex}"
        CorpusIndex(articles).save(built)
        make_current(spark, table, built)
    return CorpusIndex.load(articles, current_version(spark, table))
