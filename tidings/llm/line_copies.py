"""Removing repeated lines across a corpus, exact or one edit apart, by deletion neighbourhoods.

Two lines are one edit apart exactly if deleting at most one character from each can make them
equal. So every line is filed under the hashes of all its one-character deletions, equal ones are
joined, and the edit distance is checked on the texts. Lines that share a deletion at the same
place are all one edit apart, so comparing each with the earliest finds every line to remove
without pairing a group.

Most lines resemble no other. Before they emit a variant for each character, they must share
everything but one part of the line with another line: with a half first, then with a sixteenth.
One edit touches one part only, so this loses nothing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import words as W
from tidings.llm.storage import stored

#: Added columns; an input column of the same name is replaced.
ADDED = ["n_lines", "n_removed"]


def _coded(texts: pa.Array) -> tuple[W.Ranges, np.ndarray, np.ndarray]:
    """Hashes over the code points of some lines, where each line starts, and its size."""
    data, offsets = W.buffers(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    return W.Ranges(W.mix(codes.astype(np.uint64) + np.uint64(1))), begins[:-1], np.diff(begins)


def _rests(texts: pa.Array, parts: int) -> np.ndarray:
    """Hashes of each line without one of its parts, cut by its own length and by one less, which
    is how a line with one character fewer is cut. One row per line."""
    code, starts, sizes = _coded(texts)
    out = []
    for length in (sizes, sizes - 1):
        for j in range(parts):
            a, b = length * j // parts, length * (j + 1) // parts
            rest = code.without(starts, starts + a, starts + sizes - (length - b), starts + sizes)
            out.append(W.mix(W.mix(rest + np.uint64(j)) + length.astype(np.uint64)))
    return np.stack(out, 1).view(np.int64)


def _resembling(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = W.buffers(batch.column("text"))
            for a, b in W.chunks(offsets):
                rests = _rests(batch.column("text").slice(a, b - a), parts)
                ends = pa.array(np.arange(len(rests) + 1, dtype=np.int32) * rests.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("hash").slice(a, b - a),
                        pa.ListArray.from_arrays(ends, pa.array(rests.ravel())),
                    ],
                    names=["hash", "rests"],
                )

    return run


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line without each of its characters, and whole (place -1)."""
    for batch in batches:
        _, offsets = W.buffers(batch.column("text"))
        for a, b in W.chunks(offsets, W.CHUNK_BYTES // 4):
            code, starts, sizes = _coded(batch.column("text").slice(a, b - a))
            line = np.repeat(np.arange(b - a), sizes + 1)
            place = np.arange(len(line)) - np.repeat(np.cumsum(sizes + 1) - sizes, sizes + 1)
            begin = starts[line]
            cut = begin + np.maximum(place, 0)
            keys = code.without(begin, cut, cut + (place >= 0), begin + sizes[line])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(W.mix(keys).view(np.int64)),
                    pa.array(place.astype(np.int32)),
                    batch.column("hash").slice(a, b - a).take(pa.array(line)),
                ],
                names=["key", "place", "hash"],
            )


def _suspects(lines: DataFrame, parts: int) -> DataFrame:
    """Hashes of the lines that equal another one outside one of their parts."""
    rests = lines.select("hash", "text").mapInArrow(_resembling(parts), "hash bigint, rests array<bigint>")
    rests = stored(rests, "line_rests")
    keys = rests.select("hash", F.explode(F.array_distinct("rests")).alias("rest"))
    shared = keys.groupBy("rest").agg(F.min("hash").alias("x"), F.max("hash").alias("y"))
    return keys.join(shared.filter("x <> y").select("rest"), "rest", "left_semi").select("hash").distinct()


def _one_edit_later(lines: DataFrame, min_chars: int) -> DataFrame:
    """Hashes of those `lines` (hash, at, text) that follow one a single edit away and have at least
    `min_chars` characters."""
    variants = lines.select("hash", "text").mapInArrow(_variants, "key bigint, place int, hash bigint")
    variants = stored(variants.join(lines.select("hash", "at"), "hash"), "line_variants")
    earliest = F.min(F.struct("at", F.col("hash").alias("other"))).alias("first")
    # One character replaced: both lines lack the same place.
    groups = variants.filter("place >= 0").groupBy("key", "place").agg(earliest, F.count("*").alias("n"))
    replaced = variants.join(groups.filter("n > 1"), ["key", "place"]).select("hash", "first.other")
    # One character more: a whole line equals another one's variant.
    whole = variants.filter("place < 0").select("key", F.col("hash").alias("other"))
    longer = variants.filter("place >= 0").join(whole, "key").select("hash", "other")
    pairs = replaced.unionByName(longer).filter("hash <> other").distinct()
    a = lines.select("hash", F.col("at").alias("at_a"), F.col("text").alias("a"))
    b = lines.select(F.col("hash").alias("other"), F.col("at").alias("at_b"), F.col("text").alias("b"))
    near = pairs.join(a, "hash").join(b, "other").filter(F.levenshtein("a", "b", 1) == 1)
    later = F.when(F.col("at_a") > F.col("at_b"), F.struct("hash", F.col("a").alias("text")))
    later = later.otherwise(F.struct(F.col("other").alias("hash"), F.col("b").alias("text")))
    return near.select(later.alias("later")).filter(F.length("later.text") >= min_chars).select("later.hash").distinct()


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with the repeated lines taken out of `text`, and n_lines and n_removed.

    A line goes if an earlier one (by document id, then place) equals it or, for lines of
    `min_chars` characters or more, is one inserted, deleted or replaced character away. Shorter
    lines often say something else by one character, as "Page 1" and "Page 2" do. Blank lines stay
    and don't count. A null text stays null; rows alike in everything are one row to
    this job and keep the same lines."""
    docs = docs.drop(*ADDED)
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    split = F.split(text, "\n")
    place = F.struct(F.col(doc_id).alias("doc"), F.col("_row").alias("row"), F.col("_pos").alias("line"))
    lines = keyed.select(doc_id, "_row", F.posexplode(split).alias("_pos", "_line")).select(
        place.alias("at"), F.xxhash64("_line").alias("hash"), F.col("_line").alias("text")
    )
    lines = lines.filter(F.col("text").rlike(r"\S"))
    first = stored(lines.groupBy("hash").agg(F.min("at").alias("at")), "first_lines")

    # The earlier line may be one character shorter.
    long = lines.filter(F.length("text") >= min_chars - 1)
    # The later filter and the variants read the few texts that pass the first one.
    likely = long.join(first, ["hash", "at"]).join(_suspects(long, 2), "hash", "left_semi")
    likely = stored(likely.dropDuplicates(["hash"]), "likely_lines")
    likely = stored(likely.join(_suspects(likely, 16), "hash", "left_semi"), "likely_lines")
    later = _one_edit_later(likely, min_chars).withColumn("later", F.lit(True))

    kept = first.join(later, "hash", "left").select("hash", F.col("at").alias("first"), "later")
    gone = lines.select("hash", "at").join(kept, "hash").filter((F.col("at") != F.col("first")) | F.col("later"))
    gone = gone.groupBy(F.col("at.row").alias("_row")).agg(F.collect_set("at.line").alias("_gone"))
    out = keyed.join(gone, "_row", "left").withColumn("_gone", F.coalesce("_gone", F.array().cast("array<int>")))
    left = F.filter(split, lambda _, i: ~F.array_contains("_gone", i))
    counted = F.size(F.filter(split, lambda x: x.rlike(r"\S")))
    return out.select(
        *(F.array_join(left, "\n").alias(c) if c == text else F.col(c) for c in docs.columns),
        F.when(F.col(text).isNull(), 0).otherwise(counted).cast("bigint").alias("n_lines"),
        F.size("_gone").cast("bigint").alias("n_removed"),
    )
