"""Removing word passages that repeat anywhere in a corpus, by prefix-partitioned suffix trees.

Every position of a text starts a suffix, and a passage repeats where two suffixes share their
first `window` words, that is below an inner node of the suffix tree at least that deep. The tree
is built in parts, one per prefix, each small enough for a task:

* Suffixes are partitioned by a prefix chosen from their own first `window` words (the stretch of
  `PREFIX` words with the smallest hash), so equal passages always meet in one part. Suffixes
  next to each other mostly share that prefix and travel as one row.
* Prefixes that occur once start no repeat; their suffixes are never moved.
* A prefix with more than `group_rows` occurrences is made longer, up to the whole window. What
  then still falls together is equal, and is counted instead of being gathered in one task.

Within a part, sorted suffixes stand in the order of the tree's leaves, and the words two
neighbours share give the depth of the node above them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import words as W
from tidings.llm.storage import stored

PREFIX = 8
#: Rows of suffixes sorted at once.
BATCH_ROWS = 4096
SEGMENTS = "prefix bigint, row bigint, first int, n int, words binary"
#: Added columns; an input column of the same name is replaced.
ADDED = ["n_words", "n_removed", "kept"]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _chosen(w: W.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows start, the place of the prefix each is filed under, and all prefixes."""
    prefixes = W.sequences(w.hashes, PREFIX)
    low = W.lowest(prefixes, window - PREFIX + 1)
    starts = np.flatnonzero(w.windows(window)[: len(low)])
    return starts, low[starts], prefixes


def _split(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, W.Words]]:
    data, offsets = W.buffers(batch.column(column))
    for a, b in W.chunks(offsets):
        yield a, b, W.split(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.SPACED, False)


def _prefixes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("_row"))
            for a, _, w in _split(batch, "_text"):
                _, place, prefixes = _chosen(w, window)
                place = np.unique(place)
                text = np.searchsorted(w.first, place, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[a + text]),
                        pa.array((place - w.first[text]).astype(np.int32)),
                        _signed(prefixes[place]),
                    ],
                    names=["row", "place", "prefix"],
                )

    return run


def _segments(window: int, whole: bool):
    """Rows of suffixes under the listed prefixes; with `whole`, one row per suffix, filed under
    its first `window` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("_row"))
            listed = batch.column("_places")
            begin = np.append(0, np.cumsum(np.asarray(listed.value_lengths()).astype(np.int64)))
            listed = np.asarray(listed.flatten()).astype(np.int64)
            for a, b, w in _split(batch, "_text"):
                starts, place, prefixes = _chosen(w, window)
                shared = np.zeros(len(w.starts) + 1, bool)
                text = np.repeat(np.arange(a, b), np.diff(begin[a : b + 1]))
                shared[listed[begin[a] : begin[b]] + w.first[text - a]] = True
                mine = shared[place]
                starts, place = starts[mine], place[mine]
                if not len(starts):
                    continue
                if whole:
                    first, n = starts, np.ones(len(starts), np.int64)
                    keys = W.sequences(w.hashes, window)[starts]
                    second = W.sequences(W.mix(w.hashes), window)[starts]
                    words = [x.tobytes() for x in second[:, None]]
                else:
                    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(starts) != 1)))
                    first, n = starts[new], np.diff(np.append(new, len(starts)))
                    keys = prefixes[place[new]]
                    short = w.hashes.astype(np.uint32)
                    ends = first + n + window - 1
                    words = [short[i:j].tobytes() for i, j in zip(first.tolist(), ends.tolist(), strict=True)]
                text = np.searchsorted(w.first, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(keys),
                        pa.array(rows[a + text]),
                        pa.array((first - w.first[text]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                        pa.array(words, pa.binary()),
                    ],
                    names=["prefix", "row", "first", "n", "words"],
                )

    return run


def _deep(table: pa.Table, window: int) -> pa.RecordBatch:
    """Suffixes of some parts of the tree that hang below a node of `window` words or more."""
    rows, first = np.asarray(table.column("row")), np.asarray(table.column("first"))
    n = np.asarray(table.column("n")).astype(np.int64)
    words = table.column("words").combine_chunks()
    flat = np.frombuffer(b"".join(words.to_pylist()), np.uint32)
    size = n + window - 1
    owner = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(size) - size)[owner] + step
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, window)[at]
    order = np.argsort(suffixes.view(f"S{4 * window}").ravel(), kind="stable")
    leaves = suffixes[order]
    node = (leaves[1:] == leaves[:-1]).all(1)
    deep = np.zeros(len(order), bool)
    deep[order[1:]] |= node
    deep[order[:-1]] |= node
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[owner[deep]]), pa.array((first[owner] + step)[deep].astype(np.int32))],
        names=["row", "start"],
    )


def _subtrees(window: int):
    """Works through sorted parts, whole parts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for a in range(0, batch.num_rows, BATCH_ROWS):
                piece = batch.slice(a, BATCH_ROWS)
                prefixes = np.asarray(piece.column("prefix"))
                cut = int(np.searchsorted(prefixes, prefixes[-1]))
                if cut or (held and held[-1].column("prefix")[-1].as_py() != prefixes[0]):
                    done = pa.Table.from_batches([*held, piece.slice(0, cut)])
                    held = []
                    if done.num_rows:
                        yield _deep(done, window)
                held.append(piece.slice(cut))
        if held:
            yield _deep(pa.Table.from_batches(held), window)

    return run


def _cutter(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("_starts").fill_null([])
            begin = np.append(0, np.cumsum(np.asarray(listed.value_lengths()).astype(np.int64)))
            listed = np.asarray(listed.flatten()).astype(np.int64)
            for a, b, w in _split(batch, "_text"):
                text = np.repeat(np.arange(b - a), np.diff(begin[a : b + 1]))
                starts = np.unique(listed[begin[a] : begin[b]] + w.first[text])
                cover = np.zeros(len(w.starts) + 1, np.int64)
                cover[starts] += 1
                cover[starts + window] -= 1
                keep = np.cumsum(cover)[:-1] == 0
                kept, bounds = _joined(w, keep)
                removed = np.append(0, np.cumsum(~keep))[w.first]
                added = {
                    "n_words": pa.array(w.counts),
                    "n_removed": pa.array(np.diff(removed)),
                    "kept": pa.StringArray.from_buffers(b - a, pa.py_buffer(bounds), pa.py_buffer(kept)),
                }
                part = batch.slice(a, b - a)
                names = [n for n in batch.schema.names if n not in ("_row", "_text", "_starts")]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *added.values()], names=[*names, *added]
                )

    return run


def _joined(w: W.Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept words joined by one space, for each text."""
    text = np.repeat(np.arange(len(w.counts)), w.counts)[keep]
    starts, ends = w.starts[keep], w.ends[keep]
    spaced = np.append(text[1:] == text[:-1], False)[: len(text)]
    data = w.data.copy()
    data[ends[spaced]] = 0x20
    edge = np.zeros(len(data) + 2, np.int8)
    edge[starts] += 1
    np.subtract.at(edge, ends + spaced, 1)
    inside = np.cumsum(edge[: len(data)], dtype=np.int8).astype(bool)
    size = np.zeros(len(w.counts), np.int64)
    np.add.at(size, text, ends - starts + spaced)
    return data[inside], np.append(0, np.cumsum(size)).astype(np.int32)


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, group_rows: int = 50_000, text: str = "text"
) -> DataFrame:
    """`docs` with n_words, n_removed and `kept`: the words left, joined by single spaces.

    A word goes if it lies in `window` consecutive words that also start anywhere else, in the
    same text or another; every occurrence goes. Words are what white space separates, unchanged.
    A null text has no words; repeated rows repeat each other's words."""
    docs = docs.drop(*ADDED)
    # Rows are told apart by all they hold, so null and repeated ids do no harm.
    keyed = docs.select("*", F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "_row", F.xxhash64(*docs.columns)
    )
    prefixes = keyed.select("_row", "_text").mapInArrow(_prefixes(window), "row bigint, place int, prefix bigint")
    # Stored, so that the join shuffles both sides and a frequent prefix can be split.
    shared = stored(prefixes.groupBy("prefix").agg(F.count("*").alias("n")).filter("n > 1"), "prefixes")
    places = prefixes.join(shared, "prefix")

    def gathered(some: DataFrame, whole: bool) -> DataFrame:
        lists = some.groupBy(F.col("row").alias("_row")).agg(F.collect_list("place").alias("_places"))
        return keyed.join(lists, "_row").mapInArrow(_segments(window, whole), SEGMENTS)

    parts = gathered(places.filter(F.col("n") <= group_rows), whole=False)
    found = parts.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        _subtrees(window), "row bigint, start int"
    )
    equal = gathered(places.filter(F.col("n") > group_rows), whole=True)
    twice = equal.groupBy("prefix", "words").agg(F.count("*").alias("times")).filter("times > 1")
    twice = stored(twice.select("prefix", "words"), "frequent_passages")
    found = found.unionByName(
        equal.join(twice, ["prefix", "words"], "left_semi").select("row", F.col("first").alias("start"))
    )
    starts = found.groupBy(F.col("row").alias("_row")).agg(F.collect_set("start").alias("_starts"))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return keyed.join(starts, "_row", "left").mapInArrow(
        _cutter(window), f"{names}, n_words bigint, n_removed bigint, kept string"
    )
