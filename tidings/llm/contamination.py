"""Finding test-set passages in training documents with winnowed fingerprints.

Of every `window` consecutive words the smallest hash of `gram` words is kept, on both sides.
Equal stretches of `window` words keep the same hash at the same place, so each of them meets at
least one kept hash of the test set. Such a meeting is then extended: all windows around it are
looked up in the test set's windows and compared word by word.

The test set is read in blocks of a fixed size which travel to the tasks; documents are never
shuffled, and every row is finished where it was read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import words as W

#: Bytes of test-set text per block.
BLOCK_BYTES = 8 << 20
SPANS = "array<struct<start:int,end:int>>"
#: Added columns; an input column of the same name is replaced.
FOUND = ["n_words", "spans", "items"]


@dataclass
class _Windows:
    """The distinct windows of one length: sorted hashes, a place where each one's words
    stand, and the items holding it."""

    hashes: np.ndarray
    place: np.ndarray
    begin: np.ndarray
    items: np.ndarray


@dataclass
class TestSet:
    """A block of items, ready to be searched for."""

    __test__ = False
    names: list[str]
    words: np.ndarray
    kept: np.ndarray
    sieve: np.ndarray
    by_length: dict[int, _Windows] = field(default_factory=dict)


def _sieve(hashes: np.ndarray) -> np.ndarray:
    """A small table that rules out most other hashes at once."""
    marks = np.zeros(1 << 16, bool)
    marks[hashes & np.uint64(0xFFFF)] = True
    return marks


def _among(hashes: np.ndarray, known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Positions of the hashes that are in the sorted array `known`."""
    maybe = np.flatnonzero(marks[hashes & np.uint64(0xFFFF)])
    if not len(maybe) or not len(known):
        return maybe[:0]
    at = np.searchsorted(known, hashes[maybe])
    at[at == len(known)] = 0
    return maybe[known[at] == hashes[maybe]]


def build(items: list[tuple[object, str]], window: int, gram: int) -> TestSet:
    texts = pa.array([t for _, t in items], pa.large_string())
    w = W.split(*W.buffers(texts), W.ALPHANUMERIC, fold=True)
    h, counts = w.hashes, w.counts
    grams = W.sequences(h, gram)
    low = W.lowest(grams, window - gram + 1)
    kept = np.unique(grams[low[w.windows(window)[: len(low)]]])
    made = TestSet([None if i is None else str(i) for i, _ in items], h, kept, _sieve(kept))
    owner = np.repeat(np.arange(len(items)), counts)
    for length in {min(int(n), window) for n in counts if n}:
        starts = w.first[:-1][counts == length] if length < window else np.flatnonzero(w.windows(window))
        keys = W.sequences(h, length)[starts]
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        distinct, begin = np.unique(keys, return_index=True)
        made.by_length[length] = _Windows(distinct, starts[begin], np.append(begin, len(keys)), owner[starts])
    return made


def _occurrences(w: W.Words, test: TestSet, window: int, gram: int):
    """(start word, length, window number, its windows) of every test window in some texts."""
    for length, known in test.by_length.items():
        fits = w.windows(length)
        if length == window:
            grams = W.sequences(w.hashes, gram)
            low = W.lowest(grams, window - gram + 1)
            own = np.unique(low[fits[: len(low)]])
            own = own[_among(grams[own], test.kept, test.sieve)]
            starts = np.unique(own[:, None] - np.arange(window - gram + 1))
        else:
            heads = np.unique(test.words[known.place])
            starts = _among(w.hashes, heads, _sieve(heads))
        starts = starts[(starts >= 0) & (starts + length <= len(w.starts))]
        starts = starts[fits[starts]]
        if not len(starts):
            continue
        span = np.arange(length)
        at = np.searchsorted(known.hashes, _hash_at(w.hashes, starts, length))
        at[at == len(known.hashes)] = 0
        same = np.ones(len(starts), bool)
        for j in span:
            same &= w.hashes[starts + j] == test.words[known.place[at] + j]
        yield starts[same], length, at[same], known


def _hash_at(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return W.sequences(hashes[starts[:, None] + np.arange(length)].ravel(), length)[::length]


def _merge(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def _finder(test, window: int, gram: int):
    """Adds one block's findings to those already in the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = test.value
        for batch in batches:
            data, offsets = W.buffers(batch.column("_text"))
            spans = batch.column("spans").to_pylist()
            items = batch.column("items").to_pylist()
            n_words = np.zeros(batch.num_rows, np.int64)
            for a, b in W.chunks(offsets):
                w = W.split(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.ALPHANUMERIC, True)
                n_words[a:b] = w.counts
                seen: dict[int, list] = {}
                held: dict[int, set] = {}
                for starts, length, number, known in _occurrences(w, own, window, gram):
                    docs = np.searchsorted(w.first, starts, "right") - 1
                    for d, s in zip(docs.tolist(), (starts - w.first[docs]).tolist(), strict=True):
                        seen.setdefault(d, []).append((s, s + length))
                    for d, n in np.unique(np.stack([docs, number], 1), axis=0).tolist():
                        held.setdefault(d, set()).update(known.items[known.begin[n] : known.begin[n + 1]].tolist())
                for d, found in seen.items():
                    spans[a + d] = _merge(found + [(s["start"], s["end"]) for s in spans[a + d]])
                    names = {own.names[i] for i in held[d]} - {None}
                    items[a + d] = sorted(names | set(items[a + d]))
            out = {"n_words": pa.array(n_words), "spans": spans, "items": items}
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out[f.name], f.type) if f.name in out else batch.column(f.name)
                    for f in batch.schema
                ],
                schema=batch.schema,
            )

    return run


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[object, str]]]:
    block, total = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        total += len(text)
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    gram: int = 5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`docs` with n_words, the word ranges (`spans`, ends excluded) that repeat `window`
    consecutive words of an item, and the ids of those `items` as sorted strings.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII characters. An item of
    fewer words counts as one window; one without words, or a null text, finds nothing. Items
    without an id mark words but aren't listed. Rows stay as they are, repeated ones included."""
    spark = docs.sparkSession
    out = docs.drop(*FOUND).select(
        "*",
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    wanted = items.filter(F.col(item_text).isNotNull()).select(item_id, item_text)
    blocks = _blocks(wanted, block_bytes)
    block = next(blocks, [])  # without any item the words are still counted
    while block is not None:
        out = _searched(out, build(block, window, gram), window, gram)
        block = next(blocks, None)
    return out.drop("_text")


def _searched(docs: DataFrame, test: TestSet, window: int, gram: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(test)
    return docs.mapInArrow(_finder(sent, window, gram), docs.schema)


def hit_words() -> F.Column:
    """Number of words inside `spans`."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
