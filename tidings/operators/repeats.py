"""Result-reuse tagging: a request is fresh when its time is at least `ttl` after the latest
earlier fresh request of its key (ordered by time, then request id), else a repeat; repeats
never extend the window.

The rule is sequential within a key. Ordinary keys are walked whole: rows are hash-partitioned
by key and sorted inside each partition, and an Arrow-batched scan keeps only the last fresh
time of the current key, jumping between fresh requests with a binary search.

One key may hold a large share of all requests, so keys with more than `hot_threshold`
requests are cut instead into chunks of `chunk` seconds (much longer than `ttl`) that are
tagged in parallel:

1. A chunk's tags depend only on its entry state: the last fresh request of the previous
   chunk, when that lies within `ttl` of the chunk start, else none. The requests of the last
   `ttl` seconds of each chunk are copied to the next chunk as possible entries. For every
   possible entry, the chunk computes its exit state from next-fresh pointers (each request
   points to the first request `ttl` later; the chain end is found by pointer doubling).
2. Per key, the small entry-to-exit tables are chained across chunks in time order, which
   fixes each chunk's real entry. This step sees about ttl/chunk of the key's requests.
3. Each chunk walks its fresh chain from its entry, again in parallel.

Every step is an Arrow-batched pandas function over one group; no group holds more than one
chunk of one key, except step 2, which holds the key's entry candidates only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXIT_SCHEMA = "key STRING, chunk BIGINT, entry_us BIGINT, exit_us BIGINT"
ENTRY_SCHEMA = "key STRING, chunk BIGINT, entry_us BIGINT"
TAG_SCHEMA = "request_id BIGINT, fresh BOOLEAN"


def _next_fresh(ts: np.ndarray, ttl_us: int) -> np.ndarray:
    """For each request, the index of the first request at least ttl later (len if none)."""
    return np.searchsorted(ts, ts + ttl_us, side="left")


def _chain_ends(nxt: np.ndarray) -> np.ndarray:
    """For each start index, the last index of its fresh chain (pointer doubling)."""
    n = len(nxt)
    step = np.where(nxt < n, nxt, np.arange(n))
    for _ in range(max(1, int(np.ceil(np.log2(max(n, 2)))) + 1)):
        step = step[step]
    return step


def _exits(ttl_us: int, chunk_us: int):
    def exits(pdf: pd.DataFrame) -> pd.DataFrame:
        key, chunk = pdf["key"].iloc[0], int(pdf["chunk"].iloc[0])
        own = pdf[~pdf["context"]].sort_values(["ts_us", "request_id"])
        ts = own["ts_us"].to_numpy(dtype=np.int64)
        entries = np.unique(pdf.loc[pdf["context"], "ts_us"].to_numpy(dtype=np.int64))
        chunk_end = (chunk + 1) * chunk_us
        ends = _chain_ends(_next_fresh(ts, ttl_us))
        starts = np.searchsorted(ts, entries + ttl_us, side="left")
        all_starts = np.r_[0, starts]
        last = np.full(len(all_starts), -1, dtype=np.int64)
        inside = all_starts < len(ts)
        last[inside] = ts[ends[all_starts[inside]]]
        exit_us = np.where(last >= chunk_end - ttl_us, last, -1)
        return pd.DataFrame(
            {
                "key": key,
                "chunk": chunk,
                "entry_us": pd.array([None] + entries.tolist(), dtype="Int64"),
                "exit_us": pd.array([None if e < 0 else int(e) for e in exit_us], dtype="Int64"),
            }
        )

    return exits


def _resolve(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf["key"].iloc[0]
    table = {
        (int(c), None if pd.isna(e) else int(e)): (None if pd.isna(x) else int(x))
        for c, e, x in zip(pdf["chunk"], pdf["entry_us"], pdf["exit_us"])
    }
    chunks = sorted({c for c, _ in table})
    state, previous, out = None, None, []
    for c in chunks:
        if previous is None or c != previous + 1:
            state = None
        entry = state if (c, state) in table else None
        out.append((c, entry))
        state, previous = table[(c, entry)], c
    return pd.DataFrame(
        {
            "key": key,
            "chunk": [c for c, _ in out],
            "entry_us": pd.array([e for _, e in out], dtype="Int64"),
        }
    )


def _tags(ttl_us: int):
    def tags(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf.sort_values(["ts_us", "request_id"])
        ts = own["ts_us"].to_numpy(dtype=np.int64)
        nxt = _next_fresh(ts, ttl_us)
        entry = own["entry_us"].iloc[0]
        i = 0 if pd.isna(entry) else int(np.searchsorted(ts, int(entry) + ttl_us, side="left"))
        fresh = np.zeros(len(ts), dtype=bool)
        while i < len(ts):
            fresh[i] = True
            i = int(nxt[i])
        return pd.DataFrame({"request_id": own["request_id"].to_numpy(), "fresh": fresh})

    return tags


def _scan(ttl_us: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, last_fresh = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["key"].to_numpy()
            ts = pdf["ts_us"].to_numpy(dtype=np.int64)
            fresh = np.zeros(len(pdf), dtype=bool)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(pdf)]
            for s, e in zip(starts, ends):
                if keys[s] != current_key:
                    current_key, last_fresh = keys[s], None
                i = s
                if last_fresh is not None:
                    i = s + int(np.searchsorted(ts[s:e], last_fresh + ttl_us, side="left"))
                while i < e:
                    fresh[i] = True
                    last_fresh = int(ts[i])
                    i = i + 1 + int(np.searchsorted(ts[i + 1 : e], last_fresh + ttl_us, side="left"))
            yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "fresh": fresh})

    return scan


def _chunked(rows: DataFrame, ttl_us: int, chunk_us: int) -> DataFrame:
    rows = rows.withColumn("chunk", F.floor(F.col("ts_us") / F.lit(chunk_us)).cast("bigint"))
    own = rows.withColumn("context", F.lit(False))
    # The last ttl of each chunk, offered to the next chunk as its possible entries.
    tail = rows.filter(F.col("ts_us") >= (F.col("chunk") + 1) * chunk_us - ttl_us).select(
        "request_id", "key", "ts_us", (F.col("chunk") + 1).alias("chunk"), F.lit(True).alias("context")
    )
    exits = own.unionByName(tail).groupBy("key", "chunk").applyInPandas(
        _exits(ttl_us, chunk_us), EXIT_SCHEMA
    )
    # A chunk that only holds entries (no requests of its own) has no tags to give.
    exits = exits.join(own.select("key", "chunk").distinct(), ["key", "chunk"], "left_semi")
    entries = exits.groupBy("key").applyInPandas(_resolve, ENTRY_SCHEMA)
    return (
        own.join(entries, ["key", "chunk"])
        .groupBy("key", "chunk")
        .applyInPandas(_tags(ttl_us), TAG_SCHEMA)
    )


def tag_repeats(
    df: DataFrame,
    key_col: str,
    ts_col: str = "ts",
    ttl_seconds: int = 30,
    chunk_seconds: int = 900,
    hot_threshold: int = 200_000,
) -> DataFrame:
    """Adds `fresh` to rows with a unique request_id, a key column and a timestamp."""
    if chunk_seconds <= ttl_seconds:
        raise ValueError("chunks must be longer than the reuse window")
    ttl_us, chunk_us = ttl_seconds * 1_000_000, chunk_seconds * 1_000_000
    rows = df.select(
        "request_id", F.col(key_col).alias("key"), F.unix_micros(F.col(ts_col)).alias("ts_us")
    )
    sizes = rows.groupBy("key").agg(F.count("*").alias("_n"))
    sized = rows.join(sizes, "key")
    ordinary = (
        sized.filter(F.col("_n") <= hot_threshold)
        .drop("_n")
        .repartition("key")
        .sortWithinPartitions("key", "ts_us", "request_id")
        .mapInPandas(_scan(ttl_us), TAG_SCHEMA)
    )
    hot = _chunked(sized.filter(F.col("_n") > hot_threshold).drop("_n"), ttl_us, chunk_us)
    return df.join(ordinary.unionByName(hot), "request_id")
