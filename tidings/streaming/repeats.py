"""Result-reuse tags over a request stream, with state per keyword.

A request is fresh when it comes 30 seconds or more after the latest earlier fresh request of
its keyword (ordered by time, then request id), else a repeat. Requests may arrive up to the
watermark delay late, so each key buffers its requests until the watermark has passed them,
then tags them in time order; the state holds the last fresh time and that buffer only. A
key whose buffer is empty and whose last fresh time lies a full window behind the watermark
is dropped: any later request of it is fresh anyway."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidings.sources import requests as rq
from tidings.streaming.common import LATENESS, batch_writer, run

TAG_SCHEMA = "request_id BIGINT, ts TIMESTAMP, keyword STRING, fresh BOOLEAN"
# Times leave Python as microseconds, which no time zone setting shifts.
TAGGED = "request_id BIGINT, ts_us BIGINT, keyword STRING, fresh BOOLEAN"
STATE_SCHEMA = "last_fresh BIGINT, ids ARRAY<BIGINT>, ts ARRAY<BIGINT>, keywords ARRAY<STRING>"


def _tag_group(ttl_us: int):
    def tag(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_fresh, ids, ts, kws = None, [], [], []
        if state.exists:
            last_fresh, ids, ts, kws = state.get
            ids, ts, kws = list(ids), list(ts), list(kws)
        for pdf in batches:
            ids += pdf["request_id"].tolist()
            ts += pdf["ts_us"].tolist()
            kws += pdf["keyword"].tolist()
        watermark_us = state.getCurrentWatermarkMs() * 1000
        order = sorted(range(len(ids)), key=lambda i: (ts[i], ids[i]))
        ready = [i for i in order if ts[i] < watermark_us]
        waiting = [i for i in order if ts[i] >= watermark_us]
        fresh = []
        for i in ready:
            is_fresh = last_fresh is None or ts[i] >= last_fresh + ttl_us
            if is_fresh:
                last_fresh = ts[i]
            fresh.append(is_fresh)
        if waiting:
            state.update((last_fresh, [ids[i] for i in waiting], [ts[i] for i in waiting], [kws[i] for i in waiting]))
            state.setTimeoutTimestamp(max(ts[waiting[0]] // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        elif last_fresh is not None and last_fresh + ttl_us <= watermark_us:
            state.remove()
        else:
            state.update((last_fresh, [], [], []))
            state.setTimeoutTimestamp(max((last_fresh + ttl_us) // 1000, state.getCurrentWatermarkMs() + 1))
        if ready:
            yield pd.DataFrame(
                {
                    "request_id": np.array([ids[i] for i in ready], dtype=np.int64),
                    "ts_us": np.array([ts[i] for i in ready], dtype=np.int64),
                    "keyword": [kws[i] for i in ready],
                    "fresh": fresh,
                }
            )

    return tag


def repeat_tag_stream(requests: DataFrame, ttl_seconds: int = 30) -> DataFrame:
    """Streaming tags of accepted /query requests; null and empty keywords share one key."""
    once = (
        requests.filter(F.col("route") == rq.QUERY_ROUTE)
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    valid = rq.with_rule_keywords(rq.questions_with_repeats(once)).filter(F.col("error").isNull())
    keyed = valid.select(
        "request_id",
        "ts",
        "keyword",
        F.coalesce(F.col("keyword"), F.lit("")).alias("key"),
        F.unix_micros("ts").alias("ts_us"),
    )
    tagged = keyed.groupBy("key").applyInPandasWithState(
        _tag_group(ttl_seconds * 1_000_000),
        outputStructType=TAGGED,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return tagged.select("request_id", F.timestamp_micros("ts_us").alias("ts"), "keyword", "fresh")


def start_repeat_tags(requests: DataFrame, out: str, checkpoint: str, **kw):
    """Tag arriving requests; each micro-batch writes the requests the watermark released."""
    return run(repeat_tag_stream(requests), batch_writer(out, lambda b, _: b), checkpoint, **kw)
