"""Token ids of a corpus in entropy-coded files, in ascending document order or any other.

Documents are dealt out by ranges of that order, encoded, and packed into blocks of whole
documents. One table of frequencies, counted over all ids, serves every block; each block is an
independent coded stream with checkpoints and a checksum (`rans`), so any number of readers can
decode any part. The files are Parquet: one row per block with its documents and their sizes,
and a small folder beside it with the frequency table."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm import rans, tokens
from tidings.llm.storage import stored

#: Ids after which a block ends with the current document.
BLOCK_IDS = 1 << 20
PACKED = "part int, block int, doc_ids array<bigint>, sizes array<int>, n_ids bigint, ids binary"
CODED = "part int, block int, doc_ids array<bigint>, sizes array<int>, n_ids bigint, payload binary"
DOCUMENTS = "part int, block int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"


def _wide(content: str) -> bool:
    return tokens.encoder(content).tokenizer.get_vocab_size() > 1 << 16


def _packer(tokenizer, end_id: int):
    """Encodes sorted documents and packs them into blocks of plain ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block = TaskContext.get().partitionId(), 0
        content = tokenizer.value
        kind = "<u4" if _wide(content) or end_id >= 1 << 16 else "<u2"
        doc_ids, sizes, ids, held = [], [], [], 0

        def pack() -> pa.RecordBatch:
            names = pa.concat_arrays(doc_ids)
            names = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
            row = [part, block, np.concatenate(sizes), held, b"".join(ids)]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.int64(), pa.binary()]
            columns = [pa.array([v], t) for v, t in zip(row, types, strict=True)]
            return pa.RecordBatch.from_arrays(
                [*columns[:2], names, *columns[2:]],
                names=["part", "block", "doc_ids", "sizes", "n_ids", "ids"],
            )

        for batch in batches:
            run_ids, counts = tokens.encoder(content).encode(batch.column(1))
            run_ids, counts = tokens.with_end(run_ids, counts, end_id)
            names = batch.column(0)
            ends = np.append(0, np.cumsum(counts))
            a = 0
            while a < len(names):
                b = int(np.searchsorted(ends, ends[a] + BLOCK_IDS - held, "left"))
                b = min(max(b, a + 1), len(names))
                # A copy, which doesn't hold on to the batch's texts.
                doc_ids.append(names.take(pa.array(np.arange(a, b))))
                sizes.append(counts[a:b])
                ids.append(run_ids[ends[a] : ends[b]].astype(kind).tobytes())
                held += int(ends[b] - ends[a])
                if held >= BLOCK_IDS:
                    yield pack()
                    block, doc_ids, sizes, ids, held = block + 1, [], [], [], 0
                a = b
        if doc_ids:
            yield pack()

    return run


def _ids(row_ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(row_ids, "<u2" if len(row_ids) == 2 * n else "<u4")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for n, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = np.bincount(_ids(ids.as_py(), n), minlength=len(total))
            own[: len(total)] += total
            total = own
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])


def _coder(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _ids(row.column("ids")[0].as_py(), row.column("n_ids")[0].as_py())
                payload = pa.array([rans.encode(ids, table.value)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:5], payload], names=[*row.schema.names[:5], "payload"]
                )

    return run


def _reader(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, names, sizes, _, payload = (c[row] for c in batch.columns)
                sizes = np.asarray(sizes.values).astype(np.int64)
                ids = rans.decode(payload.as_py(), table.value).astype("<u4")
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, part.as_py(), np.int32)),
                        pa.array(np.full(n, block.as_py(), np.int32)),
                        names.values,
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"],
                )

    return run


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    order: Column | None = None,
) -> None:
    """Writes every document's ids, then `end_id`, to `path`/blocks and `path`/table.

    Documents stand in ascending `order`, by default that of their ids: then repeated ids are next
    to each other and documents without an id come first. A null text is empty and gives `end_id`
    alone. An empty table gives files without blocks."""
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokens.load(tokenizer_path))
    own = F.col(doc_id).cast("bigint")
    ordered = (
        docs.select(own.alias("doc_id"), F.col(text).alias("text"), (own if order is None else order).alias("place"))
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .select("doc_id", "text")
    )
    packed = stored(ordered.mapInArrow(_packer(tokenizer, end_id), PACKED), "token_ids")
    counts = packed.select("n_ids", "ids").mapInArrow(_count, "id bigint, n bigint")
    counts = counts.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = rans.Table.of_counts(counts["id"].to_numpy(), counts["n"].to_numpy())
    frequencies = [(int(i), int(f)) for i, f in zip(table.ids, table.freq, strict=True)]
    spark.createDataFrame(frequencies, "id bigint, freq bigint").coalesce(1).write.parquet(f"{path}/table")
    packed.mapInArrow(_coder(spark.sparkContext.broadcast(table)), CODED).write.option(
        "compression", "none"
    ).parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the files: doc_id, start (ids before it), n_tokens and the
    crc32 of its ids as little-endian 32-bit integers."""
    saved = spark.read.parquet(f"{path}/table").orderBy("id").toPandas()
    table = rans.Table(saved["id"].to_numpy(np.uint32), saved["freq"].to_numpy(np.uint64))
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    documents = blocks.mapInArrow(_reader(spark.sparkContext.broadcast(table)), DOCUMENTS)
    # Blocks are numbered within parts, so the only single-task sum runs over one row per part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    ahead = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    parts = parts.select("part", ahead.alias("_part_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (
        blocks.select("part", "block", "n_ids", inside.alias("_block_start"))
        .join(parts, "part")
        .select("part", "block", (F.col("_part_start") + F.col("_block_start")).alias("_start"))
    )
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
