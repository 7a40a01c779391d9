"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles gives two signature values, its minimum and its
maximum, so a signature costs half the hash evaluations of one made of minima. Bands of the
signature bring similar documents together, in two passes that never pair a whole group:

1. The members of a band's bucket are compared with its hub, the member that meets most others.
   That joins a large family of copies through a handful of hubs.
2. Members of a bucket that are still outside its largest component are compared with all others of
   other components inside the task. Signatures rule most pairs out, and a link is reported only if
   it joins two components that were still apart, so a group gives fewer links than it has members.

Every link is confirmed on the full shingle sets. Documents with equal sets are one from the start."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm import words as W
from tidings.llm.components import components
from tidings.llm.storage import stored

#: Each gives two signature values.
PERMUTATIONS = 119
#: The share of pairs just at the threshold that may have none of the bands in common.
MISSED = 2e-6
#: How far a signature's estimate may fall short of the threshold, in standard deviations.
MARGIN = 5.2
#: Bucket members compared at once.
BLOCK = 1024

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(1, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)

SIGNED = "id bigint, n_shingles bigint, set1 bigint, set2 bigint, bands array<bigint>, sketch binary"
ADDED = ["n_shingles", "component_id", "kept"]


def _shingles(w: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their number per text; fewer words make one shingle."""
    counts = w.counts
    hashes = W.sequences(w.hashes, size)
    hashes = hashes[w.windows(size)[: len(hashes)]]
    n = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = [W.sequences(w.hashes[w.first[i] : w.first[i + 1]], int(counts[i]))[0] for i in short]
    hashes = np.insert(hashes, np.cumsum(n)[short], np.array(alone, np.uint64))
    n[short] = 1
    return hashes, n


def _signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Minimum and maximum under every permutation: a row of 2 * PERMUTATIONS per text."""
    short = hashes.astype(np.uint32)
    out = np.empty((len(begin), 2 * PERMUTATIONS), np.uint32)
    for p in range(PERMUTATIONS):
        placed = short * _FACTOR[p] + _SHIFT[p]
        out[:, 2 * p] = np.minimum.reduceat(placed, begin)
        out[:, 2 * p + 1] = np.maximum.reduceat(placed, begin)
    return out


def _layout(percent: int) -> tuple[int, int]:
    """Number of bands and values per band: the longest bands, which bring the fewest other pairs
    together, of which a signature has enough to miss no more than MISSED."""
    for rows in range(2 * PERMUTATIONS, 0, -1):
        apart = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log(apart)) if 0 < apart < 1 else 1 if apart == 0 else math.inf
        if bands * rows <= 2 * PERMUTATIONS:
            return bands, rows
    return 2 * PERMUTATIONS, 1


def _least(percent: int) -> float:
    """The lowest estimate of a signature that doesn't rule a pair out: 0.73 for 85 percent."""
    share = percent / 100
    return share - MARGIN * math.sqrt(share * (1 - share) / (2 * PERMUTATIONS))


def _bands(signatures: np.ndarray, bands: int, size: int) -> np.ndarray:
    rows = signatures[:, : bands * size].reshape(len(signatures), bands, size).astype(np.uint64)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for j in range(size):
        keys = W.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, j])
    return keys.view(np.int64)


def _texts(batch: pa.RecordBatch, size: int):
    data, offsets = W.buffers(batch.column(1))
    for a, b in W.chunks(offsets):
        w = W.split(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.SPACED, fold=True)
        hashes, n = _shingles(w, size)
        yield a, b, hashes, n


def _sign(size: int, layout: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, n in _texts(batch, size):
                full = np.flatnonzero(n)
                ends = np.cumsum(n)
                sizes, sums = np.zeros(b - a, np.int64), np.zeros((2, b - a), np.uint64)
                for i, e, k in zip(full.tolist(), ends[full].tolist(), n[full].tolist(), strict=True):
                    own = np.unique(hashes[e - k : e])
                    sizes[i] = len(own)
                    sums[0, i] = own.sum()
                    sums[1, i] = W.mix(own).sum()
                bands, sketch = [None] * (b - a), [None] * (b - a)
                if len(full):
                    signatures = _signatures(hashes, (ends - n)[full])
                    low = signatures.astype(np.uint8)
                    for i, keys, row in zip(full.tolist(), _bands(signatures, *layout), low, strict=True):
                        bands[i], sketch[i] = keys, row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(sizes),
                        pa.array(sums[0].view(np.int64)),
                        pa.array(sums[1].view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                        pa.array(sketch, pa.binary()),
                    ],
                    names=[c.split(" ")[0] for c in SIGNED.split(", ")],
                )

    return run


def _sets(size: int):
    """Each text's distinct shingles, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, n in _texts(batch, size):
                ends = np.cumsum(n).tolist()
                sets = [np.unique(hashes[e - k : e]).tobytes() for e, k in zip(ends, n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sets, pa.binary())], names=["id", "shingles"]
                )

    return run


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sets is at least `percent` hundredths of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    same = int((both[1:] == both[:-1]).sum())
    return 100 * same >= percent * (len(both) - same)


def _confirm(percent: int):
    """Keeps the pairs that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_arrays(batch, "x", np.uint64), _arrays(batch, "y", np.uint64), strict=True)
            keep = [_similar(x, y, percent) for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _arrays(rows: pa.RecordBatch | pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in rows.column(name)]


def _joining_links(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links of the group's `left` rows to others that join different components. A pair that has
    several bands in common is compared at the first of them."""
    ids, parts = np.asarray(group.column("id")), np.asarray(group.column("component")).copy()
    left, outside = np.asarray(group.column("left")), np.asarray(group.column("outside"))
    key = group.column("key")[0].as_py()
    bands = np.stack([np.asarray(x.values) for x in group.column("bands")])
    sketch, sets = np.stack(_arrays(group, "sketch", np.uint8)), _arrays(group, "shingles", np.uint64)
    for i in np.flatnonzero(left):
        # Two rows outside the largest component meet twice, once on either side.
        j = np.flatnonzero(~left & (parts != parts[i]) & (~outside | (ids > ids[i])))
        equal = ((sketch[j] == sketch[i]).mean(1) - 1 / 256) / (1 - 1 / 256)
        likely = np.argsort(-equal, kind="stable")[: int((equal >= _least(percent)).sum())]
        for k in j[likely]:
            if parts[k] != parts[i] and bands[i][(bands[k] == bands[i]).argmax()] == key and _similar(sets[i], sets[k], percent):
                parts[parts == parts[k]] = parts[i]
                yield ids[i], ids[k]


def _join_groups(percent: int):
    """Goes through groups of rows (key, i, j), each sorted to lie together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            links = np.array(list(_joining_links(pa.Table.from_batches(held), percent)), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        last = None
        for batch in batches:
            keys = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("key", "i", "j")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if last is not None and tuple(keys[a]) != last:
                    yield done()
                    held = []
                last = tuple(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield done()

    return run


def _hubs(buckets: DataFrame) -> DataFrame:
    """Pairs of every bucket's hub with each of its other members."""
    weight = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    best = F.max(F.struct("met", (-F.col("id")).alias("id")))
    hubs = buckets.join(weight, "id").groupBy("key").agg(best.alias("hub"))
    return (
        buckets.join(hubs, "key")
        .select((-F.col("hub.id")).alias("a"), F.col("id").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def _apart(buckets: DataFrame, joined: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Links that join the components left in each bucket.

    The members outside a bucket's largest component are compared with all its members, in blocks
    of at most about BLOCK by BLOCK."""
    part = F.coalesce("component", "id")
    members = buckets.join(joined, "id", "left").select("key", "id", "n", part.alias("component"))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("size"), F.max("n").alias("n"))
    largest = parts.groupBy("key").agg(F.max(F.struct("size", "component")).alias("most"), F.max("n").alias("n"))
    apart = largest.select("key", F.col("most.component").alias("main"), (F.col("n") - F.col("most.size")).alias("rest"))
    members = members.join(apart.filter("rest > 0"), "key").withColumn("outside", F.col("component") != F.col("main"))

    def block(size: str) -> tuple[Column, Column]:
        count = F.ceil(F.col(size) / BLOCK).cast("int")
        return F.pmod(F.xxhash64("id"), count).cast("int"), F.explode(F.sequence(F.lit(0), count - 1))

    (own_i, every_i), (own_j, every_j) = block("rest"), block("n")
    columns = ["key", "id", "component", "outside"]
    left = members.filter("outside").select(*columns, F.lit(True).alias("left"), own_i.alias("i"), every_j.alias("j"))
    right = members.select(*columns, F.lit(False).alias("left"), own_j.alias("j"), every_i.alias("i"))
    return (
        left.unionByName(right)
        .join(compared, "id")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .mapInArrow(_join_groups(percent), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with n_shingles, component_id and `kept`.

    Documents are linked when their sets of `shingle`-word runs (A-Z ignoring case) share at least
    `percent` hundredths of their union. component_id is the smallest id reachable over links and
    the document with that id is kept. A text of fewer words is one shingle; one without words is
    linked with nothing. Rows with equal ids count as one document; rows without an id are kept."""
    docs = docs.drop(*ADDED)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = stored(texts.mapInArrow(_sign(shingle, _layout(percent)), SIGNED), "signatures")
    sets = ["n_shingles", "set1", "set2"]
    full = signed.filter("n_shingles > 0 and id is not null")
    first = full.groupBy(*sets).agg(F.min("id").alias("id"))
    alone = signed.join(first.select("id", *sets), ["id", *sets], "left_semi").dropDuplicates(["id"])

    keys = alone.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")
    # Both sides grow with the corpus, so the join is the same at every size.
    compared = texts.hint("merge").join(buckets.select("id").distinct(), "id")
    shingles = stored(compared.mapInArrow(_sets(shingle), "id bigint, shingles binary"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        x = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        y = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        return pairs.join(y, "b").join(x, "a").mapInArrow(_confirm(percent), "a bigint, b bigint")

    links = stored(confirmed(_hubs(buckets)), "links")
    joined = components(links)
    sketches = signed.select("id", "bands", "sketch").dropDuplicates(["id"])
    more = _apart(buckets, joined, sketches.join(shingles.dropDuplicates(["id"]), "id"), percent)
    joined = components(joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = first.withColumnRenamed("id", "first").join(joined, F.col("first") == joined["id"], "left")
    named = named.select(*sets, F.coalesce("component", "first").alias("component_id"))
    result = (
        signed.select("id", *sets)
        .join(named, sets, "left")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id"))
    )
    own = F.col(doc_id).cast("bigint")
    found = F.coalesce("component_id", own)
    return docs.join(result, own.eqNullSafe(F.col("id")), "left").select(
        *(docs[c] for c in docs.columns),
        "n_shingles",
        found.alias("component_id"),
        F.coalesce(found == own, F.lit(True)).alias("kept"),
    )
